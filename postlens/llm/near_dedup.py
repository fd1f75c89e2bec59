"""Near-duplicate documents by MinHash sketches, with every link confirmed on full shingle sets.

1. One pass hashes each text's word shingles, keeps the smallest hash in each
   of 128 bins (one-permutation hashing), fills empty bins from the first
   filled one in a random order of their own (optimal densification), and
   hashes bins in bands of four. Two sets with similarity 0.8 share no band
   with a probability below one in ten million.
2. Documents with the same shingle set are one entry from here on.
3. In each bucket every entry is compared with the smallest one only (a star),
   so the number of pairs stays in proportion to the entries.
4. Entries of a bucket that a star left in different components are compared
   across those components, so no link that matters is lost. A parity bitmap of
   each set comes first: two bitmaps never differ in more bits than their sets
   differ in shingles, so a pair over the limit is ruled out for certain and
   becomes no row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package
from postlens.llm.textkernel import Texts, gram_hashes, mix, slices
from postlens.operators.graph import component_labels

BINS = 128
BAND = 4
PARITY_BITS = 1024
_U = np.uint64
_ORDERS = np.argsort(np.random.RandomState(11).rand(BINS, BINS), axis=1)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each text, and their text index.

    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    starts, stops, owner = texts.words()
    words = texts.hasher(fold=True)(starts, stops)
    grams = gram_hashes(words, size)
    inside = owner[:len(grams)] == owner[size - 1:size - 1 + len(grams)]
    hashes, owners = [grams[inside]], [owner[:len(grams)][inside]]
    counts = np.bincount(owner, minlength=len(texts)) if len(owner) else np.zeros(len(texts), int)
    first = np.cumsum(counts) - counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        hashes.append(mix(gram_hashes(words, n)[first[short]] + _U(n)) if len(short) else np.zeros(0, _U))
        owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def band_hashes(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the bands of each text's densified sketch, one row per text."""
    bins = (hashes >> _U(57)).astype(int)
    head = np.ones(len(hashes), bool)
    head[1:] = (bins[1:] != bins[:-1]) | (owners[1:] != owners[:-1])
    sketch, filled = np.zeros((n, BINS), _U), np.zeros((n, BINS), bool)
    sketch[owners[head], bins[head]] = hashes[head]
    filled[owners[head], bins[head]] = True
    sparse = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    for first in range(0, len(sparse), 256):
        rows = sparse[first:first + 256]
        donor = _ORDERS[np.arange(BINS), filled[rows][:, _ORDERS].argmax(axis=2)]
        sketch[rows] = np.where(filled[rows], sketch[rows], np.take_along_axis(sketch[rows], donor, axis=1))
    total = np.zeros((n, BINS // BAND), _U) + np.arange(BINS // BAND, dtype=_U)
    for k in range(BAND):
        total = mix(total * _U(0x9E3779B97F4A7C15) + sketch[:, k::BAND])
    return total


def parity_bits(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Per text, whether an odd number of its shingles fall on each of ``PARITY_BITS`` places, as 64-bit integers."""
    places = owners * PARITY_BITS + (mix(hashes) & _U(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=n * PARITY_BITS).reshape(n, PARITY_BITS) & 1 == 1, axis=1).view(np.int64)


def _may_link(percent: int) -> F.Column:
    """Whether the parity bitmaps of two entries (``parity`` and ``x_parity``) allow a similarity of ``percent`` hundredths."""
    differing = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("x_parity", F.lit(i)))) for i in range(PARITY_BITS // 64))
    return (100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("x_n"))


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, bands, parity)``: the set's size, a 128-bit fingerprint, band hashes and parity bitmap."""

    def sketch(batches):
        for batch in batches:
            for part, texts in slices(batch):
                hashes, owners = shingle_sets(texts, size)
                n = len(texts)
                prints = []
                for salt in (0x51ED270B, 0x7FEB352D):
                    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(hashes ^ _U(salt)), dtype=_U)])
                    ends = np.searchsorted(owners, np.arange(n + 1))
                    prints.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
                bands = band_hashes(hashes, owners, n).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(ends)), pa.array(prints[0]), pa.array(prints[1]),
                     _lists(bands), _lists(parity_bits(hashes, owners, n))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "parity"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, parity array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets have a similarity of at least ``percent`` hundredths."""

    def confirm(batches):
        for batch in batches:
            for part, texts in slices(batch):
                left, left_row = shingle_sets(texts, size)
                right, right_row = shingle_sets(Texts(part.column("other")), size)
                both, row = np.concatenate([left, right]), np.concatenate([left_row, right_row])
                order = np.lexsort((both, row))
                both, row = both[order], row[order]
                shared = np.bincount(row[1:][(both[1:] == both[:-1]) & (row[1:] == row[:-1])], minlength=len(texts))
                union = np.bincount(row, minlength=len(texts)) - shared
                linked = (100 * shared >= percent * union) & (union > 0)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(linked))

    # Both joins read the same exchange of the texts.
    texts = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text")
    found = pairs.join(texts.withColumnRenamed("id", "b"), "b").select("a", "b", F.col("text").alias("other"))
    return found.join(texts.withColumnRenamed("id", "a"), "a").select("a", "b", "text", "other").mapInArrow(
        confirm, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
    document's set holds its distinct shingles of ``size`` words. Documents
    are linked when the similarity of their sets is at least ``percent``
    hundredths, and ``component_id`` is the smallest id reachable by links.
    Texts that are null, empty or blank link with nothing, nor do rows with a
    null ``doc_id``; their ``component_id`` is their own id and they are kept.
    Repeated rows share a component, and each of them has the same ``kept``.
    """
    rows = _sketches(docs, size).checkpoint()
    key = ["set_a", "set_b", "n_shingles"]
    usable = rows.where("doc_id is not null and n_shingles > 0")
    sets = usable.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("parity").alias("parity"))
    members = sets.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(hubs.select("bucket", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n")), "bucket").checkpoint()

    def comparable(n, m):
        return F.lit(100) * F.least(n, m) >= F.lit(percent) * F.greatest(n, m)

    stars = members.where((F.col("id") != F.col("hub")) & comparable(F.col("n"), F.col("hub_n")))
    links = confirmed(stars.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), docs, size, percent).checkpoint()
    labels = component_labels(links)

    own, hubs_own = labels.withColumnRenamed("node", "id"), labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label"))
    placed = members.join(own, "id", "left").join(hubs_own, "hub", "left").select(
        "bucket", "id", "n", "hub", F.coalesce("label", "id").alias("label"), F.coalesce("hub_label", "hub").alias("hub_label"))
    parity = sets.select("id", "parity")
    apart = placed.where("label != hub_label").join(parity, "id").select(
        "bucket", F.col("id").alias("x"), F.col("n").alias("x_n"), F.col("label").alias("x_label"), F.col("parity").alias("x_parity")).checkpoint()
    others = placed.where("id != hub").join(apart.select("bucket").distinct(), "bucket").join(parity, "id")
    different = (others["bucket"] == apart["bucket"]) & (F.col("label") != F.col("x_label")) & comparable(F.col("n"), F.col("x_n"))
    rest = others.join(apart, different & _may_link(percent)).select(
        F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct().checkpoint()
    if not rest.isEmpty():
        more = confirmed(rest, docs, size, percent).checkpoint()
        if not more.isEmpty():
            labels = component_labels(links.union(more))

    sets = sets.drop("bands", "parity").join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        *key, F.coalesce("label", "id").alias("component"))
    return rows.drop("bands", "parity").join(sets, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).alias("component")).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicates among the documents in ``folder``, on shingles of four words."""
    ship_package(spark)
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4)
