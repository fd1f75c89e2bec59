"""Removal of lines that earlier documents already hold.

Repeated lines are found by an aggregation on 128-bit line hashes. They go into
an index of shards, each a minimal perfect hash with arrays of fingerprints,
document counts and first documents. Documents send their line hashes to the
shards and probe the arrays; the lines themselves are never joined or shuffled.
Every shard is copied to several tasks, so a line that a large share of all
documents holds does not meet in one.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package
from postlens.llm.textkernel import Texts, mix, slices

SHORTEST_LINE = 10
LINES_PER_SHARD = 250_000
SHARD_COPIES = 8
_U = np.uint64
_NO_ID = -(2**63)
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True


class PerfectHash:
    """A minimal perfect hash: each level keeps the keys that are alone in their slot and passes on the rest."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        placed, left = 0, np.arange(len(first))
        while len(left):
            slots = self._slots(first[left], second[left], len(self.levels), 2 * len(left) + 1)
            used = np.bincount(slots, minlength=2 * len(left) + 1) == 1
            self.levels.append(used)
            self.before.append(placed + np.cumsum(used, dtype=np.int32) - used)
            placed += int(used.sum())
            left = left[~used[slots]]

    @staticmethod
    def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first + second * _U(2 * level + 3)) % _U(size)).astype(np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was never added gets -1 or the slot of another one."""
        out, left = np.full(len(first), -1), np.arange(len(first))
        for level, (used, before) in enumerate(zip(self.levels, self.before)):
            slots = self._slots(first[left], second[left], level, len(used))
            hit = used[slots]
            out[left[hit]] = before[slots[hit]]
            left = left[~hit]
        return out


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes, text index and line number of every line with a key of at least ``SHORTEST_LINE`` code points."""
    starts, stops, owner = texts.runs(_NEWLINE)
    word_starts, word_stops, _ = texts.words()
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, stops) - 1
    full = first <= last
    first, last, owner = first[full], last[full], owner[full]
    starts, stops = word_starts[first], word_stops[last]
    points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    long = points[stops] - points[starts] >= SHORTEST_LINE
    starts, stops, owner = starts[long], stops[long], owner[long]
    breaks = np.flatnonzero(_NEWLINE[texts.data])
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, texts.offsets[owner])
    return texts.hasher(fold=True)(starts, stops), texts.hasher(fold=True, second=True)(starts, stops), owner, number


def _hashed_lines(batches):
    for batch in batches:
        for part, texts in slices(batch):
            first, second, owner, _ = _lines(texts)
            order = np.lexsort((second, first, owner))
            first, second, owner = first[order], second[order], owner[order]
            new = np.ones(len(first), bool)
            new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner[new])), pa.array(first[new].view(np.int64)), pa.array(second[new].view(np.int64))],
                ["id", "h1", "h2"])


def _build_shard(table: pa.Table) -> pa.Table:
    """One row holding the perfect hash of a shard's lines and the arrays it indexes."""
    first, second = (table[c].to_numpy().view(_U) for c in ("h1", "h2"))
    place = PerfectHash(first, second)
    slot = place(first, second)
    prints, holders, counts = np.empty(len(slot), _U), np.empty(len(slot), np.int64), np.empty(len(slot), np.int64)
    prints[slot], holders[slot], counts[slot] = second, table["first_id"].to_numpy(), table["holders"].to_numpy()
    arrays = pickle.dumps((place.levels, place.before, prints, holders, counts), protocol=5)
    return pa.table({"shard": table["shard"][:1], "arrays": pa.array([arrays], pa.binary())})


def _probe(batches):
    """Lines to drop. Rows arrive by shard, its arrays first."""
    place, prints, holders = PerfectHash(np.zeros(0, _U), np.zeros(0, _U)), None, None
    for batch in batches:
        heads = np.flatnonzero(batch.column("arrays").is_valid().to_numpy(zero_copy_only=False))
        for begin, end in zip([0, *heads], [*heads, batch.num_rows]):
            part = batch.slice(begin, end - begin)
            if part.num_rows and part.column("arrays")[0].is_valid:
                place.levels, place.before, prints, holders, _ = pickle.loads(part.column("arrays")[0].as_py())
                part = part.slice(1)
            if not part.num_rows or prints is None:
                continue
            ids, first, second = (part.column(c).to_numpy() for c in ("id", "h1", "h2"))
            slot = place(first.view(_U), second.view(_U))
            drop = (slot >= 0) & (prints[slot] == second.view(_U)) & (holders[slot] < ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), pa.array(first[drop])], ["id", "h1"])


def _without(batches):
    """Each text without the lines whose hashes are listed for it."""
    for batch in batches:
        for part, texts in slices(batch):
            kept = [t or "" for t in part.column("text").to_pylist()]
            total = [t.count("\n") + 1 for t in kept]
            dropped = np.zeros(len(kept), np.int64)
            lists = part.column("drop")
            if lists.null_count < len(lists):
                first, _, owner, number = _lines(texts)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                wanted = np.repeat(np.arange(len(kept)), sizes).astype(_U), lists.flatten().to_numpy().view(_U)
                gone = np.isin(mix(first + mix(owner.astype(_U))), mix(wanted[1] + mix(wanted[0])))
                dropped = np.bincount(owner[gone], minlength=len(kept))
                ends = np.cumsum(dropped)
                numbers = number[gone]
                for k in np.flatnonzero(dropped):
                    out = set(numbers[ends[k] - dropped[k]:ends[k]].tolist())
                    kept[k] = "\n".join([x for i, x in enumerate(kept[k].split("\n")) if i not in out])
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                ["row", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``(row, text, n_lines, n_dropped)``: ``row`` is a struct of the other columns of ``docs``, ``text`` what is left.

    A line's key is the line without ASCII white space at its ends, with A-Z
    lower-cased. Lines whose key has at least ``SHORTEST_LINE`` code points and
    occurs in more than one document go, except in the document with the
    smallest ``doc_id``. A null text counts as one empty line. Rows that share
    a ``doc_id`` count as one document; rows without one count as a single
    document before all others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text",
                       F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"))
    lines = rows.select("id", "text").mapInArrow(_hashed_lines, "id long, h1 long, h2 long").checkpoint()
    repeated = lines.groupBy("h1", "h2").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("holders")).where(
        "first_id < last_id").drop("last_id").checkpoint()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(repeated.count() // LINES_PER_SHARD, partitions // SHARD_COPIES) + 1
    shard = F.pmod(F.col("h1"), F.lit(shards)).alias("shard")
    index = repeated.select(shard, "h1", "h2", "first_id", "holders").groupBy("shard").applyInArrow(
        _build_shard, "shard long, arrays binary")
    copies = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SHARD_COPIES - 1))).alias("copy"), "arrays",
                          *[F.lit(None).cast("long").alias(c) for c in ("id", "h1", "h2")])
    probes = lines.select(shard, F.pmod(F.xxhash64("id"), F.lit(SHARD_COPIES)).cast("int").alias("copy"),
                          F.lit(None).cast("binary").alias("arrays"), "id", "h1", "h2")
    drops = copies.union(probes).repartition(partitions, "shard", "copy").sortWithinPartitions(
        "shard", "copy", F.col("arrays").isNull()).mapInArrow(_probe, "id long, h1 long")
    drops = drops.groupBy("id").agg(F.collect_list("h1").alias("drop"))
    schema = rows.select("row", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return rows.join(drops, "id", "left").select("row", "text", "drop").mapInArrow(_without, schema)


def line_digests(spark, folder: str) -> DataFrame:
    """Lines before and after, and a digest of what is left, for every document in ``folder``."""
    ship_package(spark)
    left = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
