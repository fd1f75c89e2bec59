"""Removal of passages that repeat across or within documents.

A window of words can only repeat if every shorter run inside it does. Each
level therefore looks at one run per window (the one with the smallest hash,
which equal windows agree on), keeps the windows whose run occurs again, and
doubles the length of the runs. The first level ships about one run for every
eight words; later ones only see text that is still a candidate.

Neighbouring windows mostly choose the same run. Together they form a segment,
and where whole segments are equal, all but the first one go at once. Single
windows are only compared where a run occurs in segments that differ, which is
at the ends of shared passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package
from postlens.llm.textkernel import Texts, gram_hashes, mix, slices, span_hashes

SHORTEST_RUN = 5
_U = np.uint64
_NO_ID = -(2**63)


def run_lengths(window: int) -> list[int]:
    """Lengths of the levels: halves of ``window`` down to ``SHORTEST_RUN``, shortest first."""
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SHORTEST_RUN:
        lengths.insert(0, lengths[0] // 2)
    return lengths


class Windows:
    """The word windows of one slice: word hashes, and the text of each window's first word."""

    def __init__(self, texts: Texts, window: int):
        starts, stops, owner = texts.words()
        self.window, self.words = window, texts.hasher()(starts, stops)
        count = max(0, len(owner) - window + 1)
        self.start = np.flatnonzero(owner[:count] == owner[window - 1:window - 1 + count])
        self.owner = owner[self.start]
        self.head = np.searchsorted(owner, np.arange(len(texts)))
        self.n_words = np.bincount(owner, minlength=len(texts)) if len(owner) else np.zeros(len(texts), int)

    def smallest_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every window, the position and hash of its run of ``length`` words with the smallest hash (leftmost of ties)."""
        hashes = gram_hashes(self.words, length)
        low = (hashes & _U(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=_U)
        span, covered = self.window - length + 1, 1
        while 2 * covered <= span:
            low = np.minimum(low[:-covered], low[covered:])
            covered *= 2
        if covered < span:
            low = np.minimum(low[:covered - span], low[span - covered:])
        place = (low[self.start] & _U(0xFFFFFFFF)).astype(np.int64)
        return place, hashes[place]


def _listed(hashes: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of its text."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lists)), sizes).astype(_U)
    return np.isin(mix(hashes + mix(owner.astype(_U))), mix(lists.flatten().to_numpy().view(_U) + mix(rows)))


def _runs(length: int, window: int):
    """Hashes of the runs that stand for the candidate windows at one level."""

    def level(batches):
        for batch in batches:
            for part, texts in slices(batch):
                windows = Windows(texts, window)
                if not len(windows.start):
                    continue
                place, hashes = windows.smallest_runs(length)
                owner = windows.owner
                if "runs" in part.schema.names:
                    still = _listed(windows.smallest_runs(length // 2)[1], owner, part.column("runs"))
                    place, hashes, owner = place[still], hashes[still], owner[still]
                new = np.ones(len(place), bool)
                new[1:] = place[1:] != place[:-1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner[new])), pa.array(hashes[new].view(np.int64))], ["id", "run"])

    return level


def _segments(length: int, window: int):
    """The candidate windows as segments: the run they share, a hash of all their words, first window and their number."""

    def segments(batches):
        for batch in batches:
            for part, texts in slices(batch):
                windows = Windows(texts, window)
                if not len(windows.start):
                    continue
                place, hashes = windows.smallest_runs(length)
                heads = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (windows.owner[1:] != windows.owner[:-1])]))
                sizes = np.diff(np.append(heads, len(place)))
                if "runs" in part.schema.names:
                    still = _listed(windows.smallest_runs(length // 2)[1], windows.owner, part.column("runs"))
                    kept = np.logical_or.reduceat(still, heads)
                    heads, sizes = heads[kept], sizes[kept]
                start, owner = windows.start[heads], windows.owner[heads]
                words = span_hashes(windows.words, start, start + sizes - 1 + window)
                words = mix(words + (place[heads] - start).astype(_U))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[heads].view(np.int64)), pa.array(words.view(np.int64)), part.column("id").take(pa.array(owner)),
                     pa.array((start - windows.head[owner]).astype(np.int32)), pa.array(sizes.astype(np.int32))],
                    ["run", "words", "id", "start", "size"])

    return segments


def _unpacked(lists: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window and number of windows of the listed segments (see :func:`_packed`)."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    start, size = np.divmod(lists.flatten().to_numpy(), window + 1)
    return np.repeat(np.arange(len(lists)), sizes), start, size


def _packed(start: str, size, window: int) -> F.Column:
    """First window and number of windows of a segment as one integer."""
    return F.col(start).cast("long") * (window + 1) + size


def _windows(window: int):
    """Two hashes, document and start of every window of the listed segments."""

    def listed(batches):
        for batch in batches:
            for part, texts in slices(batch):
                windows = Windows(texts, window)
                row, start, size = _unpacked(part.column("segments"), window)
                row, inner = np.repeat(row, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start = np.repeat(start, size) + inner
                real = start + window <= windows.n_words[row]  # a row that repeats an id may be shorter
                row, start = row[real], start[real]
                hashes = [gram_hashes(windows.words, window, seed).view(np.int64)[windows.head[row] + start]
                          for seed in (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, hashes), part.column("id").take(pa.array(row)), pa.array(start.astype(np.int32))], ["h1", "h2", "id", "start"])

    return listed


def _without(window: int):
    """Each text without the words that a listed segment covers."""

    def remove(batches):
        for batch in batches:
            for part, _ in slices(batch):
                kept, total, removed = [], [], []
                row, start, size = _unpacked(part.column("segments"), window)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                for text, a, b in zip(part.column("text").to_pylist(), ends, ends[1:]):
                    words = (text or "").encode().split()
                    total.append(len(words))
                    if a < b:
                        begin, end = np.minimum(start[a:b], len(words)), np.minimum(start[a:b] + size[a:b] - 1 + window, len(words))
                        change = np.bincount(begin, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:len(words)] == 0)]
                    kept.append(b" ".join(words))
                    removed.append(total[-1] - len(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"])

    return remove


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: each text without passages that occur earlier.

    Words are separated by ASCII white space and compared unchanged. A word
    goes if a window of ``window`` consecutive words covers it whose sequence
    also starts earlier: in a document with a smaller ``doc_id``, or further
    up in the same one. Windows are judged on the input. What stays is joined
    by single spaces. A null text has no words. Rows that share a ``doc_id``
    count as one document, so they don't remove each other's words; rows
    without one count as a single document before all others. Other columns
    are ignored.
    """
    # The same selection is joined at every level, so its exchange is made once.
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "doc_id", "text")
    todo, lengths = texts, run_lengths(window)
    for length in lengths[:-2]:
        runs = todo.mapInArrow(_runs(length, window), "id long not null, run long not null")
        again = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
        found = runs.join(again, "run").groupBy("id").agg(F.collect_set("run").alias("runs"))
        todo = texts.join(found, "id")
    segments = todo.mapInArrow(_segments(lengths[-2:][0], window), 
        "run long not null, words long not null, id long not null, start int not null, size int not null")
    place = F.struct("id", "start")
    # Every use below reads all columns of ``first``; otherwise each would aggregate the segments anew.
    first = segments.groupBy("run", "words").agg(F.min(F.struct("id", "start", "size")).alias("first"), F.count(F.lit(1)).alias("n"))
    whole = F.col("n") > F.when(F.col("first.size") > 0, 0)
    copies = segments.join(first.where("n > 1").select("run", "words", "first"), ["run", "words"]).where(
        place > F.struct("first.id", "first.start")).select("id", _packed("start", F.col("size"), window).alias("segment"))

    differing = first.where(whole).groupBy("run").agg(F.min("words").alias("low"), F.max("words").alias("high")).where("low < high").select("run")
    ends = first.where(whole).join(differing, "run").select("first.*").groupBy("id").agg(F.collect_set(_packed("start", F.col("size"), window)).alias("segments"))
    windows = texts.join(ends, "id").mapInArrow(_windows(window), 
        "h1 long not null, h2 long not null, id long not null, start int not null")
    earliest = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = windows.join(earliest, ["h1", "h2"]).where(place > F.col("first")).select("id", _packed("start", F.lit(1), window).alias("segment"))

    gone = copies.union(later).groupBy("id").agg(F.collect_set("segment").alias("segments"))
    return texts.join(gone, "id", "left").select("doc_id", "text", "segments").mapInArrow(
        _without(window), "doc_id long, text string, n_words long, n_removed long")


def passage_digests(spark, folder: str) -> DataFrame:
    """Words before and after, and a digest of what is left, for every document in ``folder``."""
    ship_package(spark)
    left = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
