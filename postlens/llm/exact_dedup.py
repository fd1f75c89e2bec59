"""Exact duplicates by sorting contents.

Splitters taken from a bounded sample cut the order of normalised contents into
ranges. Each range is one window partition, sorted externally, in which equal
texts are neighbours and are compared in full. A text with very many copies
fills several ranges, because the order continues by document id; such runs
are joined up again through a table of at most two rows per range.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 30
MOST_RANGES = 10_000


def _ranges(keys: DataFrame, ranges: int, rows: int) -> list[str]:
    """Splitters of the sort key: evenly spaced values of a sample of about ``SAMPLE_PER_RANGE`` rows per range."""
    share = min(1.0, SAMPLE_PER_RANGE * ranges / max(rows, 1))
    sample = sorted(r[0] for r in keys.sample(share, seed=7).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def _position(key, splitters: list[str]):
    """Number of splitters not above ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    table = F.lit(splitters)
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        (at + step <= len(splitters)) & (F.get(table, F.least(at + step, F.lit(len(splitters))) - 1) <= key), at + step).otherwise(at))


def exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Of equal texts the row with the largest ``doc_id`` stays; a null
    id ranks below all others, and of repeated rows with the same id and text
    one is kept. Other columns are ignored. ``ranges`` defaults to twice the
    session's shuffle partitions.
    """
    spark = docs.sparkSession
    ranges = ranges or min(MOST_RANGES, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    content = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    # Larger ids first: the sign bit is flipped for unsigned order, then all bits for descending order.
    unsigned = F.coalesce("doc_id", F.lit(-(2**63))).bitwiseXOR(F.lit(-(2**63)))
    rows = docs.select("doc_id", content.alias("content"), F.lpad(F.hex(F.bitwise_not(unsigned)), 16, "0").alias("place"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    lead = F.rpad(F.hex(F.substring(F.encode("content", "UTF-8"), 1, 12)), 24, "0")
    rows = rows.withColumn("key", F.concat(lead, "text_sha256", "place"))
    splitters = _ranges(rows.select("key"), ranges, docs.count())
    rows = rows.withColumn("range", _position(F.col("key"), splitters))

    order = Window.partitionBy("range").orderBy("key")
    before = F.lag("content").over(order)
    rows = rows.select("doc_id", "text_sha256", "range", "key", (before.isNull() | (before != F.col("content"))).cast("int").alias("starts"))
    rows = rows.withColumn("run", F.sum("starts").over(order))
    run = Window.partitionBy("range", "run")
    rows = rows.withColumns({"best": F.max("doc_id").over(run), "size": F.count(F.lit(1)).over(run)})

    # Only the first and last run of a range can continue in another one.
    edges = rows.where("starts = 1").groupBy("range").agg(
        F.min_by(F.struct("text_sha256", "best", "size", "run"), "run").alias("low"),
        F.max_by(F.struct("text_sha256", "best", "size", "run"), "run").alias("high"))
    edges = edges.select("range", F.explode(F.array_distinct(F.array("low", "high"))).alias("edge")).select("range", "edge.*")
    joined = edges.groupBy("text_sha256").agg(
        F.max("best").alias("all_best"), F.sum("size").alias("all_size"), F.min("range").alias("first_range"),
        F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    rows = rows.join(F.broadcast(joined), "text_sha256", "left")
    return rows.select(
        "doc_id", F.coalesce("all_best", "best").alias("keep_id"), F.coalesce("all_size", "size").alias("group_size"),
        ((F.col("starts") == 1) & F.coalesce(F.col("range") == F.col("first_range"), F.lit(True))).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark, folder: str) -> DataFrame:
    """Exact duplicates among the documents in ``folder``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
