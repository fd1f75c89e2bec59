"""The stored tables: partitioned Parquet written per micro-batch and read back.

Layout: ``<root>/<table>/topic_dir=<topic>/day=<yyyy-mm-dd>/batch=<run>-<n>/``.
``topic`` is also kept as a data column (a partition value cannot hold the
empty string, and '007' must not read back as a number); readers filter on
both, so topic equality prunes directories and the day bounds of a range
prune days. Every write goes to its own ``batch`` partition with dynamic
partition overwrite, so a replayed micro-batch replaces its own files and
never doubles a count.

Tables hold versions or deltas; :func:`current_rows` and :func:`summed_counts`
resolve them on read.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.timebounds import day_predicate, range_predicate
from postlens.functions.timecols import utc_day

PARTITIONS = ["topic_dir", "day", "batch"]


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and work tables")
    return folder


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return os.path.join(shared_folder(spark), "postlens", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` after it has been written once, as a table in a new work folder, for jobs that read it several times."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, batch: str, time_col: str = "created_at") -> None:
    """Write ``df`` into its ``batch`` partition of the table at ``path`` (replacing a replayed batch)."""
    out = df.withColumn("topic_dir", F.col("topic")).withColumn("day", utc_day(F.col(time_col))).withColumn(
        "batch", F.lit(batch)
    )
    # Cluster rows by their directory, so that a batch doesn't write one small file per task and directory.
    # Adaptive execution also splits the rows of a (topic, day) that is much larger than others; without it the
    # hint would do nothing.
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    out = out.hint("rebalance", "topic_dir", "day") if adaptive else out.repartition("topic_dir", "day")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def source_name(folder: str) -> str:
    """A short stable name for the folder that a batch was made from."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, topic: str | None = None,
                     start=None, end=None) -> DataFrame:
    """Read a stored table with its declared schema, pruning by topic and day when given."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("topic_dir", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.StringType()),
    ])
    df = spark.read.schema(full).parquet(path)
    if topic is not None:
        part = F.col("topic_dir").isNull() if topic == "" else (F.col("topic_dir") == F.lit(topic))
        df = df.where(part & (F.col("topic") == F.lit(topic)))
    dp = day_predicate(F.col("day"), start, end)
    if dp is not None:
        df = df.where(dp & range_predicate(F.col("created_at"), start, end))
    return df


def summed_counts(deltas: DataFrame, keys=("topic", "term", "created_at")) -> DataFrame:
    """Stored count deltas summed per key; keys whose deltas cancel out are dropped."""
    agg = deltas.groupBy(*keys).agg(F.sum("frequency").cast("bigint").alias("frequency"))
    return agg.where(F.col("frequency") != 0)


def current_rows(versions: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Current rows of a versioned table: versions are written with sign +1 and retracted with -1.

    Per (key, version) the signs sum to 1 while the version is current and to
    0 once retracted; at most one version per key is current.
    """
    agg = versions.groupBy(key, "version").agg(
        F.sum("sign").alias("_net"), *[F.first(c).alias(c) for c in columns if c not in (key, "version")]
    )
    return agg.where(F.col("_net") > 0).select(*columns)
