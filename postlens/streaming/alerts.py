"""Alerts for originals that are retweeted often soon after posting.

The stream keeps the time of every original and of every retweet, and stores
changes of these times by day. A retweet may land before its original: the two
meet when times are read back, not when they land. After each batch only the
originals that it touched are judged again, from the days around their new times.
State and files hold one row per retweet, so an original with millions of them is
spread like any other data.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.timecols import utc_day
from postlens.sources.tables import read_stream
from postlens.sources.tableset import TableSet
from postlens.streaming.changes import value_changes
from postlens.streaming.jobs import run_name, start_stream

TIMES = T.StructType([
    T.StructField("original_id", T.LongType()),
    T.StructField("retweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("sign", T.IntegerType()),
    T.StructField("topic", T.StringType()),
])
ALERTS = "original_id long, posted_at timestamp, alert_at timestamp, n_early long, batch_id long, run string"
#: Retweets of one original are compared with its time in so many tasks.
SPREAD = 16


def status_times(statuses: DataFrame) -> DataFrame:
    """``(original_id, retweet_id, created_at)``: a row for each status, without ``retweet_id``, and one for each retweet of it."""
    own = F.struct(F.col("id").alias("original_id"), F.lit(None).cast("long").alias("retweet_id"), "created_at")
    shared = F.when(F.col("retweeted_status.id").isNotNull(),
                    F.struct(F.col("retweeted_status.id").alias("original_id"), F.col("id").alias("retweet_id"), "created_at"))
    return statuses.select(F.explode(F.array_compact(F.array(own, shared))).alias("t")).select("t.*")


def early_retweets(times: DataFrame, hours: float, least: int) -> DataFrame:
    """``(original_id, posted_at, alert_at, n_early)`` of originals with ``least`` or more retweets within ``hours`` of posting.

    ``times`` has one row per original and one per retweet, as from :func:`status_times`.
    ``alert_at`` is the time of retweet number ``least``.
    """
    part = F.pmod(F.xxhash64("retweet_id"), F.lit(SPREAD)).cast("int")
    posted = times.where("retweet_id IS NULL").select(
        "original_id", F.col("created_at").alias("posted_at"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    delay = F.unix_micros("created_at") - F.unix_micros("posted_at")
    early = times.where("retweet_id IS NOT NULL").withColumn("part", part).join(posted, ["original_id", "part"]).where(
        delay.between(0, round(hours * 3_600_000_000)))
    counts = early.groupBy("original_id", "posted_at").agg(F.count(F.lit(1)).alias("n_early")).where(F.col("n_early") >= least)
    # The rank filter leaves ``least`` rows of each original per task before they meet.
    ranked = early.withColumn("rank", F.row_number().over(Window.partitionBy("original_id").orderBy("created_at")))
    alert = ranked.where(F.col("rank") <= least).groupBy("original_id").agg(F.max("created_at").alias("alert_at"))
    return counts.join(alert, "original_id").select("original_id", "posted_at", "alert_at", "n_early")


def current_times(changes: DataFrame) -> DataFrame:
    """Stored changes of times resolved to the times that hold."""
    return changes.groupBy("original_id", "retweet_id", "created_at").agg(F.sum("sign").alias("sign")).where("sign > 0").drop("sign")


def _merged(changes: DataFrame) -> DataFrame:
    return current_times(changes).select("*", F.lit(1).alias("sign"), F.lit("").alias("topic"))


def early_viral_alerts(spark: SparkSession, landing: str, target: str, checkpoint: str, hours: float = 24, least: int = 3,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None, merge_at: int = 8):
    """Keep the alerts in ``target`` current while statuses land in ``landing``.

    Every batch appends the new state of the originals it touched to the alerts,
    among them those that a corrected time has put below the limit.
    """
    name = run_name(checkpoint)
    times = status_times(read_stream(spark, landing, "statuses", max_files_per_trigger))
    changes = value_changes(times, ["original_id", "retweet_id"], F.col("created_at"), F.array_min).select(
        "original_id", "retweet_id", F.col("value").alias("created_at"), "sign", F.lit("").alias("topic"))

    def sink(df: DataFrame, batch_id: int) -> None:
        tables, batch = TableSet(df.sparkSession, target), f"{name}-{batch_id:010d}"
        df = df.persist()
        try:
            if tables.holds(name, batch_id):
                df.count()
                return
            tables.write("times", df, batch)
            # Alerts are judged from what is stored and from this batch, then both appear together.
            days = {r[0] for r in df.select(utc_day(F.col("created_at"))).distinct().collect()}
            reach = range(-int(hours // 24) - 1, int(hours // 24) + 2)
            near = {str(day + dt.timedelta(days=n)) for day in days for n in reach}
            stored = tables.read("times", TIMES, days=near).unionByName(df)
            touched = df.select("original_id").distinct()
            alerts = touched.join(early_retweets(current_times(stored.join(touched, "original_id", "left_semi")), hours, least), "original_id", "left")
            corrected = df.where("sign < 0").select("original_id").distinct().withColumn("corrected", F.lit(True))
            alerts = alerts.join(corrected, "original_id", "left").where("n_early IS NOT NULL OR corrected").drop("corrected")
            alerts = alerts.select("*", F.lit(batch_id).cast("long").alias("batch_id"), F.lit(name).alias("run"))
            alerts.write.mode("overwrite").parquet(os.path.join(target, "alerts", f"part={batch}"))
            tables.publish(name, batch_id, batch, ["times"])
        finally:
            df.unpersist()
        tables.merge({"times": (TIMES, _merged)}, merge_at)

    return start_stream(changes.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The latest alert of every original that has one: ``(original_id, posted_at, alert_at, n_early)``."""
    rows = spark.read.schema(ALERTS).parquet(os.path.join(target, "alerts"))
    latest = rows.groupBy("original_id").agg(F.max_by(F.struct("posted_at", "alert_at", "n_early"), "batch_id").alias("a"))
    return latest.select("original_id", "a.*").where("n_early IS NOT NULL")
