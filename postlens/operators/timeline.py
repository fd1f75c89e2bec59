"""What happened when: events of a topic, and silences of a collection run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.timecols import MICROS_PER_HOUR
from postlens.operators.hashtags import tag_terms
from postlens.operators.posts import MAX_BROADCAST_RUNS, broadcast_if_small


def burst_hours(hours: DataFrame, least: int, factor: float) -> DataFrame:
    """``(topic, hour, n, event)``: the burst hours of ``hours (topic, hour, n)``; consecutive ones share an ``event``, its first hour.

    Hours are counted since the epoch. A range frame over them covers the 24 hours
    before, so hours without a row count as zero.
    """
    by_hour = Window.partitionBy("topic").orderBy("hour")
    before = F.coalesce(F.sum("n").over(by_hour.rangeBetween(-24, -1)), F.lit(0))
    first = F.min("hour").over(Window.partitionBy("topic"))
    bursts = hours.withColumns({"before": before, "first": first}).where(
        (F.col("n") >= least) & (24 * F.col("n") >= factor * F.col("before")) & (F.col("hour") >= F.col("first") + 24))
    run = F.col("hour") - F.row_number().over(by_hour)
    return bursts.withColumn("run", run).select(
        "topic", "hour", "n", F.min("hour").over(Window.partitionBy("topic", "run")).alias("event"))


def event_timeline(statuses: DataFrame, least: int = 10, factor: float = 3) -> DataFrame:
    """One row per event of a topic: bursts of statuses, with the hashtag and the retweeted original that most of them carry.

    An hour is a burst when it has ``least`` or more statuses and ``factor`` times
    the hourly mean of the 24 hours before. Only the counts per topic and hour
    are ordered; statuses themselves are aggregated by id.
    """
    rows = statuses.select("id", "topic", F.floor(F.unix_micros("created_at") / F.lit(MICROS_PER_HOUR)).alias("hour"),
                           tag_terms().alias("tags"), F.col("retweeted_status.id").alias("original"))
    hours = rows.select("topic", "hour", "id").distinct().groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("n"))
    bursts = burst_hours(hours, least, factor).checkpoint()
    during = rows.join(broadcast_if_small(bursts.drop("n"), MAX_BROADCAST_RUNS), ["topic", "hour"])
    key = ["topic", "event"]

    def most_common(column, name: str) -> DataFrame:
        """The value on the most distinct ids of each event; ties go to the smallest."""
        counts = during.select(*key, "id", column.alias("value")).where("value IS NOT NULL").distinct().groupBy(*key, "value").count()
        return counts.groupBy(*key).agg(F.min(F.struct((-F.col("count")).alias("n"), "value")).alias("top")).select(
            *key, F.col("top.value").alias(name))

    events = bursts.groupBy(*key).agg(F.max("hour").alias("last"), F.max("n").alias("peak_n"))
    ids = during.select(*key, "id").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_statuses"))
    events = events.join(ids, key).join(most_common(F.explode("tags"), "top_hashtag"), key, "left").join(
        most_common(F.col("original"), "top_original_id"), key, "left")

    def time(hour):
        return F.timestamp_seconds(hour * 3600)

    return events.select("topic", time(F.col("event")).alias("event_start"), time(F.col("last") + 1).alias("event_end"),
                         "n_statuses", "peak_n", "top_hashtag", "top_original_id")


def collection_gaps(statuses: DataFrame, runs: DataFrame, hours: float = 1) -> DataFrame:
    """``(run_id, topic, gap_start, gap_end, gap_seconds)``: times of more than ``hours`` without a delivery during a run.

    A run without an end lasts until the latest delivery of all. Deliveries are
    cut into cells as long as the shortest gap. No gap fits inside a cell, so the
    first and the last delivery of each cell are enough, and a busy topic is
    never sorted.
    """
    micros = round(hours * MICROS_PER_HOUR)
    latest = statuses.agg(F.max(F.unix_micros("received_at"))).first()[0]
    runs = runs.select("run_id", "topic", F.unix_micros("started_at").alias("start"),
                       F.coalesce(F.unix_micros("stopped_at"), F.lit(latest).cast("long")).alias("end")).where("end > start")
    landed = statuses.select("topic", F.unix_micros("received_at").alias("at"))
    inside = landed.join(broadcast_if_small(runs, MAX_BROADCAST_RUNS), "topic").where("at BETWEEN start AND end")
    ends = runs.select("run_id", "topic", F.explode(F.array("start", "end")).alias("at"))
    moments = inside.select("run_id", "topic", "at").union(ends)
    cells = moments.groupBy("run_id", "topic", F.floor(F.col("at") / F.lit(micros)).alias("cell")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("run_id").orderBy("cell"))
    gaps = cells.withColumn("before", before).where(F.col("first") - F.col("before") > F.lit(micros))
    return gaps.select("run_id", "topic", F.timestamp_micros("before").alias("gap_start"), F.timestamp_micros("first").alias("gap_end"),
                       F.floor((F.col("first") - F.col("before")) / 1_000_000).alias("gap_seconds"))
