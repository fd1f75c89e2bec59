"""Statistics over landed statuses: authors, volume, languages, delays, cascades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import clean_col, words_col
from postlens.functions.timecols import MICROS_PER_HOUR, millis_between, utc_day, utc_hour
from postlens.operators.posts import normalized_lang

def _author() -> Column:
    return F.col("user.screen_name")


def _is_rt() -> Column:
    return F.col("retweeted_status").isNotNull()


def author_activity(distinct: DataFrame) -> DataFrame:
    """Per author: statuses, retweets, distinct topics and active span (hash aggregation, skew-safe)."""
    return (
        distinct.where(_author().isNotNull())
        .groupBy(_author().alias("author"))
        .agg(
            F.count(F.lit(1)).alias("n_statuses"),
            F.count(F.when(_is_rt(), 1)).alias("n_retweets"),
            F.count_distinct("topic").alias("n_topics"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def retweet_cascades(distinct: DataFrame) -> DataFrame:
    """Per original status: retweets, distinct retweeters, time span, top counter, presence in the data.

    ``distinct`` is keyed by id (one row per status). The presence test is a
    join of the cascades, aggregated by original id, with those ids, so both
    sides arrive hash-partitioned on the join key.
    """
    rts = distinct.where(F.col("retweeted_status.id").isNotNull())
    cascades = rts.groupBy(F.col("retweeted_status.id").alias("original_id")).agg(
        F.count(F.lit(1)).alias("n_retweets"),
        F.count_distinct(_author()).alias("n_retweeters"),
        F.min("created_at").alias("first_retweet_at"),
        F.max("created_at").alias("last_retweet_at"),
        F.max("retweeted_status.retweet_count").alias("max_retweet_count"),
    )
    ids = distinct.select(F.col("id").alias("original_id"), F.lit(True).alias("in_table"))
    return cascades.join(ids, "original_id", "left").select(
        "original_id", "n_retweets", "n_retweeters", "first_retweet_at", "last_retweet_at",
        "max_retweet_count", F.coalesce("in_table", F.lit(False)).alias("in_table"),
    )


def viral_originals(cascades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` originals with most retweets (ties by smaller id), ranked from 1."""
    top = cascades.orderBy(F.col("n_retweets").desc(), F.col("original_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_retweets").desc(), F.col("original_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "original_id", "n_retweets", "n_retweeters")


def hourly_volume(distinct: DataFrame) -> DataFrame:
    """Statuses, retweets and distinct authors per topic and UTC hour."""
    return distinct.groupBy("topic", utc_hour(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_statuses"),
        F.count(F.when(_is_rt(), 1)).alias("n_retweets"),
        F.count_distinct(_author()).alias("n_authors"),
    )


def language_mix(distinct: DataFrame) -> DataFrame:
    """Share of each normalised language among a topic's statuses."""
    counts = distinct.groupBy("topic", normalized_lang(F.col("lang")).alias("lang")).agg(
        F.count(F.lit(1)).alias("n_statuses")
    )
    total = F.sum("n_statuses").over(Window.partitionBy("topic"))
    return counts.select("topic", "lang", "n_statuses", (F.col("n_statuses") / total).alias("share"))


def late_arrivals(statuses: DataFrame) -> DataFrame:
    """Per topic and UTC day of posting: deliveries, deliveries over an hour late, worst delay in ms."""
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("created_at"))
    return statuses.groupBy("topic", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(delay_us > F.lit(MICROS_PER_HOUR), 1)).alias("n_late"),
        F.max(millis_between(F.col("received_at"), F.col("created_at"))).alias("max_delay_ms"),
    )


def topic_overview(statuses: DataFrame, distinct: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per topic seen in statuses or runs: deliveries, statuses, retweets, authors, span, runs."""
    deliveries = statuses.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    per_status = distinct.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_statuses"),
        F.count(F.when(_is_rt(), 1)).alias("n_retweets"),
        F.count_distinct(_author()).alias("n_authors"),
    )
    per_run = runs.groupBy("topic").agg(F.count(F.lit(1)).alias("n_runs"))
    out = deliveries.join(per_status, "topic", "full").join(per_run, "topic", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "topic",
        F.coalesce("n_deliveries", zero).alias("n_deliveries"),
        F.coalesce("n_statuses", zero).alias("n_statuses"),
        F.coalesce("n_retweets", zero).alias("n_retweets"),
        F.coalesce("n_authors", zero).alias("n_authors"),
        "first_created_at",
        "last_created_at",
        F.coalesce("n_runs", zero).alias("n_runs"),
    )


def stopword_share(distinct: DataFrame, stopwords: list[str]) -> DataFrame:
    """Per normalised language: cleaned words, how many are stop words, and the share."""
    text = F.when(_is_rt(), F.col("retweeted_status.text")).otherwise(F.col("text"))
    words = words_col(clean_col(text))
    is_stop = (lambda w: w.isin(*stopwords)) if stopwords else (lambda w: F.lit(False))
    per = distinct.select(
        normalized_lang(F.col("lang")).alias("lang"),
        F.size(words).alias("nw"),
        F.size(F.filter(words, is_stop)).alias("ns"),
    )
    agg = per.groupBy("lang").agg(F.sum("nw").cast("bigint").alias("n_words"), F.sum("ns").cast("bigint").alias("n_stop"))
    return agg.select("lang", "n_words", "n_stop", F.try_divide(F.col("n_stop"), F.col("n_words")).cast("double").alias("share"))


def duplicate_texts(distinct: DataFrame, min_authors: int = 3) -> DataFrame:
    """Cleaned original texts posted by at least ``min_authors`` distinct authors."""
    base = distinct.where(~_is_rt() & _author().isNotNull()).select(
        clean_col(F.col("text")).alias("clean"), _author().alias("author"), "created_at"
    ).where(F.col("clean") != "")
    agg = base.groupBy("clean").agg(
        F.count(F.lit(1)).alias("n_statuses"),
        F.count_distinct("author").alias("n_authors"),
        F.min("created_at").alias("first_created_at"),
    )
    return agg.where(F.col("n_authors") >= min_authors)


def author_sessions(distinct: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of an author's statuses separated by more than ``gap_minutes`` of silence.

    Sessionising one author's whole timeline in a single window partition would
    put a very active author in one task. Instead each author's timeline is cut
    into UTC days: sessions are found inside each (author, day) piece, then the
    pieces are chained (a day's first fragment continues the previous active
    day's last one when the gap allows), and fragments are merged by a running
    sum over fragments, which are far fewer than statuses.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    rows = distinct.where(_author().isNotNull()).select(
        _author().alias("author"), F.unix_micros(F.col("created_at")).alias("ts"),
        utc_day(F.col("created_at")).alias("day"),
    )
    in_day = Window.partitionBy("author", "day").orderBy("ts")
    prev = F.lag("ts").over(in_day)
    local_new = F.when(prev.isNull() | ((F.col("ts") - prev) > F.lit(gap_us)), 1).otherwise(0)
    rows = rows.withColumn("local_new", local_new)
    rows = rows.withColumn("frag", F.sum("local_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    frags = rows.groupBy("author", "day", "frag").agg(
        F.min("ts").alias("f_start"), F.max("ts").alias("f_end"), F.count(F.lit(1)).alias("n")
    )
    by_author = Window.partitionBy("author").orderBy("f_start")
    prev_end = F.lag("f_end").over(by_author)
    starts = F.when(prev_end.isNull() | ((F.col("f_start") - prev_end) > F.lit(gap_us)), 1).otherwise(0)
    frags = frags.withColumn("starts", starts)
    frags = frags.withColumn("session", F.sum("starts").over(by_author.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = frags.groupBy("author", "session").agg(
        F.min("f_start").alias("s"), F.max("f_end").alias("e"), F.sum("n").cast("bigint").alias("n_statuses")
    )
    return sessions.select(
        "author",
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("e").alias("session_end"),
        "n_statuses",
    )


def approx_distinct_authors(statuses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct authors per topic and UTC day from a mergeable HLL sketch (every delivery counts).

    The DataSketches HLL keeps exact coupons while a group is small and moves
    to a 2^lg_k-register estimate (about 0.8% relative error at lg_k=14) as it
    grows; its memory per group is bounded and sketches of days can be merged.
    """
    return (
        statuses.where(_author().isNotNull())
        .groupBy("topic", utc_day(F.col("created_at")).alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_author(), lg_k)).alias("n_authors"))
    )


def approx_engagement_quantiles(distinct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact status count and approximate 50th, 90th and 99th percentile engagement."""
    eng = (F.coalesce(F.col("favorite_count"), F.lit(0)) + F.coalesce(F.col("retweet_count"), F.lit(0))).cast("bigint")
    q = F.percentile_approx(eng, [0.5, 0.9, 0.99], accuracy)
    return distinct.groupBy("topic").agg(F.count(F.lit(1)).alias("n_statuses"), q.alias("q")).select(
        "topic", "n_statuses", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def mention_edges(distinct: DataFrame) -> DataFrame:
    """Author-to-mentioned-user edges with occurrence and status counts (exact case)."""
    pairs = distinct.where(_author().isNotNull()).select(
        "id", _author().alias("source"), F.explode(F.coalesce("mentions", F.array().cast("array<string>"))).alias("target")
    ).where(F.col("target").isNotNull())
    per_status = pairs.groupBy("source", "target", "id").agg(F.count(F.lit(1)).alias("m"))
    return per_status.groupBy("source", "target").agg(
        F.sum("m").cast("bigint").alias("n_mentions"), F.count(F.lit(1)).alias("n_statuses")
    )
