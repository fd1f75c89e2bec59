"""Checks and maintenance of landed data: validation, delivery merge, keyword audit, count compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import clean_col, words_col
from postlens.functions.timecols import utc_day
from postlens.operators.posts import broadcast_if_small, keyword_matches, resolved_text

MAX_BROADCAST_TOPICS = 100_000


def checked_statuses(statuses: DataFrame, runs: DataFrame) -> DataFrame:
    """Every delivery unchanged, with the first ``reason`` that makes it unusable (null when there is none).

    Order of checks: unknown topic, no author, no text, clock skew, bad counter.
    The known topics come from the (small, size-checked) run table and are
    joined by broadcast, so validation is a single pass over the deliveries.
    """
    topics = broadcast_if_small(runs.select(F.col("topic").alias("known_topic")).distinct(), MAX_BROADCAST_TOPICS)
    j = statuses.join(topics, F.col("topic") == F.col("known_topic"), "left")
    is_rt = F.col("retweeted_status").isNotNull()
    author = F.when(is_rt, F.col("retweeted_status.user.screen_name")).otherwise(F.col("user.screen_name"))
    fav = F.when(is_rt, F.col("retweeted_status.favorite_count")).otherwise(F.col("favorite_count"))
    rtc = F.when(is_rt, F.col("retweeted_status.retweet_count")).otherwise(F.col("retweet_count"))
    bad_counter = fav.isNull() | rtc.isNull() | (fav < 0) | (rtc < 0)
    reason = (
        F.when(F.col("known_topic").isNull(), "unknown topic")
        .when(author.isNull() | (author == ""), "no author")
        .when(resolved_text().isNull(), "no text")
        .when(F.col("received_at") < F.col("created_at"), "clock skew")
        .when(bad_counter, "bad counter")
    )
    return j.select(*statuses.columns, reason.alias("reason"))


DELIVERY_STATE = ("topic", "favorite_count", "retweet_count")


def delivery_summary(statuses: DataFrame) -> DataFrame:
    """One row per id: latest delivery's topic and counters, delivery count, first and last arrival."""
    latest = F.max_by(F.struct(*DELIVERY_STATE), F.col("received_at")).alias("l")
    agg = statuses.groupBy("id").agg(
        latest,
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select("id", *[F.col(f"l.{c}").alias(c) for c in DELIVERY_STATE],
                      "n_deliveries", "first_received_at", "last_received_at")


def merge_deliveries(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of deliveries into the per-id delivery table.

    New ids are inserted; known ids take the counters of whichever delivery is
    latest and add up their delivery counts. The merge is an aggregation of the
    union, so any order of batches gives the same table.
    """
    incoming = delivery_summary(batch)
    if current is None:
        return incoming
    both = current.select(*incoming.columns).unionByName(incoming)
    latest = F.max_by(F.struct(*DELIVERY_STATE), F.col("last_received_at")).alias("l")
    agg = both.groupBy("id").agg(
        latest,
        F.sum("n_deliveries").cast("bigint").alias("n_deliveries"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return agg.select("id", *[F.col(f"l.{c}").alias(c) for c in DELIVERY_STATE],
                      "n_deliveries", "first_received_at", "last_received_at")


def keyword_match_audit(distinct: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and keyword (as written): the distinct statuses of the run's topic it matches.

    Keywords are few: each (run, keyword) row is broadcast and joined to the
    statuses on topic with the keyword test as join condition, and the matches
    are counted with a partial aggregation.
    """
    kws = runs.select("run_id", "topic", F.explode(F.array_distinct("keywords")).alias("keyword")).where(
        F.col("keyword").isNotNull()
    )
    kws = kws.withColumn("kw_words", words_col(clean_col(F.col("keyword"))))
    st = distinct.select(F.col("topic").alias("s_topic"), words_col(clean_col(resolved_text())).alias("words"))
    small = broadcast_if_small(kws, MAX_BROADCAST_TOPICS)
    matched = st.join(small, (F.col("s_topic") == F.col("topic")) & keyword_matches(F.col("kw_words"), F.col("words")))
    counts = matched.groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("n_statuses"))
    return kws.join(counts, ["run_id", "keyword"], "left").select(
        "run_id", "topic", "keyword", F.coalesce("n_statuses", F.lit(0).cast("bigint")).alias("n_statuses")
    )


def compact_count_deltas(hashtags: DataFrame, words: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per (kind, topic, UTC day, term): summed frequency and number of rows summed."""
    parts = [
        hashtags.withColumn("kind", F.lit("hashtag")),
        words.withColumn("kind", F.lit("word")),
        mentions.withColumn("kind", F.lit("mention")),
    ]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allrows.groupBy("kind", "topic", utc_day(F.col("created_at")).alias("day"), "term").agg(
        F.sum("frequency").cast("bigint").alias("frequency"), F.count(F.lit(1)).alias("n_rows")
    )
