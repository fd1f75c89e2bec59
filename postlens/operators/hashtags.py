"""Hashtag analyses over landed statuses: spellings, co-occurrence, daily trends, first sightings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.timecols import utc_day

def _empty() -> Column:
    return F.array().cast("array<string>")



def tag_terms(col: str = "hashtags") -> Column:
    """Non-null hashtag elements lower-cased by Unicode default rules, repeats kept."""
    tags = F.coalesce(F.col(col), _empty())
    return F.transform(F.filter(tags, lambda t: t.isNotNull()), lambda t: F.lower(t))


def carried_terms(col: str = "hashtags") -> Column:
    """Distinct lower-cased terms a status carries."""
    return F.array_distinct(tag_terms(col))


def hashtag_spellings(distinct: DataFrame) -> DataFrame:
    """``(term, spelling, n_occurrences)`` of every written form of each hashtag."""
    occ = distinct.select(F.explode(F.coalesce("hashtags", _empty())).alias("spelling")).where(F.col("spelling").isNotNull())
    return occ.groupBy(F.lower("spelling").alias("term"), "spelling").agg(F.count(F.lit(1)).alias("n_occurrences"))


def hashtag_cooccurrence(distinct: DataFrame) -> DataFrame:
    """Unordered pairs of different terms on a common status, with the number of such statuses.

    Pairs are formed inside each status from its own (sorted, distinct) tag list,
    so the work is per row and a popular tag costs nothing extra; the pair counts
    are one partial-then-final aggregation.
    """
    tags = F.col("_tags")
    n = F.size(tags)
    pairs = F.flatten(
        F.transform(tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(n - i - 1, F.lit(0))),
                                                   lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))))
    )
    sorted_tags = distinct.select(F.array_sort(carried_terms()).alias("_tags"))
    exploded = sorted_tags.select(F.explode(pairs).alias("p")).select("p.term_a", "p.term_b")
    return exploded.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n_statuses"))


def daily_counts(distinct: DataFrame) -> DataFrame:
    """``(topic, term, day, n)``: hashtag occurrences per topic, term and UTC day."""
    occ = distinct.select("topic", utc_day(F.col("created_at")).alias("day"), F.explode(tag_terms()).alias("term"))
    return occ.groupBy("topic", "term", "day").agg(F.count(F.lit(1)).alias("n"))


def hashtag_daily_trend(distinct: DataFrame) -> DataFrame:
    """Daily counts with the previous day's count (0 when absent) and the change.

    After aggregation a (topic, term) has at most one row per day, so the lag
    window's partitions stay small even for the busiest tag.
    """
    daily = daily_counts(distinct)
    w = Window.partitionBy("topic", "term").orderBy("day")
    prev_day, prev_n = F.lag("day").over(w), F.lag("n").over(w)
    prev = F.when(prev_day == F.date_sub(F.col("day"), 1), prev_n).otherwise(F.lit(0)).cast("bigint")
    out = daily.withColumn("prev_n", prev)
    return out.select("topic", "term", "day", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"))


def trending_hashtags(distinct: DataFrame, day: dt.date, min_count: int = 5, factor: float = 3.0) -> DataFrame:
    """Terms whose count on ``day`` is at least ``min_count`` and ``factor`` times their previous-week mean."""
    daily = daily_counts(distinct).where(
        (F.col("day") >= F.lit(day - dt.timedelta(days=7))) & (F.col("day") <= F.lit(day))
    )
    agg = daily.groupBy("topic", "term").agg(
        F.coalesce(F.sum(F.when(F.col("day") == F.lit(day), F.col("n"))), F.lit(0)).cast("bigint").alias("n_day"),
        (F.coalesce(F.sum(F.when(F.col("day") < F.lit(day), F.col("n"))), F.lit(0)) / F.lit(7.0)).alias("baseline"),
    )
    trend = agg.where((F.col("n_day") >= min_count) & (F.col("n_day") >= F.lit(factor) * F.col("baseline")))
    ratio = F.when(F.col("baseline") > 0, F.col("n_day") / F.col("baseline"))
    return trend.select("topic", "term", "n_day", "baseline", ratio.alias("ratio"))


def hashtag_first_seen(distinct: DataFrame) -> DataFrame:
    """Per topic and term: first posting time, smallest id at that time, and number of statuses."""
    occ = distinct.select("topic", "created_at", "id", F.explode(carried_terms()).alias("term"))
    agg = occ.groupBy("topic", "term").agg(
        F.min(F.struct("created_at", "id")).alias("first"), F.count(F.lit(1)).alias("n_statuses")
    )
    return agg.select("topic", "term", F.col("first.created_at").alias("first_created_at"),
                      F.col("first.id").alias("first_id"), "n_statuses")


def approx_top_hashtags(statuses: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Up to ``k`` most used hashtags per topic (every delivery counts), from a frequent-items sketch.

    A topic's sketch follows at most ``tracked`` terms at a time, whatever the
    number of hashtags, and sketches of tasks merge. Counts are exact up to
    that many terms; beyond, a count is off by at most about ``3.5 / tracked`` of
    the topic's hashtags.
    """
    occ = statuses.select("topic", F.explode(tag_terms()).alias("term"))
    # More terms than wanted are asked for, so that ties at the end are settled by the term.
    sketch = F.call_function("approx_top_k", F.col("term"), F.lit(10 * k), F.lit(tracked))
    found = occ.groupBy("topic").agg(sketch.alias("found"))
    ordered = F.slice(F.array_sort(F.transform("found", lambda f: F.struct((-f["count"]).alias("n"), f["item"].alias("term")))), 1, k)
    return found.select("topic", F.explode(ordered).alias("t")).select("topic", "t.term", (-F.col("t.n")).alias("frequency"))
