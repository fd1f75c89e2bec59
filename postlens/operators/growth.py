"""How engagement with originals grows, and whether accounts stay with a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower
from postlens.functions.timecols import utc_day


def engagement_growth(statuses: DataFrame) -> DataFrame:
    """``(original_id, day, likes, retweets, new_likes, new_retweets)``: counters of every original by the end of each day.

    Every delivery reports the counters of one original: its own, or those of
    the status it retweets. Reports are reduced to the greatest of a day before
    days are compared, so a viral original costs a row per day and not one per
    retweet. Counters never fall; a day without a report has no row.
    """
    is_retweet = F.col("retweeted_status").isNotNull()

    def reported(name: str) -> Column:
        return F.when(is_retweet, F.col(f"retweeted_status.{name}")).otherwise(F.col(name))

    days = statuses.select(
        reported("id").alias("original_id"), utc_day(F.col("received_at")).alias("day"),
        reported("favorite_count").alias("likes"), reported("retweet_count").alias("retweets"),
    ).where("original_id IS NOT NULL").groupBy("original_id", "day").agg(F.max("likes").alias("likes"), F.max("retweets").alias("retweets"))
    by_day = Window.partitionBy("original_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    grown = days.select("original_id", "day", F.max("likes").over(so_far).alias("likes"), F.max("retweets").over(so_far).alias("retweets"))
    return grown.select("*", *[(F.col(c) - F.lag(c).over(by_day)).alias(f"new_{c}") for c in ("likes", "retweets")])


def audience_retention(statuses: DataFrame) -> DataFrame:
    """``(topic, cohort_week, week, cohort_size, n_active, share)``: of the accounts that joined a topic in a week, those active later.

    Weeks start on Monday (UTC). An account's weeks in a topic are gathered in
    one aggregation, so an account that posts all day weighs no more than others.
    """
    monday = F.next_day(F.date_sub(utc_day(F.col("created_at")), 7), "Mon")
    accounts = statuses.select("topic", ascii_lower(F.col("user.screen_name")).alias("account"), monday.alias("week")).where(
        "account IS NOT NULL").groupBy("topic", "account").agg(F.collect_set("week").alias("weeks"))
    active = accounts.select("topic", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "topic", "cohort_week", "week").agg(F.count(F.lit(1)).alias("n_active"))
    # All of a cohort are active in its first week.
    size = F.max("n_active").over(Window.partitionBy("topic", "cohort_week"))
    return active.select("topic", "cohort_week", "week", size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("share"))
