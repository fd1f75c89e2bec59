"""Author profiles: one current profile per user key, and enrichment of ranked users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower
from postlens.functions.timecols import utc_day

PROFILE_FIELDS = ("screen_name", "fetched_at", "name", "description", "image_url", "followers_count")


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One row per ``user_key`` (screen name, ASCII lower-cased): the latest snapshot and the snapshot count.

    An arg-max aggregation, so the result does not depend on the order in which
    snapshots arrive; a newer null field replaces an older value.
    """
    latest = F.max_by(F.struct(*PROFILE_FIELDS), F.col("fetched_at")).alias("p")
    return (
        profiles.withColumn("user_key", ascii_lower(F.col("screen_name")))
        .groupBy("user_key")
        .agg(latest, F.count(F.lit(1)).alias("n_snapshots"))
        .select("user_key", *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS], "n_snapshots")
    )


def upsert_profiles(current: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Merge new snapshots into a current profile table (as produced by :func:`merge_profiles`).

    The result equals :func:`merge_profiles` over all snapshots ever merged,
    whatever the order of batches: the latest snapshot wins per user key and
    snapshot counts add up.
    """
    incoming = merge_profiles(snapshots)
    if current is None:
        return incoming
    both = current.select(*incoming.columns).unionByName(incoming)
    latest = F.max_by(F.struct(*PROFILE_FIELDS), F.col("fetched_at")).alias("p")
    return both.groupBy("user_key").agg(latest, F.sum("n_snapshots").cast("bigint").alias("n_snapshots")).select(
        "user_key", *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS], "n_snapshots")


def enrich_ranked_users(ranked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the current profile of each ranked term (matched on ASCII-lower-cased screen name).

    ``ranked`` holds at most ``k`` rows (a top-k result), so it is broadcast to
    semi-join the profile snapshots before they are merged: only the profiles
    of the listed users are shuffled.
    """
    keys = ranked.select(ascii_lower(F.col("term")).alias("user_key")).distinct()
    wanted = profiles.join(F.broadcast(keys), ascii_lower(F.col("screen_name")) == F.col("user_key"), "left_semi")
    merged = merge_profiles(wanted)
    return ranked.withColumn("user_key", ascii_lower(F.col("term"))).join(merged, "user_key", "left").drop("user_key")


def daily_reach(statuses: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(topic, day, n_authors, n_unknown, reach)``: the followers that a topic's authors of a day had by the end of it.

    An as-of join without a join: the days on which an author posted and the
    days on which the author's profile was fetched lie in one ordered list per
    author, and each posting day takes the latest count before it. Both sides are
    reduced to a row per day first, so a busy author has few.
    """
    account = ascii_lower(F.col("user.screen_name")).alias("account")
    posted = statuses.select(account, utc_day(F.col("created_at")).alias("day"), "topic").where("account IS NOT NULL").distinct()
    counts = profiles.where(F.col("followers_count").isNotNull()).groupBy(
        ascii_lower(F.col("screen_name")).alias("account"), utc_day(F.col("fetched_at")).alias("day")).agg(
        F.max(F.struct("fetched_at", "followers_count"))["followers_count"].alias("followers"))
    events = posted.withColumn("followers", F.lit(None).cast("long")).unionByName(counts.withColumn("topic", F.lit(None).cast("string")))
    # Profiles, which have no topic, come before the posts of their day.
    until = Window.partitionBy("account").orderBy("day", F.col("topic").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumn("followers", F.last("followers", ignorenulls=True).over(until)).where("topic IS NOT NULL")
    return known.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_authors"), F.count_if(F.col("followers").isNull()).alias("n_unknown"),
        F.coalesce(F.sum("followers"), F.lit(0)).cast("long").alias("reach"))
