"""Jobs that watch a collection: campaigns, events, reach, silences, viral originals; and the erasure of authors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import campaigns, erasure, profiles, timeline
from postlens.plans.inputs import Inputs
from postlens.sources.store import new_work_folder
from postlens.streaming import alerts


def coordinated_accounts(spark: SparkSession, folder: str, hours: float = 1, least_words: int = 5) -> DataFrame:
    """Accounts that post the same text at nearly the same time, with their groups."""
    return campaigns.coordinated_accounts(Inputs(spark, folder).table("statuses"), hours, least_words)


def event_timeline(spark: SparkSession, folder: str, least: int = 10, factor: float = 3) -> DataFrame:
    """The events of each topic and what they were about."""
    return timeline.event_timeline(Inputs(spark, folder).table("statuses"), least, factor)


def collection_gaps(spark: SparkSession, folder: str, hours: float = 1) -> DataFrame:
    """Silences of each collection run."""
    i = Inputs(spark, folder)
    return timeline.collection_gaps(i.table("statuses"), i.table("topic_runs"), hours)


def daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Followers of each topic's authors per day, as they were known on that day."""
    i = Inputs(spark, folder)
    return profiles.daily_reach(i.table("statuses"), i.table("profiles"))


def early_viral_alerts(spark: SparkSession, folder: str, hours: float = 24, least: int = 3) -> DataFrame:
    """Run the alerts as a stream over the landed statuses; return the alerts that stand at the end."""
    work = new_work_folder(spark, "alerts")
    target = os.path.join(work, "tables")
    alerts.early_viral_alerts(spark, folder, target, os.path.join(work, "checkpoint"), hours, least)
    return alerts.read_alerts(spark, target)


def erase_authors(spark: SparkSession, folder: str, names: tuple[str, ...] = ("dailyfeedbot", "civic_watch")) -> DataFrame:
    """Write all tables without the named authors into a new work folder; return how many rows went and stayed."""
    return erasure.erase_authors(spark, folder, new_work_folder(spark, "erased"), list(names))


# Cross-check SQL (DuckDB dialect) over views named after the tables.
EVENT_TIMELINE_SQL = """
WITH s AS (SELECT *, epoch_us(created_at) // 3600000000 AS hour FROM statuses),
h AS (SELECT topic, hour, count(DISTINCT id) AS n FROM s GROUP BY ALL),
b AS (
  SELECT h.*, coalesce((SELECT sum(p.n) FROM h p WHERE p.topic = h.topic AND p.hour BETWEEN h.hour - 24 AND h.hour - 1), 0) AS before
  FROM h),
k AS (
  SELECT topic, hour, n, hour - row_number() OVER (PARTITION BY topic ORDER BY hour) AS run FROM b
  WHERE n >= 10 AND 24 * n >= 3 * before AND hour >= 24 + (SELECT min(hour) FROM h f WHERE f.topic = b.topic)),
e AS (SELECT topic, run, min(hour) AS first, max(hour) AS last, max(n) AS peak_n FROM k GROUP BY ALL),
d AS (SELECT e.topic, e.first, s.id, s.hashtags, s.retweeted_status.id AS original FROM e JOIN s ON s.topic = e.topic AND s.hour BETWEEN e.first AND e.last),
t AS (
  SELECT topic, first, term FROM (SELECT topic, first, id, lower(unnest(hashtags)) AS term FROM d) WHERE term IS NOT NULL
  GROUP BY topic, first, term QUALIFY row_number() OVER (PARTITION BY topic, first ORDER BY count(DISTINCT id) DESC, term) = 1),
o AS (
  SELECT topic, first, original FROM d WHERE original IS NOT NULL
  GROUP BY topic, first, original QUALIFY row_number() OVER (PARTITION BY topic, first ORDER BY count(DISTINCT id) DESC, original) = 1)
SELECT topic, to_timestamp(first * 3600) AS event_start, to_timestamp((last + 1) * 3600) AS event_end,
       (SELECT count(DISTINCT id) FROM d WHERE d.topic = e.topic AND d.first = e.first) AS n_statuses, peak_n,
       t.term AS top_hashtag, o.original AS top_original_id
FROM e LEFT JOIN t USING (topic, first) LEFT JOIN o USING (topic, first)"""

COLLECTION_GAPS_SQL = """
WITH r AS (
  SELECT run_id, topic, started_at AS a, coalesce(stopped_at, (SELECT max(received_at) FROM statuses)) AS z FROM topic_runs),
m AS (
  SELECT run_id, topic, unnest([a, z]) AS moment FROM r WHERE z > a
  UNION SELECT run_id, r.topic, received_at FROM r JOIN statuses s ON s.topic = r.topic AND received_at BETWEEN a AND z WHERE z > a),
n AS (SELECT run_id, topic, lag(moment) OVER (PARTITION BY run_id ORDER BY moment) AS gap_start, moment AS gap_end FROM m)
SELECT run_id, topic, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM n WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000"""

DAILY_REACH_SQL = """
WITH a AS (
  SELECT DISTINCT topic, created_at::DATE AS day, translate(user.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account
  FROM statuses WHERE user.screen_name IS NOT NULL),
p AS (
  SELECT translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account, fetched_at, followers_count
  FROM profiles WHERE followers_count IS NOT NULL),
f AS (
  SELECT a.topic, a.day, a.account, p.followers_count FROM a LEFT JOIN p ON p.account = a.account AND p.fetched_at::DATE <= a.day
  QUALIFY row_number() OVER (PARTITION BY a.topic, a.day, a.account ORDER BY fetched_at DESC, followers_count DESC) = 1)
SELECT topic, day, count(*) AS n_authors, count(*) - count(followers_count) AS n_unknown,
       coalesce(sum(followers_count), 0)::BIGINT AS reach
FROM f GROUP BY ALL"""

EARLY_VIRAL_ALERTS_SQL = """
WITH p AS (SELECT id AS original_id, min(created_at) AS posted_at FROM statuses GROUP BY ALL),
r AS (SELECT retweeted_status.id AS original_id, id, min(created_at) AS moment FROM statuses WHERE retweeted_status.id IS NOT NULL GROUP BY ALL),
e AS (SELECT original_id, posted_at, moment FROM p JOIN r USING (original_id) WHERE moment BETWEEN posted_at AND posted_at + INTERVAL 24 HOUR)
SELECT original_id, posted_at, list_sort(list(moment))[3] AS alert_at, count(*) AS n_early FROM e GROUP BY ALL HAVING count(*) >= 3"""

ERASE_AUTHORS_SQL = """
WITH t AS (
  SELECT 'statuses' AS table_name, coalesce(lower(user.screen_name) IN ('dailyfeedbot', 'civic_watch'), false)
         OR coalesce(lower(retweeted_status.user.screen_name) IN ('dailyfeedbot', 'civic_watch'), false) AS gone FROM statuses
  UNION ALL SELECT 'profiles', lower(screen_name) IN ('dailyfeedbot', 'civic_watch') FROM profiles
  UNION ALL SELECT 'stored_tweets', coalesce(lower(user_name) IN ('dailyfeedbot', 'civic_watch'), false) FROM stored_tweets
  UNION ALL SELECT 'stored_sentiment', id IN (SELECT id FROM stored_tweets WHERE lower(user_name) IN ('dailyfeedbot', 'civic_watch'))
            FROM stored_sentiment
  UNION ALL SELECT 'stored_mentions', lower(term) IN ('dailyfeedbot', 'civic_watch') FROM stored_mentions)
SELECT table_name, count(*) FILTER (gone) AS n_erased, count(*) FILTER (NOT gone) AS n_kept FROM t GROUP BY ALL"""
