"""Jobs over the landed statuses: activity, volume, hashtags, words, audits."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.emoji import emoji_aliases_of
from postlens.functions.text import clean_col, tokens_col
from postlens.operators import activity as AC
from postlens.operators import audit as AU
from postlens.operators import hashtags as H
from postlens.operators import words as WD
from postlens.operators.posts import resolved_text
from postlens.plans.inputs import Inputs
from postlens.sources.store import new_work_folder, source_name, write_partitioned
from postlens.sources.wordlists import collect_bounded

TREND_DAY = dt.date(2026, 3, 14)


def _tokenized(i: Inputs) -> DataFrame:
    """Distinct statuses with the tokens of their resolved text."""
    d = i.distinct_statuses()
    return d.select("id", "topic", tokens_col(clean_col(resolved_text()), i.stopword_list).alias("tokens"))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: statuses, retweets, topics and active span."""
    return AC.author_activity(Inputs(spark, folder).distinct_statuses())


def retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Per original: retweets, retweeters, span, top counter and whether it is in the data."""
    return AC.retweet_cascades(Inputs(spark, folder).distinct_statuses())


def viral_originals(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most retweeted originals."""
    return AC.viral_originals(AC.retweet_cascades(Inputs(spark, folder).distinct_statuses()), k)


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses, retweets and authors per topic and hour."""
    return AC.hourly_volume(Inputs(spark, folder).distinct_statuses())


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each language among a topic's statuses."""
    return AC.language_mix(Inputs(spark, folder).distinct_statuses())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late deliveries per topic and day, with the worst delay."""
    return AC.late_arrivals(Inputs(spark, folder).table("statuses"))


def topic_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per topic of the statuses or the runs."""
    i = Inputs(spark, folder)
    return AC.topic_overview(i.table("statuses"), i.distinct_statuses(), i.table("topic_runs"))


def stopword_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cleaned words that are stop words, per language."""
    i = Inputs(spark, folder)
    return AC.stopword_share(i.distinct_statuses(), i.stopword_list)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned texts posted as originals by at least three authors."""
    return AC.duplicate_texts(Inputs(spark, folder).distinct_statuses())


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each author: bursts separated by more than 30 minutes."""
    return AC.author_sessions(Inputs(spark, folder).distinct_statuses())


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct authors per topic and day."""
    return AC.approx_distinct_authors(Inputs(spark, folder).table("statuses"))


def approx_engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile engagement per topic."""
    return AC.approx_engagement_quantiles(Inputs(spark, folder).distinct_statuses())


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most used hashtags per topic."""
    return H.approx_top_hashtags(Inputs(spark, folder).table("statuses"))


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted author-to-mentioned-user edges."""
    return AC.mention_edges(Inputs(spark, folder).distinct_statuses())


def hashtag_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Written spellings of each hashtag."""
    return H.hashtag_spellings(Inputs(spark, folder).distinct_statuses())


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of hashtags sharing a status."""
    return H.hashtag_cooccurrence(Inputs(spark, folder).distinct_statuses())


def hashtag_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily hashtag counts with the change from the previous day."""
    return H.hashtag_daily_trend(Inputs(spark, folder).distinct_statuses())


def trending_hashtags(spark: SparkSession, folder: str, day: dt.date = TREND_DAY, min_count: int = 5,
                      factor: float = 3.0) -> DataFrame:
    """Hashtags whose count on a day jumps above their previous-week mean."""
    return H.trending_hashtags(Inputs(spark, folder).distinct_statuses(), day, min_count, factor)


def hashtag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting of each hashtag in each topic."""
    return H.hashtag_first_seen(Inputs(spark, folder).distinct_statuses())


def distinctive_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top words of each topic by tf x inverse topic frequency."""
    return WD.distinctive_words(_tokenized(Inputs(spark, folder)), k)


def bigram_counts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Most frequent bigrams per topic."""
    return WD.bigram_counts(_tokenized(Inputs(spark, folder)), k)


def validate_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Write unusable deliveries to a quarantine table in a new work folder; return which they are and why."""
    target = os.path.join(new_work_folder(spark, "validated"), "quarantine")
    usable_statuses(spark, folder, target)
    return spark.read.schema("id long, received_at timestamp, reason string").parquet(target).select("id", "received_at", "reason").distinct()


def usable_statuses(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """The deliveries that pass all checks, unchanged; the others are added to the ``quarantine`` table with the reason.

    A repeated run over a folder replaces what it has put there before.
    """
    i = Inputs(spark, folder)
    checked = AU.checked_statuses(i.table("statuses"), i.table("topic_runs"))
    write_partitioned(checked.where("reason IS NOT NULL"), quarantine, f"checks-{source_name(folder)}", time_col="received_at")
    return checked.where("reason IS NULL").drop("reason")


def dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per-id delivery table: latest counters, delivery count, first and last arrival."""
    return AU.merge_deliveries(None, Inputs(spark, folder).table("statuses"))


def keyword_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses matched by each run keyword."""
    i = Inputs(spark, folder)
    return AU.keyword_match_audit(i.distinct_statuses(), i.table("topic_runs"))


def compact_count_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Stored count deltas compacted to one row per kind, topic, day and term."""
    i = Inputs(spark, folder)
    return AU.compact_count_deltas(i.table("stored_hashtags"), i.table("stored_words"), i.table("stored_mentions"))


def emoji_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Emoji occurrences per topic and alias, in the raw resolved text."""
    i = Inputs(spark, folder)
    pairs = [(r["emoji"], r["alias"]) for r in collect_bounded(i.table("emoji_aliases"))]
    d = i.distinct_statuses()
    occ = d.select("topic", "id", F.explode(emoji_aliases_of(resolved_text(), pairs)).alias("alias"))
    return occ.groupBy("topic", "alias").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("id").alias("n_statuses")
    )


# Cross-check SQL (DuckDB dialect) over views named after the tables, for the
# default parameters. The tests compare the DataFrame plans with it.
_DISTINCT = """distinct_statuses AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"""
_UTC_DAY = "CAST(timezone('UTC', created_at) AS DATE)"

AUTHOR_ACTIVITY_SQL = f"""
WITH {_DISTINCT}
SELECT "user".screen_name AS author, count(*) AS n_statuses, count(retweeted_status) AS n_retweets,
       count(DISTINCT topic) AS n_topics, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM distinct_statuses WHERE "user".screen_name IS NOT NULL GROUP BY 1"""

RETWEET_CASCADES_SQL = f"""
WITH {_DISTINCT}
SELECT retweeted_status.id AS original_id, count(*) AS n_retweets, count(DISTINCT "user".screen_name) AS n_retweeters,
       min(created_at) AS first_retweet_at, max(created_at) AS last_retweet_at,
       max(retweeted_status.retweet_count) AS max_retweet_count,
       retweeted_status.id IN (SELECT id FROM statuses) AS in_table
FROM distinct_statuses WHERE retweeted_status.id IS NOT NULL GROUP BY 1"""

VIRAL_ORIGINALS_SQL = f"""
WITH {_DISTINCT}, c AS (
  SELECT retweeted_status.id AS original_id, count(*) AS n_retweets, count(DISTINCT "user".screen_name) AS n_retweeters
  FROM distinct_statuses WHERE retweeted_status.id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_retweets DESC, original_id) AS INTEGER) AS rank, original_id, n_retweets, n_retweeters
FROM c ORDER BY n_retweets DESC, original_id LIMIT 10"""

HOURLY_VOLUME_SQL = f"""
WITH {_DISTINCT}
SELECT topic, date_trunc('hour', timezone('UTC', created_at)) AS hour, count(*) AS n_statuses,
       count(retweeted_status) AS n_retweets, count(DISTINCT "user".screen_name) AS n_authors
FROM distinct_statuses GROUP BY 1, 2"""

LANGUAGE_MIX_SQL = f"""
WITH {_DISTINCT}, c AS (SELECT topic, lower(trim(lang)) AS lang, count(*) AS n_statuses FROM distinct_statuses GROUP BY 1, 2)
SELECT topic, lang, n_statuses, n_statuses / sum(n_statuses) OVER (PARTITION BY topic) AS share FROM c"""

LATE_ARRIVALS_SQL = f"""
SELECT topic, {_UTC_DAY} AS day, count(*) AS n_deliveries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000) AS n_late,
       max(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000))::BIGINT AS max_delay_ms
FROM statuses GROUP BY 1, 2"""

TOPIC_OVERVIEW_SQL = f"""
WITH {_DISTINCT},
d AS (SELECT topic, count(*) AS n_deliveries, min(created_at) AS f, max(created_at) AS l FROM statuses GROUP BY 1),
s AS (SELECT topic, count(*) AS n_statuses, count(retweeted_status) AS n_retweets,
             count(DISTINCT "user".screen_name) AS n_authors FROM distinct_statuses GROUP BY 1),
r AS (SELECT topic, count(*) AS n_runs FROM topic_runs GROUP BY 1),
t AS (SELECT topic FROM d UNION SELECT topic FROM r)
SELECT t.topic, coalesce(n_deliveries, 0) AS n_deliveries, coalesce(n_statuses, 0) AS n_statuses,
       coalesce(n_retweets, 0) AS n_retweets, coalesce(n_authors, 0) AS n_authors,
       d.f AS first_created_at, d.l AS last_created_at, coalesce(n_runs, 0) AS n_runs
FROM t LEFT JOIN d USING (topic) LEFT JOIN s USING (topic) LEFT JOIN r USING (topic)"""

MENTION_EDGES_SQL = f"""
WITH {_DISTINCT},
p AS (SELECT id, "user".screen_name AS source, unnest(mentions) AS target FROM distinct_statuses
      WHERE "user".screen_name IS NOT NULL)
SELECT source, target, count(*) AS n_mentions, count(DISTINCT id) AS n_statuses FROM p
WHERE target IS NOT NULL GROUP BY 1, 2"""

HASHTAG_SPELLINGS_SQL = f"""
WITH {_DISTINCT}, o AS (SELECT unnest(hashtags) AS spelling FROM distinct_statuses)
SELECT lower(spelling) AS term, spelling, count(*) AS n_occurrences FROM o WHERE spelling IS NOT NULL GROUP BY 1, 2"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {_DISTINCT},
t AS (SELECT DISTINCT id, lower(unnest(hashtags)) AS term FROM distinct_statuses),
t2 AS (SELECT * FROM t WHERE term IS NOT NULL)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_statuses
FROM t2 a JOIN t2 b ON a.id = b.id AND a.term < b.term GROUP BY 1, 2"""

HASHTAG_DAILY_TREND_SQL = f"""
WITH {_DISTINCT},
o AS (SELECT topic, {_UTC_DAY} AS day, lower(unnest(hashtags)) AS term FROM distinct_statuses),
c AS (SELECT topic, term, day, count(*) AS n FROM o WHERE term IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.topic, c.term, c.day, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS change
FROM c LEFT JOIN c p ON p.topic = c.topic AND p.term = c.term AND p.day = c.day - INTERVAL 1 DAY"""

TRENDING_HASHTAGS_SQL = f"""
WITH {_DISTINCT},
o AS (SELECT topic, {_UTC_DAY} AS day, lower(unnest(hashtags)) AS term FROM distinct_statuses),
c AS (SELECT topic, term,
             count(*) FILTER (WHERE day = DATE '2026-03-14') AS n_day,
             count(*) FILTER (WHERE day >= DATE '2026-03-07' AND day < DATE '2026-03-14') / 7.0 AS baseline
      FROM o WHERE term IS NOT NULL GROUP BY 1, 2)
SELECT topic, term, n_day, baseline::DOUBLE AS baseline,
       CASE WHEN baseline > 0 THEN n_day / baseline END::DOUBLE AS ratio
FROM c WHERE n_day >= 5 AND n_day >= 3 * baseline"""

HASHTAG_FIRST_SEEN_SQL = f"""
WITH {_DISTINCT},
t AS (SELECT DISTINCT id, topic, created_at, lower(unnest(hashtags)) AS term FROM distinct_statuses)
SELECT topic, term, min(created_at) AS first_created_at, arg_min(id, (created_at, id)) AS first_id, count(*) AS n_statuses
FROM t WHERE term IS NOT NULL GROUP BY 1, 2"""

VALIDATE_STATUSES_SQL = """
WITH s AS (
  SELECT id, received_at,
    CASE
      WHEN topic NOT IN (SELECT topic FROM topic_runs) THEN 'unknown topic'
      WHEN (CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status."user".screen_name ELSE "user".screen_name END)
           IS NULL
        OR (CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status."user".screen_name ELSE "user".screen_name END)
           = '' THEN 'no author'
      WHEN (CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.text ELSE text END) IS NULL THEN 'no text'
      WHEN received_at < created_at THEN 'clock skew'
      WHEN (CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.favorite_count ELSE favorite_count END) IS NULL
        OR (CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.retweet_count ELSE retweet_count END) IS NULL
        OR (CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.favorite_count ELSE favorite_count END) < 0
        OR (CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.retweet_count ELSE retweet_count END) < 0
        THEN 'bad counter'
    END AS reason
  FROM statuses)
SELECT DISTINCT id, received_at, reason FROM s WHERE reason IS NOT NULL"""

DEDUPE_DELIVERIES_SQL = """
SELECT id, arg_max(topic, received_at) AS topic, arg_max(favorite_count, received_at) AS favorite_count,
       arg_max(retweet_count, received_at) AS retweet_count, count(*) AS n_deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM statuses GROUP BY id"""

COMPACT_COUNT_DELTAS_SQL = """
WITH a AS (
  SELECT 'hashtag' AS kind, * FROM stored_hashtags UNION ALL
  SELECT 'word' AS kind, * FROM stored_words UNION ALL
  SELECT 'mention' AS kind, * FROM stored_mentions)
SELECT kind, topic, CAST(timezone('UTC', created_at) AS DATE) AS day, term,
       sum(frequency)::BIGINT AS frequency, count(*) AS n_rows
FROM a GROUP BY 1, 2, 3, 4"""

APPROX_ENGAGEMENT_COUNTS_SQL = f"""
WITH {_DISTINCT}
SELECT topic, count(*) AS n_statuses FROM distinct_statuses GROUP BY 1"""

APPROX_TOP_HASHTAGS_SQL = """
WITH o AS (SELECT topic, lower(unnest(hashtags)) AS term FROM statuses),
c AS (SELECT topic, term, count(*) AS frequency FROM o WHERE term IS NOT NULL GROUP BY 1, 2)
SELECT topic, term, frequency FROM c
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY frequency DESC, term) <= 10"""
