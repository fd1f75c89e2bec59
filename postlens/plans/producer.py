"""Producer-side jobs: word lists, text cleaning, posts, channel messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import posts as P
from postlens.plans.inputs import Inputs
from postlens.sources import channels as C
from postlens.sources import store
from postlens.sources import wordlists as W

POST_COLUMNS = ["id", "created_at", "topic", "lang", "text", "user_name", "like_count", "retweet_count",
                "is_retweet", "hashtags", "mentions", "clean", "tokens"]


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word file as a clean set of words."""
    return W.load_stopwords(Inputs(spark, folder).table("stopword_lines"))


def load_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The emotion word files as (lang, emotion, term) entries."""
    return W.load_lexicon(Inputs(spark, folder).table("lexicon_lines"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text and tokens of each status's resolved text."""
    i = Inputs(spark, folder)
    return P.clean_statuses(i.table("statuses"), i.stopword_list)


def ingest_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Posts: landed statuses collapsed by id, resolved, cleaned and kept by their runs' filters."""
    return Inputs(spark, folder).posts().select(*POST_COLUMNS)


def write_posts(spark: SparkSession, folder: str, target: str, batch: str | None = None) -> None:
    """Write the posts of the landed statuses into a table partitioned by topic and day.

    The layout and the per-row ``version``/``sign`` columns are those the
    streaming post pipeline writes, so batch and streaming runs read back the
    same posts with :func:`postlens.streaming.jobs.read_post_tables`. Each
    landing folder has a ``batch`` partition of its own, so another folder adds
    to the table and a repeated run replaces what it wrote before.
    """
    batch = batch or f"batch-{store.source_name(folder)}"
    i = Inputs(spark, folder)
    posts = P.latest_delivery(i.table("statuses"))
    versioned = posts.withColumn("version", F.unix_micros("received_at")).withColumn("sign", F.lit(1))
    out = P.posts_from_deliveries(versioned, i.table("topic_runs"), i.stopword_list, carry=("version", "sign"))
    store.write_partitioned(out.select(*POST_COLUMNS, "version", "sign"), os.path.join(target, "posts"), batch)


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The five channel messages of every post."""
    return C.route_messages(Inputs(spark, folder).posts())


def parse_channel_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tweet rows of the landed 'tweet' messages, repeats once, malformed ones left out."""
    return C.parse_tweet_messages(Inputs(spark, folder).table("channel_messages"))


def channel_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: landed rows, distinct messages, malformed messages, null keys."""
    return C.channel_audit(Inputs(spark, folder).table("channel_messages"))


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed landed messages with the reason."""
    return C.quarantine(Inputs(spark, folder).table("channel_messages"))


# Cross-check SQL (DuckDB dialect) over views named after the tables.
LOAD_STOPWORDS_SQL = r"""
SELECT DISTINCT regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g') AS word
FROM stopword_lines
WHERE regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g') <> ''"""

LOAD_LEXICON_SQL = r"""
WITH e AS (
  SELECT CASE WHEN regexp_extract(file, '([^/]+)/[^/]+$', 1) = 'emoji' THEN NULL
              ELSE regexp_extract(file, '([^/]+)/[^/]+$', 1) END AS lang,
         regexp_extract(file, '([^/]+)\.txt$', 1) AS emotion,
         regexp_replace(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''),
                        '^[ \t]+|[ \t]+$', '', 'g') AS term
  FROM lexicon_lines)
SELECT DISTINCT lang, emotion, term FROM e WHERE term <> ''"""

CHANNEL_MESSAGE_AUDIT_SQL = r"""
WITH m AS (
  SELECT channel, kafka_partition, kafka_offset, count(*) AS copies, any_value(value) AS value, any_value(key) AS key
  FROM channel_messages GROUP BY 1, 2, 3),
f AS (SELECT *, string_split(value, '£&€') AS parts FROM m),
b AS (
  SELECT *, CASE
    WHEN channel = 'tweet' THEN
      value IS NULL OR len(parts) < 6
      OR NOT regexp_full_match(parts[len(parts) - 4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
      OR try_strptime(parts[len(parts) - 4], '%Y-%m-%d %H:%M:%S.%g') IS NULL
      OR NOT regexp_full_match(parts[len(parts) - 1], '[+-]?[0-9]+') OR TRY_CAST(parts[len(parts) - 1] AS BIGINT) IS NULL
      OR NOT regexp_full_match(parts[len(parts)], '[+-]?[0-9]+') OR TRY_CAST(parts[len(parts)] AS BIGINT) IS NULL
    ELSE value IS NULL OR strpos(value, ';') = 0 END AS bad
  FROM f)
SELECT channel, sum(copies)::BIGINT AS n_rows, count(*) AS n_messages, count(*) FILTER (WHERE bad) AS n_malformed,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key
FROM b GROUP BY 1"""

PARSE_CHANNEL_MESSAGES_SQL = r"""
WITH m AS (
  SELECT * FROM channel_messages WHERE channel = 'tweet'
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY kafka_ts) = 1),
f AS (SELECT kafka_partition, kafka_offset, string_split(value, '£&€') AS parts FROM m WHERE value IS NOT NULL),
g AS (SELECT *, len(parts) AS n FROM f WHERE len(parts) >= 6),
h AS (
  SELECT kafka_partition, kafka_offset, parts[n - 4] AS stamp, parts[n - 3] AS user_name, parts[n - 2] AS topic,
         parts[n - 1] AS likes, parts[n] AS rts, array_to_string(parts[1:n - 5], '£&€') AS text
  FROM g)
SELECT kafka_partition, kafka_offset, timezone('UTC', try_strptime(stamp, '%Y-%m-%d %H:%M:%S.%g')) AS created_at,
       topic, text, user_name, TRY_CAST(likes AS BIGINT) AS like_count, TRY_CAST(rts AS BIGINT) AS retweet_count
FROM h
WHERE regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
  AND try_strptime(stamp, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
  AND regexp_full_match(likes, '[+-]?[0-9]+') AND TRY_CAST(likes AS BIGINT) IS NOT NULL
  AND regexp_full_match(rts, '[+-]?[0-9]+') AND TRY_CAST(rts AS BIGINT) IS NOT NULL"""
