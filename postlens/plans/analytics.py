"""The analytics app's questions over the stored tables, as jobs.

Defaults: topic ``matchday``; ranged jobs use 2026-03-09 00:00:00.000 to
2026-03-16 00:00:00.000 (UTC, strict at both ends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import profiles as PR
from postlens.operators import stored as S
from postlens.plans.inputs import Inputs

TOPIC = "matchday"
START = "2026-03-09 00:00:00.000"
END = "2026-03-16 00:00:00.000"


def tweet_count(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Number of stored tweets of a topic, retweets included."""
    return S.tweet_count(Inputs(spark, folder).table("stored_tweets"), topic)


def tweet_count_range(spark: SparkSession, folder: str, topic: str = TOPIC, start=START, end=END) -> DataFrame:
    """Number of stored tweets of a topic written strictly inside a range."""
    return S.tweet_count(Inputs(spark, folder).table("stored_tweets"), topic, start, end)


def hashtag_totals(spark: SparkSession, folder: str, topic: str = TOPIC, start=None, end=None) -> DataFrame:
    """Total stored count of each hashtag of a topic."""
    return S.term_totals(Inputs(spark, folder).table("stored_hashtags"), topic, start, end)


def word_totals(spark: SparkSession, folder: str, topic: str = TOPIC, start=None, end=None) -> DataFrame:
    """Total stored count of each (non-empty) word of a topic."""
    return S.term_totals(Inputs(spark, folder).table("stored_words"), topic, start, end, drop_empty=True)


def mention_totals(spark: SparkSession, folder: str, topic: str = TOPIC, start=None, end=None) -> DataFrame:
    """Total stored count of each mentioned screen name of a topic (case kept)."""
    return S.term_totals(Inputs(spark, folder).table("stored_mentions"), topic, start, end)


def top_hashtags(spark: SparkSession, folder: str, topic: str = TOPIC, k: int = 10) -> DataFrame:
    """The k most used hashtags of a topic, ranked."""
    return S.top_terms(Inputs(spark, folder).table("stored_hashtags"), topic, k)


def top_hashtags_range(spark: SparkSession, folder: str, topic: str = TOPIC, start=START, end=END, k: int = 10) -> DataFrame:
    """The k most used hashtags of a topic among stored counts written inside a range."""
    return S.top_terms(Inputs(spark, folder).table("stored_hashtags"), topic, k, start, end)


def top_words(spark: SparkSession, folder: str, topic: str = TOPIC, k: int = 10) -> DataFrame:
    """The k most used words of a topic, ranked (the empty word left out)."""
    return S.top_terms(Inputs(spark, folder).table("stored_words"), topic, k, drop_empty=True)


def top_words_range(spark: SparkSession, folder: str, topic: str = TOPIC, start=START, end=END, k: int = 10) -> DataFrame:
    """The k most used words of a topic inside a range, ranked."""
    return S.top_terms(Inputs(spark, folder).table("stored_words"), topic, k, start, end, drop_empty=True)


def top_user(spark: SparkSession, folder: str, topic: str = TOPIC, k: int = 1) -> DataFrame:
    """The most mentioned screen name of a topic (not the most active author)."""
    return S.top_terms(Inputs(spark, folder).table("stored_mentions"), topic, k)


def top_user_range(spark: SparkSession, folder: str, topic: str = TOPIC, start=START, end=END, k: int = 1) -> DataFrame:
    """The most mentioned screen name of a topic inside a range."""
    return S.top_terms(Inputs(spark, folder).table("stored_mentions"), topic, k, start, end)


def top_tweet(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """The stored tweet row of a topic with most likes plus retweets."""
    return S.top_tweet(Inputs(spark, folder).table("stored_tweets"), topic)


def top_tweet_range(spark: SparkSession, folder: str, topic: str = TOPIC, start=START, end=END) -> DataFrame:
    """The stored tweet row of a topic inside a range with most likes plus retweets."""
    return S.top_tweet(Inputs(spark, folder).table("stored_tweets"), topic, start, end)


def top_hashtags_by_topic(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most used hashtags of every topic at once."""
    return S.top_terms_by_topic(Inputs(spark, folder).table("stored_hashtags"), k)


def top_tweet_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The most engaging stored tweet row of every topic."""
    return S.top_tweet_by_topic(Inputs(spark, folder).table("stored_tweets"))


def vocabulary_size(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Stored word rows and distinct stored words of a topic."""
    return S.vocabulary_size(Inputs(spark, folder).table("stored_words"), topic)


def sentiment_totals(spark: SparkSession, folder: str, topic: str = TOPIC, start=None, end=None) -> DataFrame:
    """Sums of the stored sentiment scores of a topic and the number of rows."""
    return S.sentiment_totals(Inputs(spark, folder).table("stored_sentiment"), topic, start, end)


def sentiment_summary(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Mean stored sentiment of a topic, rounded half up to 2 places."""
    return S.sentiment_summary(Inputs(spark, folder).table("stored_sentiment"), topic)


def sentiment_summary_range(spark: SparkSession, folder: str, topic: str = TOPIC, start=START, end=END) -> DataFrame:
    """Mean stored sentiment of a topic inside a range (the range is applied)."""
    return S.sentiment_summary(Inputs(spark, folder).table("stored_sentiment"), topic, start, end)


def topic_report(spark: SparkSession, folder: str, topic: str = TOPIC, start=START, end=END) -> DataFrame:
    """The six answers of the analytics app for one topic and range, in one row."""
    i = Inputs(spark, folder)
    return S.topic_report(
        i.table("stored_tweets"), i.table("stored_hashtags"), i.table("stored_words"),
        i.table("stored_mentions"), i.table("stored_sentiment"), topic, start, end,
    )


def enrich_top_user(spark: SparkSession, folder: str, topic: str = TOPIC, start=None, end=None) -> DataFrame:
    """Most mentioned user of a topic with name, description and picture of the latest profile."""
    i = Inputs(spark, folder)
    top = S.top_terms(i.table("stored_mentions"), topic, 1, start, end)
    out = PR.enrich_ranked_users(top, i.table("profiles"))
    return out.select("term", "frequency", "name", "description", "image_url")


def top_mentioned_profiles(spark: SparkSession, folder: str, topic: str = TOPIC, k: int = 10) -> DataFrame:
    """The k most mentioned users of a topic with their current profiles."""
    i = Inputs(spark, folder)
    top = S.top_terms(i.table("stored_mentions"), topic, k)
    out = PR.enrich_ranked_users(top, i.table("profiles"))
    return out.select("rank", "term", "frequency", "name", "description", "image_url", "followers_count")


def merge_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per user key, screen names compared ignoring ASCII case."""
    return PR.merge_profiles(Inputs(spark, folder).table("profiles"))


# Cross-check SQL (DuckDB dialect) for the default parameters, over views named
# after the tables. Used by the tests to cross-check the DataFrame plans.
_RANGE = "created_at > TIMESTAMPTZ '2026-03-09 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'"

TWEET_COUNT_SQL = "SELECT 'matchday' AS topic, count(*) AS n_tweets FROM stored_tweets WHERE topic = 'matchday'"

TWEET_COUNT_RANGE_SQL = f"SELECT 'matchday' AS topic, count(*) AS n_tweets FROM stored_tweets WHERE topic = 'matchday' AND {_RANGE}"

HASHTAG_TOTALS_SQL = "SELECT term, sum(frequency)::BIGINT AS frequency FROM stored_hashtags WHERE topic = 'matchday' GROUP BY term"

WORD_TOTALS_SQL = "SELECT term, sum(frequency)::BIGINT AS frequency FROM stored_words WHERE topic = 'matchday' AND term <> '' GROUP BY term"

MENTION_TOTALS_SQL = "SELECT term, sum(frequency)::BIGINT AS frequency FROM stored_mentions WHERE topic = 'matchday' GROUP BY term"


def _top_sql(table: str, k: int, where: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, term) AS INTEGER) AS rank, term, frequency
FROM (SELECT term, sum(frequency)::BIGINT AS frequency FROM {table} WHERE {where} GROUP BY term)
ORDER BY frequency DESC, term LIMIT {k}"""


TOP_HASHTAGS_SQL = _top_sql("stored_hashtags", 10, "topic = 'matchday'")
TOP_HASHTAGS_RANGE_SQL = _top_sql("stored_hashtags", 10, f"topic = 'matchday' AND {_RANGE}")
TOP_WORDS_SQL = _top_sql("stored_words", 10, "topic = 'matchday' AND term <> ''")
TOP_WORDS_RANGE_SQL = _top_sql("stored_words", 10, f"topic = 'matchday' AND term <> '' AND {_RANGE}")
TOP_USER_SQL = _top_sql("stored_mentions", 1, "topic = 'matchday'")
TOP_USER_RANGE_SQL = _top_sql("stored_mentions", 1, f"topic = 'matchday' AND {_RANGE}")

TOP_TWEET_SQL = """
SELECT id, text, user_name, (coalesce(like_count, 0) + coalesce(retweet_count, 0))::BIGINT AS engagement
FROM stored_tweets WHERE topic = 'matchday' ORDER BY engagement DESC, id LIMIT 1"""

TOP_TWEET_RANGE_SQL = f"""
SELECT id, text, user_name, (coalesce(like_count, 0) + coalesce(retweet_count, 0))::BIGINT AS engagement
FROM stored_tweets WHERE topic = 'matchday' AND {_RANGE} ORDER BY engagement DESC, id LIMIT 1"""

TOP_HASHTAGS_BY_TOPIC_SQL = """
SELECT topic, rank, term, frequency FROM (
  SELECT topic, term, frequency,
         CAST(row_number() OVER (PARTITION BY topic ORDER BY frequency DESC, term) AS INTEGER) AS rank
  FROM (SELECT topic, term, sum(frequency)::BIGINT AS frequency FROM stored_hashtags GROUP BY topic, term))
WHERE rank <= 10"""

TOP_TWEET_BY_TOPIC_SQL = """
SELECT topic, id, text, user_name, engagement FROM (
  SELECT topic, id, text, user_name,
         (coalesce(like_count, 0) + coalesce(retweet_count, 0))::BIGINT AS engagement,
         row_number() OVER (PARTITION BY topic ORDER BY coalesce(like_count, 0) + coalesce(retweet_count, 0) DESC, id) AS rn
  FROM stored_tweets)
WHERE rn = 1"""

VOCABULARY_SIZE_SQL = """
SELECT 'matchday' AS topic, count(*) AS n_rows, count(DISTINCT term) AS n_terms
FROM stored_words WHERE topic = 'matchday'"""

SENTIMENT_TOTALS_SQL = """
SELECT 'matchday' AS topic, coalesce(sum(like_pct), 0)::DOUBLE AS like_sum, coalesce(sum(sad_pct), 0)::DOUBLE AS sad_sum,
       coalesce(sum(angry_pct), 0)::DOUBLE AS angry_sum, coalesce(sum(hilarious_pct), 0)::DOUBLE AS hilarious_sum,
       coalesce(sum(neutral), 0)::BIGINT AS neutral_sum, count(*) AS n_rows
FROM stored_sentiment WHERE topic = 'matchday'"""


def _summary_sql(where: str) -> str:
    cols = ", ".join(
        f"round((sum({s}_pct) / nullif(count(*), 0))::DECIMAL(38,12), 2)::DOUBLE AS {s}_avg"
        for s in ("like", "sad", "angry", "hilarious")
    )
    return f"SELECT 'matchday' AS topic, {cols} FROM stored_sentiment WHERE {where}"


SENTIMENT_SUMMARY_SQL = _summary_sql("topic = 'matchday'")
SENTIMENT_SUMMARY_RANGE_SQL = _summary_sql(f"topic = 'matchday' AND {_RANGE}")

MERGE_PROFILES_SQL = """
SELECT user_key, screen_name, fetched_at, name, description, image_url, followers_count, n_snapshots FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY user_key) AS n_snapshots
  FROM (SELECT *, translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_key FROM profiles))
WHERE rn = 1"""

ENRICH_TOP_USER_SQL = """
WITH top AS (
  SELECT term, sum(frequency)::BIGINT AS frequency FROM stored_mentions WHERE topic = 'matchday'
  GROUP BY term ORDER BY frequency DESC, term LIMIT 1),
prof AS (
  SELECT *, row_number() OVER (PARTITION BY translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                               ORDER BY fetched_at DESC) AS rn
  FROM profiles)
SELECT top.term, top.frequency, prof.name, prof.description, prof.image_url
FROM top LEFT JOIN prof
  ON prof.rn = 1 AND translate(prof.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   = translate(top.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

TOP_MENTIONED_PROFILES_SQL = """
WITH top AS (
  SELECT term, sum(frequency)::BIGINT AS frequency FROM stored_mentions WHERE topic = 'matchday'
  GROUP BY term ORDER BY frequency DESC, term LIMIT 10),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY frequency DESC, term) AS INTEGER) AS rank, term, frequency FROM top),
prof AS (
  SELECT *, row_number() OVER (PARTITION BY translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                               ORDER BY fetched_at DESC) AS rn
  FROM profiles)
SELECT ranked.rank, ranked.term, ranked.frequency, prof.name, prof.description, prof.image_url, prof.followers_count
FROM ranked LEFT JOIN prof
  ON prof.rn = 1 AND translate(prof.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   = translate(ranked.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
