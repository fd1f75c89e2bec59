"""From landed statuses to posts.

A post is one status id after collapsing repeated deliveries, with retweets
resolved to their original's text, author and counters, cleaned and tokenised
text, and kept only when a collection run of its topic accepts its language
and one of its keywords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import clean_col, tokens_col, words_col

#: Largest number of collection runs joined by broadcast.
MAX_BROADCAST_RUNS = 100_000


def _one_per_id(statuses: DataFrame, order: Column) -> DataFrame:
    """Keep one row per ``id``: the first by ``order``.

    One shuffle on ``id`` (near-unique, so balanced whatever the skew of
    authors or topics) followed by a sort inside each partition; the rank
    filter keeps the first row of each id.
    """
    w = Window.partitionBy("id").orderBy(order)
    return statuses.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_delivery(statuses: DataFrame, order_col: str = "received_at") -> DataFrame:
    """One row per ``id``: the delivery with the greatest ``order_col`` (ties: any)."""
    return _one_per_id(statuses, F.col(order_col).desc())


def first_delivery(statuses: DataFrame, order_col: str = "received_at") -> DataFrame:
    """One row per ``id``: the delivery with the smallest ``order_col`` (ties: any)."""
    return _one_per_id(statuses, F.col(order_col).asc())


def resolved_text() -> Column:
    """The original's text for a retweet, else the status's own text (may be null)."""
    return F.when(F.col("retweeted_status").isNotNull(), F.col("retweeted_status.text")).otherwise(F.col("text"))


def resolve_retweets(statuses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Post fields of each status (plus the ``carry`` columns unchanged).

    A retweet takes text, author and counters from its original; language,
    entities, topic and time stay the outer status's. Null text becomes '',
    null counters 0 and null arrays empty.
    """
    is_rt = F.col("retweeted_status").isNotNull()

    def pick(inner: str, outer: str) -> Column:
        return F.when(is_rt, F.col(f"retweeted_status.{inner}")).otherwise(F.col(outer))

    empty = F.array().cast("array<string>")
    return statuses.select(
        "id",
        "created_at",
        "topic",
        "lang",
        F.coalesce(pick("text", "text"), F.lit("")).alias("text"),
        pick("user.screen_name", "user.screen_name").alias("user_name"),
        F.coalesce(pick("favorite_count", "favorite_count"), F.lit(0)).cast("bigint").alias("like_count"),
        F.coalesce(pick("retweet_count", "retweet_count"), F.lit(0)).cast("bigint").alias("retweet_count"),
        is_rt.alias("is_retweet"),
        F.coalesce(F.col("hashtags"), empty).alias("hashtags"),
        F.coalesce(F.col("mentions"), empty).alias("mentions"),
        *carry,
    )


def stamp_topic_time(df: DataFrame, topic: str, time_col: str | None = None) -> DataFrame:
    """Add the collection topic and a millisecond ingest time (``time_col`` or the current time).

    ``created_at_text`` carries the same instant as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, the
    form the channel messages use.
    """
    if not topic:
        raise ValueError("topic must not be empty")
    ts = F.col(time_col) if time_col else F.current_timestamp()
    stamped = df.withColumn("topic", F.lit(topic)).withColumn("ingested_at", F.date_trunc("millisecond", ts))
    return stamped.withColumn(
        "created_at_text",
        F.date_format(F.to_utc_timestamp(F.col("ingested_at"), F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSS"),
    )


def normalized_lang(col: Column) -> Column:
    """Language code lower-cased and trimmed (null stays null)."""
    return F.lower(F.trim(col))


def prepared_runs(runs: DataFrame) -> DataFrame:
    """Collection runs with languages normalised and keywords cleaned into word arrays."""
    return runs.select(
        F.col("run_id"),
        F.col("topic").alias("run_topic"),
        F.transform(F.coalesce("langs", F.array().cast("array<string>")), lambda l: normalized_lang(l)).alias("run_langs"),
        F.transform(
            F.coalesce("keywords", F.array().cast("array<string>")), lambda k: words_col(clean_col(k))
        ).alias("run_keywords"),
    )


def keyword_matches(keyword_words: Column, text_words: Column) -> Column:
    """True when a cleaned keyword is non-empty and all its words are among the text's words."""
    return (F.size(keyword_words) > 0) & F.forall(keyword_words, lambda w: F.array_contains(text_words, w))


def broadcast_if_small(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast hint only after the row count is checked; otherwise a shuffle join is planned."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def keep_by_runs(posts: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep posts that some run of exactly their topic accepts (language and keyword).

    A left-semi join on topic with the run test as join condition: every post is
    kept at most once and, with the small run table broadcast, there is no shuffle.
    """
    pr = broadcast_if_small(prepared_runs(runs), MAX_BROADCAST_RUNS)
    words = F.col("_words")
    lang_ok = (F.size(F.col("run_langs")) == 0) | F.array_contains(F.col("run_langs"), F.col("_lang"))
    kw_ok = F.exists(F.col("run_keywords"), lambda kw: keyword_matches(kw, words))
    cond = (F.col("topic") == F.col("run_topic")) & F.coalesce(lang_ok, F.lit(False)) & kw_ok
    keyed = posts.withColumn("_words", words_col(F.col("clean"))).withColumn("_lang", normalized_lang(F.col("lang")))
    return keyed.join(pr, cond, "left_semi").drop("_words", "_lang")


def posts_from_deliveries(deliveries: DataFrame, runs: DataFrame, stopwords: list[str],
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Posts of already-chosen deliveries: resolved, cleaned, kept by their runs, tokenised."""
    resolved = resolve_retweets(deliveries, carry).withColumn("clean", clean_col(F.col("text")))
    kept = keep_by_runs(resolved, runs)
    return kept.withColumn("tokens", tokens_col(F.col("clean"), stopwords))


def build_posts(statuses: DataFrame, runs: DataFrame, stopwords: list[str]) -> DataFrame:
    """The producer's posts: one per kept status id, cleaned and tokenised."""
    return posts_from_deliveries(latest_delivery(statuses), runs, stopwords)


def clean_statuses(statuses: DataFrame, stopwords: list[str]) -> DataFrame:
    """``(id, text, clean, tokens)`` for each distinct (id, resolved text) of the landed statuses."""
    text = F.coalesce(resolved_text(), F.lit(""))
    base = statuses.select("id", text.alias("text")).distinct()
    clean = clean_col(F.col("text"))
    return base.select("id", "text", clean.alias("clean")).withColumn("tokens", tokens_col(F.col("clean"), stopwords))
