"""Questions over the stored tables: counts, totals, rankings, top tweet, sentiment means.

Every function takes the stored table as a DataFrame plus a topic and optional
bounds. The topic test is an exact equality and the range test is strict (see
:mod:`postlens.functions.timebounds`); both reach the Parquet scan as pushed
filters. Totals are partial-then-final hash aggregations; top-k is a
``TakeOrderedAndProject`` so only ``k`` rows per task reach the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.timebounds import range_predicate


def select_rows(df: DataFrame, topic: str | None, start=None, end=None) -> DataFrame:
    """Rows of exactly ``topic`` (all topics when None) with ``start < created_at < end``."""
    if topic is not None:
        if topic == "":
            raise ValueError("topic must not be empty")
        df = df.where(F.col("topic") == F.lit(topic))
    pred = range_predicate(F.col("created_at"), start, end)
    return df.where(pred) if pred is not None else df


def tweet_count(tweets: DataFrame, topic: str, start=None, end=None) -> DataFrame:
    """``(topic, n_tweets)``: stored tweet rows of the topic in range; 0 when none."""
    rows = select_rows(tweets, topic, start, end)
    return rows.agg(F.count(F.lit(1)).alias("n_tweets")).select(F.lit(topic).alias("topic"), "n_tweets")


def term_totals(counts: DataFrame, topic: str, start=None, end=None, drop_empty: bool = False) -> DataFrame:
    """``(term, frequency)``: sums of the stored count deltas per term (every row counts)."""
    rows = select_rows(counts, topic, start, end)
    if drop_empty:
        rows = rows.where(F.col("term") != "")
    return rows.groupBy("term").agg(F.sum("frequency").cast("bigint").alias("frequency"))


def rank_top(totals: DataFrame, k: int, value: str = "frequency", key: str = "term") -> DataFrame:
    """First ``k`` rows by ``value`` descending then ``key`` ascending, numbered from 1."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = totals.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def top_terms(counts: DataFrame, topic: str, k: int = 10, start=None, end=None, drop_empty: bool = False) -> DataFrame:
    """``(rank, term, frequency)`` of the topic's most counted terms."""
    return rank_top(term_totals(counts, topic, start, end, drop_empty), k)


def top_terms_by_topic(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(topic, rank, term, frequency)``: the top ``k`` terms of every topic in one pass.

    The row-number filter becomes a per-partition group limit before the
    shuffle on topic, so a dominant topic sends only ``k`` rows per task.
    """
    totals = counts.groupBy("topic", "term").agg(F.sum("frequency").cast("bigint").alias("frequency"))
    w = Window.partitionBy("topic").orderBy(F.col("frequency").desc(), F.col("term").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("topic", "rank", "term", "frequency")


def _engagement() -> Column:
    return (F.coalesce(F.col("like_count"), F.lit(0)) + F.coalesce(F.col("retweet_count"), F.lit(0))).cast("bigint")


def top_tweet(tweets: DataFrame, topic: str, start=None, end=None, k: int = 1) -> DataFrame:
    """``(id, text, user_name, engagement)`` of the stored row(s) with most likes plus retweets.

    Rows of one original are not summed; ties go to the smallest id.
    """
    rows = select_rows(tweets, topic, start, end).select("id", "text", "user_name", _engagement().alias("engagement"))
    return rows.orderBy(F.col("engagement").desc(), F.col("id").asc()).limit(k)


def top_tweet_by_topic(tweets: DataFrame) -> DataFrame:
    """``(topic, id, text, user_name, engagement)``: the winner of every topic.

    An arg-max aggregation per topic (partial aggregation before the shuffle),
    so a dominant topic costs one row per task, not a sort of its rows.
    """
    best = F.max_by(
        F.struct("id", "text", "user_name", _engagement().alias("engagement")),
        F.struct(_engagement(), (-F.col("id"))),
    ).alias("b")
    return tweets.groupBy("topic").agg(best).select("topic", "b.id", "b.text", "b.user_name", "b.engagement")


def vocabulary_size(words: DataFrame, topic: str) -> DataFrame:
    """``(topic, n_rows, n_terms)`` of the stored word rows of the topic ('' counts as a term)."""
    rows = select_rows(words, topic)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("term").alias("n_terms")
    ).select(F.lit(topic).alias("topic"), "n_rows", "n_terms")


SCORES = ("like", "sad", "angry", "hilarious")


def sentiment_totals(sentiment: DataFrame, topic: str, start=None, end=None) -> DataFrame:
    """Sums of the four stored scores and of ``neutral``, and the row count (all 0 without rows)."""
    rows = select_rows(sentiment, topic, start, end)
    aggs = [F.coalesce(F.sum(f"{s}_pct"), F.lit(0.0)).alias(f"{s}_sum") for s in SCORES]
    aggs.append(F.coalesce(F.sum("neutral"), F.lit(0)).cast("bigint").alias("neutral_sum"))
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = rows.agg(*aggs)
    return out.select(F.lit(topic).alias("topic"), *[c for c in out.columns])


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round half up through a decimal, so the result does not depend on binary noise."""
    return F.round(col.cast("decimal(38,12)"), places).cast("double")


def sentiment_summary(sentiment: DataFrame, topic: str, start=None, end=None) -> DataFrame:
    """Mean of each score over all rows of the topic in range, rounded half up to 2 places."""
    rows = select_rows(sentiment, topic, start, end)
    n = F.count(F.lit(1))
    aggs = [round_half_up(F.try_divide(F.sum(f"{s}_pct"), n)).alias(f"{s}_avg") for s in SCORES]
    return rows.agg(*aggs).select(F.lit(topic).alias("topic"), *[f"{s}_avg" for s in SCORES])


def _terms_array(counts: DataFrame, topic: str, k: int, start, end, drop_empty: bool, name: str) -> DataFrame:
    """One row holding the ranked terms as an array (empty when none)."""
    top = top_terms(counts, topic, k, start, end, drop_empty)
    arr = F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"])
    return top.agg(arr.alias(name))


def topic_report(tweets: DataFrame, hashtags: DataFrame, words: DataFrame, mentions: DataFrame,
                 sentiment: DataFrame, topic: str, start=None, end=None) -> DataFrame:
    """The analytics app's six answers for one topic and optional range, as one row.

    Each answer is a global aggregate (always exactly one row). The six rows are
    stacked with a union (each filling only its own columns) and folded into
    one row by taking every column's non-null value: no join is needed.
    """
    count = tweet_count(tweets, topic, start, end).drop("topic")
    tags = _terms_array(hashtags, topic, 10, start, end, False, "top_hashtags")
    wrds = _terms_array(words, topic, 10, start, end, True, "top_words")
    user = top_terms(mentions, topic, 1, start, end).agg(F.first("term").alias("top_user"))
    senti = sentiment_summary(sentiment, topic, start, end).drop("topic")
    best = top_tweet(tweets, topic, start, end).agg(
        F.first(F.struct("id", "text", "user_name", "engagement")).alias("t")
    ).select(
        F.col("t.id").alias("top_tweet_id"),
        F.col("t.text").alias("top_tweet_text"),
        F.col("t.user_name").alias("top_tweet_user"),
        F.col("t.engagement").alias("top_tweet_engagement"),
    )
    parts = [count, tags, wrds, user, senti, best]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    cols = [c for part in parts for c in part.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols]).select(
        F.lit(topic).alias("topic"), *cols)


def reports_by_topic(tweets: DataFrame, hashtags: DataFrame, words: DataFrame, mentions: DataFrame,
                     sentiment: DataFrame, start=None, end=None) -> DataFrame:
    """The answers of :func:`topic_report` for every topic with a tweet in range, one row each.

    Each question is one aggregation over all topics; the answers, a row per topic,
    are stacked and folded like those of a single topic.
    """
    tweets, hashtags, words, mentions, sentiment = (
        select_rows(df, None, start, end) for df in (tweets, hashtags, words, mentions, sentiment))

    def ranked(counts: DataFrame, k: int, name: str) -> DataFrame:
        terms = F.sort_array(F.collect_list(F.struct("rank", "term")))
        return top_terms_by_topic(counts, k).groupBy("topic").agg(F.transform(terms, lambda s: s["term"]).alias(name))

    means = [round_half_up(F.round(F.try_divide(F.sum(f"{s}_pct"), F.count(F.lit(1))), 8)).alias(f"{s}_avg") for s in SCORES]
    best = top_tweet_by_topic(tweets).select(
        "topic", F.col("id").alias("top_tweet_id"), F.col("text").alias("top_tweet_text"),
        F.col("user_name").alias("top_tweet_user"), F.col("engagement").alias("top_tweet_engagement"))
    parts = [tweets.groupBy("topic").agg(F.count(F.lit(1)).alias("n_tweets")), ranked(hashtags, 10, "top_hashtags"),
             ranked(words.where(F.col("term") != ""), 10, "top_words"),
             ranked(mentions, 1, "users").select("topic", F.element_at("users", 1).alias("top_user")),
             sentiment.groupBy("topic").agg(*means), best]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    cols = [c for part in parts for c in part.columns if c != "topic"]
    none = F.array().cast("array<string>")
    folded = stacked.groupBy("topic").agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols]).where("n_tweets > 0")
    return folded.withColumns({c: F.coalesce(c, none) for c in ("top_hashtags", "top_words")})
