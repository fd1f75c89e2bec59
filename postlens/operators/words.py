"""Word analyses over cleaned tokens: distinctive words per topic and frequent bigrams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.size(tokens)
    idx = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.concat_ws(" ", F.element_at(tokens, i), F.element_at(tokens, i + 1)))


def ngrams(tokens: Column, n: int, at: Callable[[Column], Column] | None = None) -> Column:
    """Runs of ``n`` consecutive tokens joined by single spaces (empty when too short).

    ``at`` may choose the positions, counted from 1, at which a run is taken.
    """
    if n == 1:
        return tokens
    size = F.size(tokens)
    idx = F.when(size >= n, F.sequence(F.lit(1), size - n + 1)).otherwise(F.array().cast("array<int>"))
    idx = idx if at is None else F.filter(idx, at)
    return F.transform(idx, lambda i: F.array_join(F.slice(tokens, i, n), " "))


def top_per_topic(counts: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """Number the first ``k`` rows of each topic by ``value`` descending then ``key`` ascending."""
    w = Window.partitionBy("topic").orderBy(F.col(value).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def bigram_counts(tokenized: DataFrame, k: int = 20) -> DataFrame:
    """``(topic, rank, bigram, n)``: the ``k`` most frequent bigrams of each topic."""
    occ = tokenized.select("topic", F.explode(bigrams(F.col("tokens"))).alias("bigram"))
    counts = occ.groupBy("topic", "bigram").agg(F.count(F.lit(1)).alias("n"))
    return top_per_topic(counts, "n", "bigram", k).select("topic", "rank", "bigram", "n")


def distinctive_words(tokenized: DataFrame, k: int = 10) -> DataFrame:
    """``(topic, rank, term, tf, score)`` with score = tf x ln(N / df) over topics.

    The term frequencies are checkpointed once, so ``N`` (topics having a word,
    one scalar) and the scores both read them instead of tokenising twice; the
    document frequency per word is an aggregation joined back on the word.
    """
    occ = tokenized.select("topic", F.explode("tokens").alias("term"))
    tf = occ.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("tf")).checkpoint(eager=True)
    n_topics = tf.select("topic").distinct().count()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "term").withColumn("score", F.col("tf") * F.log(F.lit(float(max(n_topics, 1))) / F.col("df")))
    return top_per_topic(scored, "score", "term", k).select("topic", "rank", "term", "tf", "score")
