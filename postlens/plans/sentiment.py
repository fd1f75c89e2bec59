"""Sentiment jobs: lexicon hits, per-post scores, rollups, and lexicon maintenance."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.emoji import emoji_aliases_of
from postlens.functions.text import clean_col, tokens_col
from postlens.functions.timecols import utc_hour
from postlens.operators import hashtags as H
from postlens.operators import sentiment as S
from postlens.operators.posts import normalized_lang
from postlens.plans.inputs import Inputs
from postlens.sources import channels as C
from postlens.sources.wordlists import collect_bounded

SCORED = ["id", "created_at", "topic", "like_pct", "sad_pct", "angry_pct", "hilarious_pct", "neutral"]


def _post_lang():
    return normalized_lang(F.col("lang"))


def scored_posts(i: Inputs, keep: list[str] | None = None) -> DataFrame:
    """Posts with their processed-token scores."""
    keep = keep or ["id", "created_at", "topic"]
    return S.score(i.posts(), S.Lexicon(i.lexicon), _post_lang(), keep)


def lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon entries occurring in each post's processed tokens, with counts."""
    i = Inputs(spark, folder)
    return S.lexicon_hits(i.posts(), S.Lexicon(i.lexicon), _post_lang())


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Like, sad, angry and hilarious shares of each post, or neutral."""
    return scored_posts(Inputs(spark, folder)).select(*SCORED)


def score_sentiment_full(spark: SparkSession, folder: str) -> DataFrame:
    """Scores against full text: clean words with stop words kept, and raw emoticons and emoji."""
    i = Inputs(spark, folder)
    lang_lex = S.Lexicon(S.cleaned_language_entries(i.lexicon))
    any_lex = S.Lexicon(i.lexicon.where(F.col("lang").isNull()))
    pairs = [(r["emoji"], r["alias"]) for r in collect_bounded(i.table("emoji_aliases"))]
    aliases = emoji_aliases_of(F.col("text"), pairs) if pairs else None
    return S.score_full(i.posts(), lang_lex, any_lex, _post_lang(), F.col("text"), aliases,
                        ["id", "created_at", "topic"]).select(*SCORED)


def message_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the landed 'sentiment' channel messages (key is the language)."""
    i = Inputs(spark, folder)
    msgs = C.distinct_messages(i.table("channel_messages").where(F.col("channel") == "sentiment"))
    parsed = C.split_term_messages(msgs).select(
        "kafka_partition", "kafka_offset", F.col("kafka_ts").alias("created_at"), "topic",
        F.filter(F.split("term", " "), lambda w: w != F.lit("")).alias("tokens"),
        normalized_lang(F.col("key")).alias("lang"),
    )
    keep = ["kafka_partition", "kafka_offset", "created_at", "topic"]
    return S.score(parsed.withColumn("id", F.struct("kafka_partition", "kafka_offset")),
                   S.Lexicon(i.lexicon), F.col("lang"), keep)


def backfill_missing_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for stored tweets without a stored sentiment row (entries of every language apply)."""
    i = Inputs(spark, folder)
    missing = i.table("stored_tweets").join(i.table("stored_sentiment").select("id"), "id", "left_anti")
    toks = missing.withColumn("tokens", tokens_col(clean_col(F.col("text")), i.stopword_list))
    return S.score(toks, S.Lexicon(i.lexicon), None, ["id", "created_at", "topic"]).select(*SCORED)


def append_scores(spark: SparkSession, folder: str, target: str, batch: str | None = None) -> None:
    """Write the posts' scores into the stored sentiment table at ``target``.

    Each landing folder has a ``batch`` partition of its own: another folder
    adds to the table, and a repeated run replaces what it wrote before.
    """
    from postlens.sources import store

    store.write_partitioned(score_sentiment(spark, folder), target, batch or f"scores-{store.source_name(folder)}")


def append_backfill(spark: SparkSession, folder: str, target: str) -> None:
    """Append scores for stored tweets that have none, neither in ``folder`` nor at ``target``.

    Existing rows stay as they are, and a repeated run adds nothing.
    """
    from postlens.sources import store
    from postlens.sources.tables import path_exists

    rows = backfill_missing_sentiment(spark, folder)
    if path_exists(spark, target):
        rows = rows.join(spark.read.parquet(target).select("id"), "id", "left_anti").select(*SCORED)
    # The target is read before anything is written to it.
    rows = rows.checkpoint()
    if not rows.isEmpty():
        store.write_partitioned(rows, target, f"backfill-{uuid.uuid4().hex[:12]}")


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean shares per topic and UTC hour."""
    s = score_sentiment(spark, folder)
    out = S.mean_scores(s.withColumn("hour", utc_hour(F.col("created_at"))), "topic", "hour")
    return out.select("topic", "hour", "like_avg", "sad_avg", "angry_avg", "hilarious_avg", "n_posts", "n_neutral")


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Mean shares per topic and language."""
    i = Inputs(spark, folder)
    s = scored_posts(i, ["id", "topic", _post_lang().alias("lang")])
    return S.mean_scores(s, "topic", "lang").select(
        "topic", "lang", "like_avg", "sad_avg", "angry_avg", "hilarious_avg", "n_posts", "n_neutral")


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean shares of the posts carrying each hashtag, per topic."""
    i = Inputs(spark, folder)
    s = scored_posts(i, ["id", "topic", H.carried_terms().alias("terms")])
    per_term = s.select("*", F.explode("terms").alias("term")).drop("terms")
    return S.mean_scores(per_term, "topic", "term").select(
        "topic", "term", "like_avg", "sad_avg", "angry_avg", "hilarious_avg", "n_posts", "n_neutral")


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every lexicon entry with its hits over all posts, zero when it never hits."""
    i = Inputs(spark, folder)
    hits = S.lexicon_hits(i.posts(), S.Lexicon(i.lexicon), _post_lang())
    return S.lexicon_coverage(hits, i.lexicon)


def unreachable_lexicon_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon entries that can never match processed tokens, with the reason."""
    i = Inputs(spark, folder)
    return S.unreachable_entries(i.lexicon, i.stopword_list)


def hashtag_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean shares per topic and hashtag, with each share's change from the previous day.

    A post counts once per carried hashtag (lower-cased, repeats once). The
    previous day is the calendar day before; without posts that day the
    change is null. After the daily aggregation a (topic, term) has one row per
    day, so the lag window stays small even for the busiest tag.
    """
    from pyspark.sql import Window

    from postlens.functions.timecols import utc_day

    i = Inputs(spark, folder)
    s = scored_posts(i, ["id", "topic", "created_at", H.carried_terms().alias("terms")])
    per_term = s.select("*", F.explode("terms").alias("term")).withColumn("day", utc_day(F.col("created_at")))
    daily = S.mean_scores(per_term, "topic", "term", "day")
    w = Window.partitionBy("topic", "term").orderBy("day")
    prev_day = F.lag("day").over(w)
    out = daily
    for e in S.EMOTIONS:
        prev = F.when(prev_day == F.date_sub(F.col("day"), 1), F.lag(f"{e}_avg").over(w))
        out = out.withColumn(f"{e}_change", F.col(f"{e}_avg") - prev)
    return out.select("topic", "term", "day", *[f"{e}_avg" for e in S.EMOTIONS], "n_posts",
                      *[f"{e}_change" for e in S.EMOTIONS])
