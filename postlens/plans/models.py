"""Graph and learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import clean_col, tokens_col
from postlens.operators import activity as AC
from postlens.operators import graph as G
from postlens.operators import learning as L
from postlens.operators import sentiment as S
from postlens.operators.posts import normalized_lang, resolved_text
from postlens.plans.inputs import Inputs


def mention_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every user in the who-mentions-whom graph."""
    edges = AC.mention_edges(Inputs(spark, folder).distinct_statuses())
    return G.pagerank(G.mention_graph(edges))


def retweet_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the retweet graph."""
    return G.connected_components(G.retweet_links(Inputs(spark, folder).distinct_statuses()))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every distinct status with text."""
    i = Inputs(spark, folder)
    return L.language_identification(i.distinct_statuses(), i.stopword_list)


def emotion_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Emotion learned from lexicon-scored posts, for every post."""
    i = Inputs(spark, folder)
    scored = S.score(i.posts(), S.Lexicon(i.lexicon), normalized_lang(F.col("lang")), ["id", "topic", "tokens"])
    return L.emotion_classifier(scored)


def hashtag_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag themes from co-occurrence profiles."""
    return L.hashtag_clusters(Inputs(spark, folder).distinct_statuses())


def word_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Word vectors learned from the tokens of the distinct statuses."""
    i = Inputs(spark, folder)
    d = i.distinct_statuses()
    toks = d.select(tokens_col(clean_col(resolved_text()), i.stopword_list).alias("tokens"))
    return L.word_embeddings(toks)


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Per user key (ASCII lower-cased screen name): mentions received, retweets received and PageRank.

    Mentions and retweets are counted over distinct statuses; the PageRank is
    that of the mention graph. A user appears when any of the three is known.
    """
    from postlens.functions.text import ascii_lower

    d = Inputs(spark, folder).distinct_statuses()
    edges = AC.mention_edges(d)
    mentioned = edges.groupBy(ascii_lower(F.col("target")).alias("user_key")).agg(
        F.sum("n_mentions").cast("bigint").alias("mentions_received"))
    rts = d.where(F.col("retweeted_status.user.screen_name").isNotNull()).groupBy(
        ascii_lower(F.col("retweeted_status.user.screen_name")).alias("user_key")).agg(
        F.count(F.lit(1)).alias("retweets_received"))
    ranks = G.pagerank(G.mention_graph(edges))
    zero = F.lit(0).cast("bigint")
    out = mentioned.join(rts, "user_key", "full").join(ranks, "user_key", "full")
    return out.select("user_key", F.coalesce("mentions_received", zero).alias("mentions_received"),
                      F.coalesce("retweets_received", zero).alias("retweets_received"),
                      F.col("score").alias("pagerank"))
