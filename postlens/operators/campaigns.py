"""Groups of accounts that post the same text at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower, clean_col
from postlens.operators.graph import component_labels

#: Accounts that share a text in one stretch of time are dealt over this many tasks.
SPREAD = 16


def shared_moments(posts: DataFrame, micros: int) -> DataFrame:
    """``(text, account, leader)``: accounts that posted a text within ``micros`` of another account, with the smallest
    account of their unbroken run of posts.

    Time is cut into cells as long as the limit, so all posts of a cell are close
    to each other, and whether two cells connect depends only on the last post of
    one and the first of the next. Runs are therefore found on one row per text
    and cell: a text from 100,000 accounts costs as many rows as hours it was
    posted in, not pairs of accounts.
    """
    posts = posts.withColumn("cell", F.floor(F.col("at") / F.lit(micros)))
    cells = posts.groupBy("text", "cell").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("account").alias("low"), F.max("account").alias("high"))
    by_text = Window.partitionBy("text").orderBy("cell")
    apart = F.col("first") - F.lag("last").over(by_text) > F.lit(micros)
    cells = cells.withColumn("run", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(by_text.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("text", "run")
    cells = cells.withColumns({"low": F.min("low").over(whole), "high": F.max("high").over(whole)}).where("low < high")
    cells = cells.select("text", "cell", F.col("low").alias("leader"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    accounts = posts.select("text", "cell", "account").distinct()
    accounts = accounts.withColumn("part", F.pmod(F.xxhash64("account"), F.lit(SPREAD)).cast("int"))
    return accounts.join(cells, ["text", "cell", "part"]).select("text", "account", "leader").distinct()


def coordinated_accounts(statuses: DataFrame, hours: float = 1, least_words: int = 5) -> DataFrame:
    """``(account, group_id, group_size, n_texts)`` of accounts linked by posting the same cleaned text in time.

    Retweets, statuses without an author and texts of fewer than ``least_words``
    cleaned words are left out. Groups are connected over all texts and named by
    their smallest account.
    """
    text = clean_col(F.col("text"))
    posts = statuses.where(F.col("retweeted_status").isNull() & (F.col("user.screen_name") != "")).select(
        ascii_lower(F.col("user.screen_name")).alias("account"), text.alias("text"), F.unix_micros("created_at").alias("at"))
    posts = posts.where(F.size(F.split("text", " ")) >= least_words).withColumn("text", F.sha2("text", 256))
    shared = shared_moments(posts, round(hours * 3_600_000_000)).checkpoint()
    links = shared.where("leader < account").select(F.col("leader").alias("a"), F.col("account").alias("b")).distinct()
    groups = component_labels(links).toDF("account", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    texts = shared.groupBy("account").agg(F.count_distinct("text").alias("n_texts"))
    return texts.join(groups, "account").join(sizes, "group_id").select("account", "group_id", "group_size", "n_texts")
