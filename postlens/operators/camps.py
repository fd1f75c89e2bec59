"""Camps in each topic's debate: accounts that retweet each other much more than they retweet the rest.

Camps are sought by their modularity: the share of links within camps, less the
share expected if everyone linked at random. Accounts move to the camp that
raises it most. All accounts look at the same state, so only about half of
those that want to move do so in a round, chosen by a hash; otherwise
neighbours would swap places for ever. When a level's rounds are over, every
camp becomes one node of a smaller graph, and whole camps move. All topics are
worked on together, and every step is a join or an aggregation whose result is written
to the shared folder, so a lost executor never costs more than one step. Joins on
accounts or camps shuffle both sides (hint ``merge``): a broadcast in each of many rounds would send
far more through Spark's driver than the graph itself holds.
"""

from __future__ import annotations

import itertools
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower
from postlens.sources.store import new_work_folder

#: Rounds of moves before camps are merged into nodes.
ROUNDS = 8
#: A level counts only in topics whose modularity it raises by more than this.
LEAST_RISE = 1e-4


def retweet_weights(statuses: DataFrame) -> DataFrame:
    """``(topic, a, b, weight)``: for both directions of each pair of accounts, the distinct statuses by which they retweet each other."""
    one, other = (ascii_lower(F.col(c)) for c in ("user.screen_name", "retweeted_status.user.screen_name"))
    pairs = statuses.select("topic", "id", one.alias("one"), other.alias("other")).where("one <> '' AND other <> '' AND one <> other")
    links = pairs.groupBy("topic", F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).agg(
        F.count_distinct("id").cast("double").alias("weight"))
    return links.union(links.select("topic", "b", "a", "weight"))


def _with_degrees(links: DataFrame) -> DataFrame:
    """``(topic, node, degree, whole, camp)``: every node as its own camp, with its share of its topic's ``whole`` weight."""
    nodes = links.groupBy("topic", F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
    whole = nodes.groupBy("topic").agg(F.sum("degree").alias("whole"))
    return nodes.join(whole, "topic").select("topic", "node", "degree", "whole", F.col("node").alias("camp"))


def _moved(nodes: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """``nodes`` after one round of moves; ``restless`` tells who would gain by moving, whether or not it was their turn."""
    totals = nodes.groupBy("topic", "camp").agg(F.sum("degree").alias("total"))
    # Totals join the nodes, which are far fewer than the links, and come along from there.
    placed = nodes.select("topic", "node", "camp").join(totals.hint("merge"), ["topic", "camp"])
    near = links.where("a <> b").join(placed.withColumnRenamed("node", "b").hint("merge"), ["topic", "b"]).select(
        "topic", F.col("a").alias("node"), "camp", "total", "weight")
    near = near.union(placed.select("topic", "node", "camp", "total", F.lit(0.0))).groupBy("topic", "node", "camp").agg(
        F.sum("weight").alias("shared"), F.max("total").alias("total"))
    choices = near.join(nodes.withColumnRenamed("camp", "own").hint("merge"), ["topic", "node"])
    stays = F.col("camp") == F.col("own")
    gain = F.col("shared") - F.col("degree") * (F.col("total") - F.when(stays, F.col("degree")).otherwise(0.0)) / F.col("whole")
    best = choices.withColumn("gain", gain).groupBy("topic", "node", "degree", "whole", "own").agg(
        F.max(F.struct("gain", "camp")).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("now"))
    restless = F.col("best.gain") > F.col("now") + 1e-9
    its_turn = F.xxhash64("topic", "node", F.lit(turn)) % 2 == 0
    return best.select("topic", "node", "degree", "whole", F.when(restless & its_turn, F.col("best.camp")).otherwise(F.col("own")).alias("camp"),
                       restless.alias("restless"))


def _merged(links: DataFrame, camps: DataFrame) -> DataFrame:
    """``links`` between camps instead of nodes; those within a camp link it to itself."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(camps.select("topic", F.col("node").alias(end), F.col("camp").alias(f"camp_{end}")).hint("merge"), ["topic", end])
    return ends.groupBy("topic", F.col("camp_a").alias("a"), F.col("camp_b").alias("b")).agg(F.sum("weight").alias("weight"))


def _modularity(links: DataFrame) -> DataFrame:
    """``(topic, modularity)`` with every node of ``links`` as one camp."""
    camps = links.groupBy("topic", "a").agg(F.sum("weight").alias("total"), F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0.0)).alias("inside"))
    sums = camps.groupBy("topic").agg(F.sum("total").alias("whole"), F.sum("inside").alias("inside"), F.sum(F.col("total") * F.col("total")).alias("squares"))
    return sums.select("topic", (F.col("inside") / F.col("whole") - F.col("squares") / (F.col("whole") * F.col("whole"))).alias("modularity"))


def find_camps(links: DataFrame) -> DataFrame:
    """``(topic, node, camp)`` for every node of ``links (topic, a, b, weight)``, which holds both directions of each link."""
    work, numbers = new_work_folder(links.sparkSession, "camps"), itertools.count()

    def written(rows: DataFrame) -> DataFrame:
        # Unlike a checkpoint, a table brings none of the plan's constraints along, which multiply from level to level.
        path = os.path.join(work, str(next(numbers)))
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    links = written(links)
    levels, turn = [links.select("topic", F.col("a").alias("node"), F.col("a").alias("camp")).distinct()], 0
    before = written(_modularity(links))
    while not links.isEmpty():
        nodes = written(_with_degrees(links))
        for _ in range(ROUNDS):
            moved, turn = written(_moved(nodes, links, turn)), turn + 1
            nodes = moved.drop("restless")
            if moved.where("restless").isEmpty():
                break
        merged = written(_merged(links, nodes))
        risen = _modularity(merged).join(before.withColumnRenamed("modularity", "before"), "topic").where(
            F.col("modularity") > F.col("before") + LEAST_RISE)
        before = written(risen.select("topic", "modularity"))
        levels.append(nodes.select("topic", "node", "camp").join(before, "topic", "left_semi"))
        links = written(merged.join(before, "topic", "left_semi"))
    return written(reduce(_followed, levels))


def _followed(camps: DataFrame, moves: DataFrame) -> DataFrame:
    """``camps`` after whole camps have moved; those of topics without moves stay."""
    moves = moves.select("topic", F.col("node").alias("camp"), F.col("camp").alias("next"))
    return camps.join(moves.hint("merge"), ["topic", "camp"], "left").select("topic", "node", F.coalesce("next", "camp").alias("camp"))


def opinion_camps(statuses: DataFrame) -> DataFrame:
    """``(topic, user_key, camp, camp_size)``: the camp of every account that retweets or is retweeted, named after its smallest account."""
    found = find_camps(retweet_weights(statuses))
    named = found.groupBy("topic", "camp").agg(F.min("node").alias("name"), F.count(F.lit(1)).alias("camp_size"))
    return found.join(named.hint("merge"), ["topic", "camp"]).select("topic", F.col("node").alias("user_key"), F.col("name").alias("camp"), "camp_size")
