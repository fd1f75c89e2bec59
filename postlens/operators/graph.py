"""Graph analyses as iterative DataFrame jobs: PageRank of the mention graph and
connected components of the retweet graph.

Each iteration is a join of the (hash-partitioned, cached) edge table with the
current node values followed by an aggregation on the target node; partial
aggregation absorbs very popular targets. Lineage is cut with reliable
checkpoints into ``spark.checkpoint.dir`` so that a lost executor never forces
a recomputation of all earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a round's result reliably.

    Every round reads the previous round's values more than once, so without a
    cut the logical plan would double in size each round; the checkpoint turns
    it into a leaf and also bounds recomputation after a lost executor.
    """
    return df.checkpoint(eager=True)


def mention_graph(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)``: mention edges on ASCII-lower-cased user keys, weights summed, self-loops dropped."""
    keyed = edges.select(ascii_lower(F.col("source")).alias("src"), ascii_lower(F.col("target")).alias("dst"), "n_mentions")
    agg = keyed.groupBy("src", "dst").agg(F.sum("n_mentions").cast("double").alias("w"))
    return agg.where(F.col("src") != F.col("dst"))


def pagerank(graph: DataFrame, damping: float = 0.85, tol: float = 1e-4, max_iter: int = 200) -> DataFrame:
    """``(user_key, score)``: PageRank with weighted out-edges; dangling nodes spread their score evenly.

    Each round is one join of the ranks with the transition table (both
    hash-partitioned on the source node), one aggregation on the target node,
    and one small global aggregate that yields both the next round's dangling
    mass and the largest change. Rounds stop when the largest change is below
    ``tol`` times the smallest possible score ``(1 - damping) / N``; the
    remaining error is at most ``damping / (1 - damping)`` times the last
    change, so with the default every score lies within 0.1% of the fixed point.
    """
    graph = graph.persist()
    nodes = graph.select(F.col("src").alias("node")).union(graph.select(F.col("dst").alias("node"))).distinct()
    out_w = graph.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = graph.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    trans = trans.repartition("src").persist()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")
    )
    nodes = nodes.repartition("node").persist()
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("has_out"), 1)).alias("d")).first()
    n = stats["n"]
    if n == 0:
        for cached in (graph, trans, nodes):
            cached.unpersist()
        return nodes.select(F.col("node").alias("user_key"), F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    dangling = stats["d"] / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for step in range(1, max_iter + 1):
        contrib = ranks.join(trans, ranks["node"] == trans["src"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))
        new = ranks.select("node", "has_out", F.col("rank").alias("old")).join(contrib, "node", "left").select(
            "node", "has_out", new_rank.alias("rank"), "old"
        )
        new = _cut(new)
        agg = new.agg(
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
        ).first()
        ranks, dangling = new.drop("old"), agg["dangling"]
        if agg["delta"] is not None and agg["delta"] < tol * base:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} rounds; raise max_iter or tol")
    # The ranks are a checkpoint now; the cached inputs are no longer needed.
    for cached in (graph, trans, nodes):
        cached.unpersist()
    return ranks.select(F.col("node").alias("user_key"), F.col("rank").alias("score"))


def retweet_links(distinct: DataFrame) -> DataFrame:
    """``(a, b)``: undirected links between a retweeter and the original's author (ASCII lower-cased)."""
    rts = distinct.where(F.col("retweeted_status").isNotNull()).select(
        ascii_lower(F.col("user.screen_name")).alias("a"),
        ascii_lower(F.col("retweeted_status.user.screen_name")).alias("b"),
    )
    return rts.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != "") & (F.col("b") != "")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """A row count and an order-free hash, equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the undirected links ``(a, b)``: the smallest node of its component.

    Alternates two rewirings until the edges no longer change. *Large star*
    ties every larger neighbour of a node to the smallest node among them;
    *small star* does the same with the smaller neighbours. Both keep
    components intact, and long chains shrink to stars in a logarithmic number
    of rounds. Each step is an aggregation and a join on the node, so adaptive
    execution can split a node with very many links. Links with a null end are
    ignored; a node linked only to itself is its own component.
    """
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = _cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    loops = edges.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"), F.col("u").alias("label"))
    edges = edges.where(F.col("u") != F.col("v"))
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where((F.col("v") > F.col("u")) & (F.col("v") != F.col("m")))
        large = large.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _cut(small.union(least).distinct())
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    tied = edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return tied.union(edges.select(F.col("v").alias("node"), F.col("v").alias("label"))).union(loops).groupBy("node").agg(
        F.min("label").alias("label"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(user_key, component, component_size)``: each node labelled with the smallest key of its component."""
    labels = component_labels(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("user_key"), F.col("label").alias("component"),
                                              "component_size")
