"""Graph jobs against plain-Python solutions: PageRank by dense power iteration, components by union-find."""

import numpy as np
import pytest

from postlens.operators import graph as G
from postlens.plans import models as MO
from postlens.plans import statuses as ST


def _exact_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = r[out == 0].sum()
        new = (1 - damping) / n + damping * (m @ r + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    return dict(zip(nodes, new))


def test_pagerank_small_graph(spark):
    # Made-up graph for the test: a cycle, a weighted fan-out and a dangling node.
    edges = [("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "d", 3.0), ("d", "e", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r["user_key"]: r["score"] for r in G.pagerank(df).collect()}
    exp = _exact_pagerank(edges)
    assert set(got) == set(exp)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, rel=1e-3)


def test_mention_pagerank_matches_exact(spark, sf001):
    edges = [(r["src"], r["dst"], r["w"]) for r in G.mention_graph(ST.mention_edges(spark, sf001)).collect()]
    exp = _exact_pagerank(edges)
    got = {r["user_key"]: r["score"] for r in MO.mention_pagerank(spark, sf001).collect()}
    assert set(got) == set(exp)
    worst = max(abs(got[k] - v) / v for k, v in exp.items())
    assert worst < 1e-3


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(members), len(members)) for members in comps.values() for x in members}


def test_components_chain_and_star(spark):
    # Made-up links for the test: a long chain (needs label jumping) and a star.
    links = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("hub", f"s{i}") for i in range(5)] + [("x", "x")]
    df = spark.createDataFrame(links, "a string, b string")
    got = {r["user_key"]: (r["component"], r["component_size"]) for r in G.connected_components(df).collect()}
    assert got == _union_find(links)


def test_components_of_scrambled_chain_and_large_hub(spark):
    # Made-up links for the test: the order 1, n, n-1, ..., 2 defeats label propagation in few rounds.
    order = [1, *range(500, 1, -1)]
    chain = [(a, b) for a, b in zip(order, order[1:])]
    got = {r["node"]: r["label"] for r in G.component_labels(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 501)}
    hub = spark.range(1, 100_001).selectExpr("id as a", "200000 + id % 1 as b")
    labels = G.component_labels(hub)
    assert labels.count() == 100_001 and labels.where("label != 1").count() == 0


def test_pagerank_reports_missing_convergence(spark):
    df = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 3.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="converge"):
        G.pagerank(df, max_iter=2)


def test_retweet_components_match_union_find(spark, sf001):
    from postlens.plans.inputs import Inputs

    links = [(r["a"], r["b"]) for r in G.retweet_links(Inputs(spark, sf001).distinct_statuses()).collect()]
    got = {r["user_key"]: (r["component"], r["component_size"]) for r in MO.retweet_components(spark, sf001).collect()}
    assert got == _union_find(links)


def test_author_influence_counts(spark, sf001):
    from pyspark.sql import functions as F

    out = MO.author_influence(spark, sf001)
    assert out.count() == out.select("user_key").distinct().count()
    edges = ST.mention_edges(spark, sf001)
    assert out.agg(F.sum("mentions_received")).first()[0] == edges.agg(F.sum("n_mentions")).first()[0]
    assert abs(out.agg(F.sum("pagerank")).first()[0] - 1.0) < 1e-6
