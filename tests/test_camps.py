"""Opinion camps against the Louvain method, run one account at a time."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators import camps, graph
from postlens.plans import research
from postlens.sources.tables import read_table


def _louvain(links):
    """Camps of one topic's ``(a, b) -> weight`` links (both directions) by moving one node after another."""
    camp_of, whole = {a: a for a, _ in links}, sum(links.values())
    while True:
        near, degree = defaultdict(Counter), Counter()
        for (a, b), weight in links.items():
            near[a][b] += weight
            degree[a] += weight
        camp, total, moved, again = {a: a for a in near}, Counter(degree), False, True
        while again:
            again = False
            for a in sorted(near):
                shared = Counter({camp[a]: 0})
                for b, weight in near[a].items():
                    if b != a:
                        shared[camp[b]] += weight
                total[camp[a]] -= degree[a]
                gain = {c: s - degree[a] * total[c] / whole for c, s in shared.items()}
                best = max(gain, key=lambda c: (gain[c], c))
                if gain[best] > gain[camp[a]] + 1e-9:
                    camp[a], moved, again = best, True, True
                total[camp[a]] += degree[a]
        if not moved:
            return camp_of
        camp_of = {a: camp[c] for a, c in camp_of.items()}
        merged = Counter()
        for (a, b), weight in links.items():
            merged[camp[a], camp[b]] += weight
        links = merged


def _modularity(links, camp):
    whole, inside, total = sum(links.values()), 0, Counter()
    for (a, b), weight in links.items():
        total[camp[a]] += weight
        inside += weight * (camp[a] == camp[b])
    return inside / whole - sum((t / whole) ** 2 for t in total.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_camps_are_nearly_as_good_as_one_move_at_a_time(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = research.opinion_camps(spark, folder).collect()
    links, found, members = defaultdict(Counter), defaultdict(dict), defaultdict(set)
    for r in camps.retweet_weights(read_table(spark, folder, "statuses")).collect():
        links[r["topic"]][r["a"], r["b"]] = r["weight"]
    for r in rows:
        found[r["topic"]][r["user_key"]] = r["camp"]
        members[r["topic"], r["camp"]].add(r["user_key"])
    assert len(rows) == sum(len(f) for f in found.values())
    assert {t: set(f) for t, f in found.items()} == {t: {a for a, _ in pairs} for t, pairs in links.items()}
    assert all(min(m) == camp for (_, camp), m in members.items())
    assert all(r["camp_size"] == len(members[r["topic"], r["camp"]]) for r in rows)
    for topic, pairs in links.items():
        assert _modularity(pairs, found[topic]) >= 0.9 * _modularity(pairs, _louvain(pairs)), topic


def test_accounts_without_a_chain_of_links_are_apart(spark):
    # Two made-up rings joined by one link, a pair far from both, and the same names in another topic.
    ring = [(f"{side}{i}", f"{side}{(i + k) % 6}") for side in "xy" for i in range(6) for k in (1, 2)]
    rows = [("t", a, b, 1.0) for a, b in ring + [("x0", "y0"), ("p", "q")]] + [("u", "x1", "y1", 1.0)]
    links = spark.createDataFrame(rows + [(t, b, a, w) for t, a, b, w in rows], "topic string, a string, b string, weight double")
    found = camps.find_camps(links)
    groups = {frozenset(r["nodes"]) for r in found.where("topic = 't'").groupBy("camp").agg(F.collect_set("node").alias("nodes")).collect()}
    assert groups == {frozenset(f"x{i}" for i in range(6)), frozenset(f"y{i}" for i in range(6)), frozenset(["p", "q"])}
    assert found.where("topic = 'u'").select("camp").distinct().count() == 1
    parts = graph.component_labels(links.where("topic = 't'"))
    assert found.where("topic = 't'").join(parts, "node").groupBy("camp").agg(F.count_distinct("label").alias("n")).where("n > 1").isEmpty()


def test_no_retweets_give_no_camps(spark, odd):
    assert camps.opinion_camps(read_table(spark, odd, "statuses").where("retweeted_status IS NULL")).isEmpty()


def test_accounts_are_never_broadcast(spark):
    links = spark.createDataFrame([("t", "a", "b", 1.0), ("t", "b", "a", 1.0)], "topic string, a string, b string, weight double")
    nodes = camps._with_degrees(links).localCheckpoint()
    for step in (camps._moved(nodes, links, 0), camps._merged(links, nodes), camps._followed(nodes, nodes)):
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
