"""Learned and approximate jobs against their acceptance rules."""

import random

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from postlens.functions.hashedfeatures import word_and_trigram_counts
from postlens.functions.text import clean_col, tokens_col
from postlens.operators import learning as L
from postlens.operators.posts import resolved_text
from postlens.plans import models as MO
from postlens.plans import statuses as ST
from postlens.plans.inputs import Inputs


def test_language_identification_held_out_accuracy(spark, sf001):
    i = Inputs(spark, sf001)
    d = i.distinct_statuses()
    held = d.where(
        F.col("retweeted_status").isNull()
        & F.lower(F.trim("lang")).isin("en", "it", "es", "fr", "de", "pt")
        & (F.size(tokens_col(clean_col(resolved_text()), i.stopword_list)) >= 3)
        & (F.pmod(F.col("id"), F.lit(10)) == 0)
    ).select("id", F.lower(F.trim("lang")).alias("lang"))
    pred = MO.language_identification(spark, sf001)
    rows = held.join(pred, "id").collect()
    assert len(rows) == held.count() > 0
    ok = [r["lang"] == r["predicted_lang"] for r in rows]
    assert sum(ok) / len(ok) >= 0.85
    for lang in ("en", "it", "es"):
        sub = [r["lang"] == r["predicted_lang"] for r in rows if r["lang"] == lang]
        assert sub and sum(sub) / len(sub) >= 0.75, lang


def test_language_features_are_those_of_hashing_each_term(spark):
    from postlens.llm.shipping import ship_package

    ship_package(spark)
    texts = [("", "  "), ("ciao", " ciao \U0001f600\U0001f600! "), ("a bb a extraordinarily", " à bb日本語 a "), (None, None), ("x", " x ")]
    rows = [(words, raw, [f"w:{w}" for w in (words or "").split()] + [f"#{raw[i:i + 3]}" for i in range(len(raw or "") - 2)])
            for words, raw in texts]
    df = spark.createDataFrame(rows, "words string, raw string, terms array<string>").coalesce(1)
    want = HashingTF(inputCol="terms", outputCol="want", numFeatures=1 << 18).transform(df)
    got = want.select("want", word_and_trigram_counts(F.col("words"), F.col("raw"), 1 << 18).alias("got")).collect()
    assert len(got) == len(texts) and all(r["got"] == r["want"] for r in got)
    assert sum(r["got"].values.sum() for r in got) == sum(len(terms) for _, _, terms in rows)


def test_approx_distinct_authors_within_five_percent(spark, sf001):
    raw = Inputs(spark, sf001).table("statuses")
    exact = {(r["topic"], r["day"]): r["n"] for r in raw.where(F.col("user.screen_name").isNotNull()).groupBy(
        "topic", F.to_date("created_at").alias("day")).agg(F.count_distinct("user.screen_name").alias("n")).collect()}
    got = {(r["topic"], r["day"]): r["n_authors"] for r in ST.approx_distinct_authors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_acceptable(spark, sf001):
    d = Inputs(spark, sf001).distinct_statuses()
    eng = (F.coalesce("favorite_count", F.lit(0)) + F.coalesce("retweet_count", F.lit(0))).alias("e")
    per_topic = {}
    for r in d.select("topic", eng).collect():
        per_topic.setdefault(r["topic"], []).append(r["e"])
    for r in ST.approx_engagement_quantiles(spark, sf001).collect():
        vals = sorted(per_topic[r["topic"]])
        n = len(vals)
        assert r["n_statuses"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo <= q * n + 0.01 * n and hi + 1 >= q * n - 0.01 * n, (r["topic"], q, v)


def test_emotion_classifier_scores_every_post(spark, sf001):
    out = MO.emotion_classifier(spark, sf001)
    posts = Inputs(spark, sf001).posts()
    assert out.count() == posts.count()
    assert out.where(F.col("predicted_emotion").isNull()).count() == 0


def test_hashtag_clusters_keep_every_hashtag(spark):
    statuses = [["a", "b"], ["a", "b", "c"], ["Solo"], ["solo"], None, [], ["x", "y"]]
    df = spark.createDataFrame([(tags,) for tags in statuses], "hashtags array<string>")
    got = {r["term"]: (r["cluster"], r["n_statuses"]) for r in L.hashtag_clusters(df, k=2).collect()}
    assert {t: n for t, (_, n) in got.items()} == {"a": 2, "b": 2, "c": 1, "solo": 2, "x": 1, "y": 1}
    assert [t for t, (c, _) in got.items() if c == L.ALONE] == ["solo"]
    only = L.hashtag_clusters(df.where("array_contains(hashtags, 'solo') or array_contains(hashtags, 'Solo')")).collect()
    assert [tuple(r) for r in only] == [("solo", L.ALONE, 2)]


def test_word_vectors_train_in_several_tasks(spark, monkeypatch):
    # Made-up texts about two subjects, whose words never meet.
    rng = random.Random(1)
    subjects = [[f"{kind}{i}" for i in range(8)] for kind in ("sea", "sky")]
    df = spark.createDataFrame([(rng.choices(subjects[n % 2], k=8),) for n in range(8000)], "tokens array<string>")
    monkeypatch.setattr(L, "TOKENS_PER_TASK", 16000)
    spark.sparkContext.setJobGroup("word vectors", "")
    rows = L.word_embeddings(df).collect()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("word vectors") for s in tracker.getJobInfo(j).stageIds]
    assert {s.numTasks for s in stages if s and s.name.startswith("mapPartitions at Word2Vec")} == {4}
    assert sum(r["n"] for r in rows) == 64000
    vectors = {r["term"]: np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in rows}
    assert set(vectors) == {w for s in subjects for w in s}
    for word, vector in vectors.items():
        nearest = max((w for w in vectors if w != word), key=lambda w: vector @ vectors[w])
        assert nearest[:3] == word[:3]


def test_training_tasks_follow_text_and_cluster():
    n = L.TOKENS_PER_TASK
    assert [L.training_tasks(t, 12) for t in (0, n, 5 * n, 500 * n)] == [1, 1, 5, 12]
