"""Toxicity learnt from document labels: held-out accuracy and the sentences found."""

import random

import pytest
from pyspark.sql import functions as F

from postlens.llm.toxicity import held_out, score_toxicity, train

# Made-up insults for the test; every other word is random.
INSULTS = ["blorgface", "snarkwit", "grumpled"]


def corpus(n, seed, share=0.2):
    rng = random.Random(seed)
    sentence = lambda: " ".join("".join(rng.choice("aeioutrsn") for _ in range(rng.randrange(2, 7))) for _ in range(rng.randrange(3, 12)))
    rows, labels = [], []
    for i in range(n):
        sentences = [sentence() for _ in range(rng.randrange(1, 12))]
        if toxic := rng.random() < share:
            k = rng.randrange(len(sentences))
            sentences[k] = f"{sentences[k]} {rng.choice(INSULTS)}"
        rows.append((i, ". ".join(sentences) + "."))
        labels.append((i, int(toxic)))
    return rows, labels


def test_learns_sentences_from_documents(spark, documents):
    rows, labels = corpus(1500, 1)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train(documents(rows), marks.where(~held_out(F.col("doc_id"))))
    unseen, truth = corpus(400, 2)
    odd = [(1000, None), (1001, ""), (1002, "..."), (1003, "tree sea. " * 20_000), (1004, "sea. " * 9000 + "You SNARKWIT!"), (None, "tea")]
    scored = score_toxicity(documents(unseen + odd), model)
    got = {r["row"]["doc_id"]: r for r in scored.collect()}
    right = sum((got[i]["score"] >= 0.5) == bool(t) for i, t in truth)
    assert right >= 0.98 * len(truth)
    found = [s for i, t in truth if t for s in got[i]["sentences"]]
    assert found and all(any(w in s for w in INSULTS) for s in found)
    assert [got[i]["score"] for i in (1000, 1001, 1002)] == [0, 0, 0]
    assert got[1004]["score"] > 0.5 and got[1004]["sentences"] == ["You SNARKWIT"]
    assert got[1003]["score"] < 0.1 and all(0 <= r["score"] <= 1 for r in got.values())


def test_length_says_nothing(spark, documents):
    rows, labels = corpus(1500, 1)
    model = train(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    clean = " ".join(t for (_, t), (_, toxic) in zip(*corpus(5000, 3)) if not toxic)
    assert clean.count(".") > 20_000
    short, long, insulted = (r["score"] for r in score_toxicity(
        documents([(1, clean[:2000]), (2, clean), (3, f"{clean} You blorgface. {clean}")]), model).orderBy("row.doc_id").collect())
    assert short < 0.5 and long < 0.5 < insulted


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_learns_when_many_documents_are_toxic(spark, documents, share):
    rows, labels = corpus(1500, 1, share)
    model = train(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    unseen, truth = corpus(400, 2, share)
    got = {r["row"]["doc_id"]: r["score"] >= 0.5 for r in score_toxicity(documents(unseen), model).collect()}
    assert sum(got[i] == bool(t) for i, t in truth) >= 0.98 * len(truth)


def test_missing_labels_and_empty_tables(spark, documents):
    docs = documents([(1, "some text"), (1, "some text")]).withColumn("score", F.lit("clash"))
    model = train(docs, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"))
    assert [r["score"] < 0.5 for r in score_toxicity(docs, model).collect()] == [True, True]
    assert score_toxicity(docs.where("false"), model).count() == 0
