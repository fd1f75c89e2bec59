"""Domain totals against their targets, and rates against the optimum found in numpy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import mixing
from postlens.llm.mixing import fit_mix, mix


def corpus(n=400):
    # Made-up texts: two domains with different letters; a tenth of the documents mixes both.
    rng = random.Random(4)
    rows = []
    for i in range(n):
        domain = "tee" if rng.random() < 0.8 else "woo"
        word = lambda d: "".join(rng.choices("tehi" if d == "tee" else "wouz", k=4))
        other = 0.5 if i % 10 == 0 else 0.02
        words = [word(domain if rng.random() > other else {"tee": "woo", "woo": "tee"}[domain]) for _ in range(rng.randrange(1, 90))]
        rows.append((i, " ".join(words), domain))
    return rows


@pytest.mark.parametrize("weights, lowest", [({"tee": 0.5, "woo": 0.5}, 1.0), ({"tee": 0.4, "woo": 0.6}, 0.0), (None, 1.0)])
def test_totals_meet_targets(documents, weights, lowest):
    docs = documents(corpus())
    mixer, rows = fit_mix(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), weights, lowest=lowest)
    found = rows.select("n_tokens", "shares", "rate", mixer.rate().alias("again")).toPandas()
    assert np.allclose(found["rate"], found["again"])
    shares, tokens = np.stack(found["shares"]), found["n_tokens"].to_numpy()
    present, totals = tokens @ shares, (tokens * found["rate"].to_numpy()) @ shares
    wanted = np.array(list(weights.values())) if weights else (present / present.sum()) ** 0.5
    wanted = wanted / wanted.sum()
    assert totals == pytest.approx(wanted * (present / wanted).max(), rel=0.01)
    assert found["rate"].between(lowest, 8.0).all()
    if lowest == 1.0:
        kept = mix(docs, mixer)
        assert kept.columns == docs.columns and kept.select("doc_id").distinct().count() == docs.count()
        repeated = kept.groupBy("lang").agg(F.sum(F.size(F.split("text", " "))).alias("n")).toPandas()
        assert repeated["n"].sum() == pytest.approx(totals.sum(), rel=0.1)


def test_rare_domain_meets_its_target(documents):
    # Made-up texts: one document in 200 belongs to the rare domain.
    docs = documents([(i, "wou zow " * 10 if i % 200 == 0 else "the hit " * 10, "woo" if i % 200 == 0 else "tee") for i in range(2000)])
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    mixer, rows = fit_mix(docs, labelled)
    found = rows.toPandas()
    totals = (found["n_tokens"] * found["rate"]).to_numpy() @ np.stack(found["shares"])
    present = found["n_tokens"].to_numpy() @ np.stack(found["shares"])
    assert totals[1] / totals[0] == pytest.approx((present[1] / present[0]) ** 0.5, rel=0.01)
    assert found["rate"].min() >= 1 and not mixer.missed
    with pytest.warns(UserWarning, match="out of reach"):
        mixer, _ = fit_mix(docs, labelled, highest=2.0)
    assert "woo" in mixer.missed


def test_overlapping_domains_settle_or_raise(spark, monkeypatch):
    cells = spark.createDataFrame([([0.84, 0.16], 9000), ([0.64, 0.36], 1000)], "shares array<double>, n_tokens long")
    mixer = mixing.Mixer(["tee", "woo"], [], None, 1.0, float("inf"))
    present, wanted = np.array([8200.0, 1800.0]), np.array([0.7, 0.3])
    _, tokens = mixing._fit_pulls(cells, mixer, present, wanted)
    assert tokens / tokens.sum() == pytest.approx(wanted, rel=1e-3)
    monkeypatch.setattr(mixing, "STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        mixing._fit_pulls(cells, mixer, present, wanted)


def test_odd_rows(documents):
    rows = [(1, None, "tee"), (2, "", None), (3, "te " * 50_000, None), (3, "te " * 50_000, None), (None, "wo", "woo"), *corpus(40)[4:]]
    docs = documents(rows).withColumn("shares", F.lit("clash"))
    mixer, found = fit_mix(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")))
    assert found.count() == len(rows)
    assert mix(docs, mixer).columns == docs.columns
    for some in (docs.where("false"), docs.where("doc_id = 3"), docs.where("doc_id = 1")):
        mixer, _ = fit_mix(some, some.select("doc_id", "text", F.col("lang").alias("domain")))
        assert mix(some, mixer).count() == some.count()
