"""The byte network: gradients against finite differences, accuracy on unseen texts, odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm.language import STRETCH, Network, identify_languages, train

# Made-up languages: syllables that partly overlap.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ka", "schi", "mi", "ßen"], "cc": ["lo", "tu", "éti", "oux"]}


def text(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)).capitalize() + "."


def test_gradients():
    rng = np.random.RandomState(0)
    net = Network(["x", "y", "z"])
    net.parts = {k: v.astype(np.float64) for k, v in net.parts.items()}
    data, labels = rng.randint(97, 105, (5, STRETCH)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -np.log(net.label(net.read(data))[:, labels, np.arange(5)]).mean()

    for name, gradient in net.gradients(data, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, ends = net.parts[name][at], []
        for step in (1e-3, -1e-3):
            net.parts[name][at] = value + step
            ends.append(loss())
        net.parts[name][at] = value
        assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 2e-3, rel=1e-2, abs=1e-5)


def test_unseen_texts_and_odd_rows(documents):
    rng = random.Random(1)
    rows = [(i, text(k, rng.randrange(3, 60), rng), k) for i in range(300) for k in [rng.choice(sorted(SYLLABLES))]]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 .,!", "bb"), (903, text("bb", 20_000, rng), None), (None, text("cc", 30, rng), "cc")]
    network = train(documents(rows + odd).withColumn("letters", F.lit(1)))
    unseen = [(i, text(k, rng.randrange(5, 60), rng), k) for i in range(200) for k in [rng.choice(sorted(SYLLABLES))]]
    got = {r["doc_id"]: r for r in identify_languages(documents(unseen + odd), network).collect()}
    assert sum(got[i]["lang_pred"] == k for i, _, k in unseen) >= 196
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert (got[903]["lang_pred"], got[None]["lang_pred"]) == ("bb", "cc")
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "word", None), (1, "word", None)])
    assert [r["lang_pred"] for r in identify_languages(docs, train(docs)).collect()] == ["und", "und"]
    assert identify_languages(docs.where("false"), train(docs.where("false"))).count() == 0
