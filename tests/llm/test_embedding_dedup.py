"""Linked embeddings against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from postlens.llm.embedding_dedup import ProductCode, near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_matches_all_pairs(spark):
    # Made-up vectors: tight groups around random centres, scaled and exact copies, and unusable rows.
    rng = np.random.RandomState(4)
    rows = []
    for centre in rng.randn(60, 24):
        for _ in range(rng.randint(1, 12)):
            rows.append(((centre + rng.randn(24) * rng.choice([0, 0.1, 0.2])) * rng.choice([1, 3]), len(rows) % 2))
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [None] * 24, 1),
           (905, [], 0), (906, [float("inf")] + [1.0] * 23, 0), (907, rows[0][1][:5], 0), (None, rows[0][1], 0)]
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (v @ v.T >= 0.98) & (label[:, None] == label)
    component = np.arange(len(rows))
    while True:
        lower = np.where(linked, component, len(rows)).min(axis=1)
        if (lower == component).all():
            break
        component = lower
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in near_duplicate_embeddings(spark.createDataFrame(rows + odd, SCHEMA).withColumn("id", F.lit(1))).collect()}
    assert len(got) == len(rows) + len(odd)
    for i in range(len(rows)):
        assert got[i] == (linked[i].sum() - 1, component[i], component[i] == i)
    assert all(got[r[0]] == (0, r[0], True) for r in odd)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0)], SCHEMA)
    assert [tuple(r) for r in near_duplicate_embeddings(rows).orderBy("vec_id").collect()] == [(1, 2, 1, True)] * 2 + [(2, 2, 1, False)]
    assert near_duplicate_embeddings(rows.where("false")).count() == 0


def test_filters_find_close_vectors():
    rng = np.random.RandomState(8)
    code = ProductCode(64, 20_000)
    x = rng.randn(3000, 64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise = rng.randn(3000, 64)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = 0.98 * x + np.sqrt(1 - 0.98**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(code.filters(x), code.filters(y))]
    assert np.mean(shared) > 0.99
    apart = np.unpackbits((code.sketch(x) ^ code.sketch(y)).view(np.uint8).reshape(-1, 8), axis=1).sum(axis=1)
    assert (apart <= 18).all()
