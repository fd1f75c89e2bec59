"""Exact eigenvalues against known ones, and whitened rows against numpy."""

import numpy as np
from pyspark.sql import functions as F

from postlens.llm.whitening import characteristic_polynomial, largest_roots, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_polynomial_of_known_matrix():
    # Eigenvalues 0, 3 and 3, and a block with 2 +- sqrt(2).
    a = [[2, -1, -1, 0, 0], [-1, 2, -1, 0, 0], [-1, -1, 2, 0, 0], [0, 0, 0, 1, 1], [0, 0, 0, 1, 3]]
    assert characteristic_polynomial(a) == [0, 18, -48, 35, -10, 1]
    roots, vectors = principal_components(a, 5)
    assert np.allclose([float(r) for r in roots], [2 + 2**0.5, 3, 3, 2 - 2**0.5], rtol=1e-15, atol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    assert np.allclose(vectors @ np.array(a), np.array([float(r) for r in roots])[:, None] * vectors, atol=1e-14)


def test_roots_that_nearly_meet():
    a = [[10**12, 0, 0], [0, 10**12 + 1, 0], [0, 0, 1]]
    assert np.allclose([float(r) - 10**12 for r in largest_roots(characteristic_polynomial(a), 2)], [1, 0], atol=1e-3)
    assert float(largest_roots(characteristic_polynomial(a), 3)[2]) == 1
    assert largest_roots([0, 0, 1], 2) == []


def test_whitened_rows_match_numpy(spark):
    # Made-up vectors with repeated ones, one of them many times.
    rng = np.random.RandomState(2)
    v = (rng.randn(300, 12) * np.linspace(0.2, 2, 12)).astype(np.float32)
    v = np.vstack([v, v[:50], np.repeat(v[:1], 200, axis=0)])
    rows = [(i, x.tolist(), 0) for i, x in enumerate(v)]
    odd = [(900, None, 0), (901, [1.0] * 11, 0), (902, [None] * 12, 0), (903, [float("nan")] * 12, 0), (904, [float("-inf")] * 12, 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("n", F.lit("clash")).repartition(4)
    got = whiten(table, components=5, dimension=12).toPandas()
    x = np.floor(v.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    e, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 5 * len(v) and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    deviation = ((n * x - s) ** 2).sum(axis=1)
    for c, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        want = (x - s / n) @ vectors[:, -c] / np.sqrt(e[-c])
        assert part["vec_id"].tolist() == list(range(len(v)))
        assert min(np.abs(part["whitened"] - want).max(), np.abs(part["whitened"] + want).max()) < 1e-8
        assert np.allclose(part["explained"], e[-c] / e.sum())
        assert [int(d) for d in part["deviation"]] == deviation.tolist()


def test_flat_single_and_no_vectors(spark):
    # Three distinct points on a line have one component.
    rows = [(i, [float(i % 3), 1.0, 2.0 * (i % 3)], 0) for i in range(9)] + [(None, [0.0, 1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = whiten(table, dimension=3).collect()
    assert len(got) == 10 and {r["component"] for r in got} == {1} and {r["explained"] for r in got} == {1.0}
    assert whiten(table.where("vec_id = 1"), dimension=3).count() == 0
    assert whiten(table.where("false"), dimension=3).count() == 0
