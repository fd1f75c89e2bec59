"""Clusters against a plain computation over all vectors."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from postlens.llm.clustering import cluster_vectors, encode

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_clusters(vectors, k, rounds, scale=1024):
    x = np.array([[int(np.floor(scale * float(np.float32(c)))) for c in v] for _, v in vectors])
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"3:{vectors[i][0]}".encode()).hexdigest())
    centres = x[order[:k]]

    def nearest():
        d = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(rounds):
        c, _ = nearest()
        centres = np.array([x[c == j].sum(axis=0) // (c == j).sum() if (c == j).any() else centres[j] for j in range(len(centres))])
    return *nearest(), centres


def made_up_vectors(n=900, dimension=16):
    # Made-up vectors: loose groups, a large group of equal vectors, and two that tie between centroids.
    rng = np.random.RandomState(6)
    rows = [(i, (rng.randn(dimension) * 0.2 + i % 5).tolist()) for i in range(n)]
    return rows + [(n + i, [0.25] * dimension) for i in range(n // 3)]


def test_matches_plain_computation(spark):
    rows = made_up_vectors()
    c, d, centres = plain_clusters(rows, 8, 10)
    odd = [(5000, None), (5001, [1.0] * 15), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [float("inf")] * 16), (5005, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA).withColumn("cluster", F.lit("clash")).repartition(5)
    found, centroids = cluster_vectors(table, dimension=16)
    assert (centroids == centres).all()
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {r[0]: (c[i], d[i]) for i, r in enumerate(rows)}


def test_encoding_loses_nothing():
    rng = np.random.RandomState(1)
    x = np.hstack([rng.randint(-3, 3, (500, 6)), rng.randint(-10**6, 10**6, (500, 3)), np.zeros((500, 4), int)])
    blocks = encode(x)
    assert (np.hstack([words[codes] for words, codes in blocks]) == x).all()
    assert len(blocks) < x.shape[1]
    assert len(encode(np.repeat(x[:1], 100, axis=0))) == 1


def test_few_repeated_and_no_rows(spark):
    one = [0.5] * 4
    table = spark.createDataFrame([(1, one, 0), (1, one, 0), (None, [9.0] * 4, 0)], SCHEMA)
    found, centroids = cluster_vectors(table, dimension=4)
    assert len(centroids) == 3 and centroids[2][0] == 9 * 1024
    assert sorted(found.select("cluster", "distance").collect()) == [(0, 0), (0, 0), (2, 0)]
    found, centroids = cluster_vectors(table.where("false"), dimension=4)
    assert found.count() == 0 and len(centroids) == 0
