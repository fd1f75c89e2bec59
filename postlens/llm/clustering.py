"""Centroid clustering of integer vectors over subvector dictionaries.

Vectors are scaled to integers and encoded once, a chunk of rows at a time:
every block of dimensions becomes a dictionary of its distinct subvectors and
one code per row. Nothing is lost by that, so each round works on dictionaries:
it computes the exact squared distance of every distinct subvector to every
centroid once, and a row's distance is the sum of its codes' entries. The new
centroids follow from how often each cluster uses each code.

A round reads the encoded chunks where they lie and returns one row per cluster
and dimension; vectors are never shuffled.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package

#: Scaled components lie within this limit, so that a squared distance fits 64 bits.
LARGEST_ENTRY = 2**27
CHUNK_ROWS = 8192
#: Neighbouring blocks merge while a block has at most one distinct subvector for so many rows.
ROWS_PER_SUBVECTOR = 4
ENCODED = "ids array<long>, blocks array<struct<subvectors: binary, codes: binary>>"


def usable_vectors(rows: DataFrame, dimension: int) -> DataFrame:
    """``(vec_id, embedding)`` of the rows whose embedding has this many components, none null, NaN or infinite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select("vec_id", "embedding").where((F.size("embedding") == dimension) & finite)


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """A column of lists of equal length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def encode(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of adjacent columns, each as distinct subvectors and one code per row."""
    blocks = [np.unique(column, return_inverse=True) for column in x.T]
    blocks = [(values[:, None], codes) for values, codes in blocks]
    merged = True
    while merged and len(blocks) > 1:
        merged, out = False, []
        for i in range(0, len(blocks) - 1, 2):
            (left, a), (right, b) = blocks[i], blocks[i + 1]
            pairs, codes = np.unique(a * len(right) + b, return_inverse=True)
            if len(pairs) * ROWS_PER_SUBVECTOR <= len(x):
                out.append((np.hstack([left[pairs // len(right)], right[pairs % len(right)]]), codes))
                merged = True
            else:
                out += blocks[i:i + 2]
        blocks = out + blocks[len(blocks) // 2 * 2:]
    return blocks


def _encoder(dimension: int, scale: int):
    def encode_batches(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(first, CHUNK_ROWS)
                scaled = np.floor(matrix(part.column("embedding"), dimension) * scale)
                if np.abs(scaled).max() > LARGEST_ENTRY:
                    raise ValueError(f"a component times {scale} lies beyond {LARGEST_ENTRY}")
                blocks = [{"subvectors": words.tobytes(), "codes": codes.astype(np.uint16).tobytes()}
                          for words, codes in encode(scaled.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([blocks], pa.list_(pa.struct([("subvectors", pa.binary()), ("codes", pa.binary())])))], ["ids", "blocks"])

    return encode_batches


def _chunks(batches, centroids: np.ndarray):
    """For every encoded chunk: ids, blocks as ``(first dimension, subvectors, codes)``, nearest centroid and its distance."""
    for batch in batches:
        for ids, packed in zip(batch.column("ids"), batch.column("blocks")):
            n, at, blocks = len(ids.values), 0, []
            total = np.zeros((n, len(centroids)), np.int64)
            for block in packed.as_py():
                codes = np.frombuffer(block["codes"], np.uint16)
                words = np.frombuffer(block["subvectors"], np.int64)
                words = words.reshape(codes.max() + 1, -1)
                table = np.zeros((len(words), len(centroids)), np.int64)
                for d in range(words.shape[1]):
                    table += (words[:, d, None] - centroids[:, at + d]) ** 2
                total += table[codes]
                blocks.append((at, words, codes))
                at += words.shape[1]
            nearest = total.argmin(axis=1)
            yield ids.values, blocks, nearest, total[np.arange(n), nearest]


def _summer(centroids: np.ndarray):
    def sums(batches):
        """Per cluster: rows, and the sum of every dimension."""
        k, dimension = centroids.shape
        counts, totals = np.zeros(k, np.int64), np.zeros((k, dimension), np.int64)
        for _, blocks, nearest, _ in _chunks(batches, centroids):
            counts += np.bincount(nearest, minlength=k)
            for at, words, codes in blocks:
                uses = np.bincount(nearest * len(words) + codes, minlength=k * len(words)).reshape(k, -1)
                totals[:, at:at + words.shape[1]] += uses @ words
        for c in np.flatnonzero(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(dimension, c), pa.int32()), pa.array(np.arange(dimension), pa.int32()), pa.array(np.full(dimension, counts[c])),
                 pa.array([Decimal(int(t)) for t in totals[c]], pa.decimal128(38, 0))], ["cluster", "dimension", "n", "total"])

    return sums


def _assigner(centroids: np.ndarray):
    def assign(batches):
        for ids, _, nearest, distance in _chunks(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def first_centroids(vectors: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest, in the order of their hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "embedding").limit(k).select("embedding").collect()
    return np.array([np.floor(np.array(r[0], np.float64) * scale) for r in rows]).astype(np.int64)


def cluster_vectors(rows: DataFrame, k: int = 8, rounds: int = 10, dimension: int = 64, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for ``rows (vec_id, embedding)``, and the final centroids.

    Each component ``x`` counts as the integer ``floor(scale * x)``. The first
    centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. A round assigns every vector to the nearest centroid
    (squared Euclidean distance, ties to the smaller number) and moves each
    centroid to the floor of its vectors' mean; one without vectors stays.
    Afterwards vectors are assigned once more.

    Embeddings that are null, of another length, or hold null or non-finite
    components get no row. Repeated rows count as often as they occur. Rows
    without an id are clustered too, and become first centroids only when others
    don't suffice. With fewer than ``k`` vectors there are fewer clusters; an
    empty table gives no rows. Other columns are ignored. A scaled component
    beyond ``LARGEST_ENTRY`` is an error.
    """
    vectors = usable_vectors(rows, dimension)
    centroids = first_centroids(vectors, k, seed, scale)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    encoded = vectors.mapInArrow(_encoder(dimension, scale), ENCODED).checkpoint()
    for _ in range(rounds):
        sums = encoded.mapInArrow(_summer(centroids), "cluster int, dimension int, n long, total decimal(38,0)")
        moved = centroids.copy()
        for r in sums.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            moved[r["cluster"], r["dimension"]] = int(r["total"]) // r["n"]
        if (moved == centroids).all():
            break
        centroids = moved
    return encoded.mapInArrow(_assigner(centroids), "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark, folder: str) -> DataFrame:
    """Clusters of the embeddings in ``folder``, with the inertia of each and of all and a digest of its centroid."""
    ship_package(spark)
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = found.checkpoint()
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), ",".join(map(str, x))) for c, x in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, components string")
    digests = digests.withColumn("centroid_sha256", F.sha2("components", 256)).drop("components")
    return found.join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
