"""Near-duplicate embeddings found with spherical-cap filters.

A filter is a direction; it catches the vectors inside its cap. Directions form
a product code: every combination of one random codeword per block of rotated
dimensions. So a vector can list all filters that catch it from a few short
inner-product tables, without trying each one. Close vectors share filters with
near certainty. Candidates that share one are screened by a 64-bit sign sketch
and confirmed by their cosine in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package
from postlens.operators.graph import component_labels

#: A vector's caps reach from its best filter down to this many deviations of a random filter's product below it.
CAP_DEPTH = 0.4
FILTERS_PER_ROW = 8
LARGEST_CODE = 2048
#: Signs of 64 projections differ in about 4 places at cosine 0.98 and in more than 18 with a probability below 1e-8.
SKETCH_BITS_APART = 18


class ProductCode:
    """Random filter directions for vectors of one dimension, sized for ``rows`` vectors."""

    def __init__(self, dimension: int, rows: int):
        wanted = max(256, FILTERS_PER_ROW * rows)
        self.blocks = min(dimension, max(1, math.ceil(math.log(wanted) / math.log(LARGEST_CODE))))
        self.size = math.ceil(wanted ** (1 / self.blocks))
        rng = np.random.RandomState(17)
        self.rotation = np.linalg.qr(rng.randn(dimension, dimension))[0]
        self.cuts = np.array_split(np.arange(dimension), self.blocks)
        self.codes = [rng.randn(self.size, len(cut)) for cut in self.cuts]
        for code in self.codes:
            code /= np.linalg.norm(code, axis=1, keepdims=True)
        self.signs = rng.randn(dimension, 64)
        # Product of a unit vector and a random filter, as a deviation from zero.
        deviation = math.sqrt(sum(1 / len(cut) for cut in self.cuts) / self.blocks)
        self.depth = CAP_DEPTH * deviation

    def filters(self, unit: np.ndarray) -> list[np.ndarray]:
        """For every vector, all filters whose product with it exceeds that of its best one less ``depth``."""
        turned = unit @ self.rotation
        tables = [turned[:, cut] @ code.T for cut, code in zip(self.cuts, self.codes)]
        peaks = np.array([t.max(axis=1) for t in tables])
        reach = np.cumsum(peaks[::-1], axis=0)[::-1]
        out = []
        for i in range(len(unit)):
            least = reach[0, i] - self.depth
            total, number = np.zeros(1), np.zeros(1, np.int64)
            for b, table in enumerate(tables):
                rest = reach[b + 1, i] if b + 1 < self.blocks else 0.0
                codes = np.flatnonzero(table[i] >= least - rest - total.max())
                sums = total[:, None] + table[i, codes]
                left, right = np.nonzero(sums >= least - rest)
                total, number = sums[left, right], number[left] * self.size + codes[right]
            out.append(number)
        return out

    def sketch(self, unit: np.ndarray) -> np.ndarray:
        """64 signs of random projections, as one integer per vector."""
        return np.packbits(unit @ self.signs > 0, axis=1, bitorder="little").view(np.int64).ravel()


def embedding_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """``(a, b)``, ``a < b``: rows of ``vectors (id, label, v)`` with equal labels and at least this cosine."""
    shape = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    code = ProductCode(max(1, shape[1] or 1), shape[0])
    dimension = len(code.rotation)

    def catch(batches):
        for batch in batches:
            v = batch.column("v")
            for first in range(0, len(v), 1000):
                rows = v.slice(first, 1000)
                unit = np.zeros((len(rows), dimension))
                for i, x in enumerate(rows):
                    unit[i, :len(x)] = x.values.to_numpy()
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                filters = code.filters(unit)
                at = pa.array(np.repeat(np.arange(len(rows)), [len(f) for f in filters]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, 1000).take(at), batch.column("label").slice(first, 1000).take(at),
                     pa.array(np.concatenate(filters)), pa.array(code.sketch(unit)).take(at)], ["id", "label", "filter", "sketch"])

    caught = vectors.mapInArrow(catch, "id long, label long, filter long, sketch long").checkpoint()
    other = caught.select("label", "filter", F.col("id").alias("b"), F.col("sketch").alias("other"))
    near = F.bit_count(F.col("sketch").bitwiseXOR(F.col("other"))) <= SKETCH_BITS_APART
    pairs = caught.join(other, ["label", "filter"]).where((F.col("id") < F.col("b")) & near)
    pairs = pairs.select(F.col("id").alias("a"), "b").distinct()
    v = vectors.select("id", F.transform("v", lambda x: x.cast("double")).alias("v"))
    both = pairs.join(v.select(F.col("id").alias("b"), F.col("v").alias("w")), "b").join(v.withColumnRenamed("id", "a"), "a")

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    norms = F.sqrt(dot(F.col("v"), F.col("v"))) * F.sqrt(dot(F.col("w"), F.col("w")))
    return both.where((F.size("v") == F.size("w")) & (dot(F.col("v"), F.col("w")) / norms >= cosine)).select("a", "b")


def near_duplicate_embeddings(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``rows (vec_id, embedding, label)``.

    Rows are linked when their labels are equal and not null and the cosine of
    their embeddings is at least ``cosine``. ``n_links`` counts the other rows
    linked directly; ``component_id`` is the smallest ``vec_id`` reachable by
    links. Embeddings that are null, empty or all zero, or hold null or
    non-finite components, link with nothing, nor do rows without a label or
    id or embeddings of different lengths. Repeated rows are linked with each
    other. Equal embeddings are compared with others once. Other columns are
    ignored.
    """
    rows = rows.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable &= F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    copies = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    # Two rows may share an id, so distinct embeddings get numbers of their own.
    copies = copies.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    links = embedding_links(copies.select(F.col("number").alias("id"), "label", F.col("embedding").alias("v")), cosine).checkpoint()
    both = links.union(links.select("b", "a")).toDF("number", "other")
    sizes = copies.select(F.col("number").alias("other"), F.col("copies").alias("others"))
    linked = both.join(sizes, "other").groupBy("number").agg(F.sum("others").alias("linked"))
    parts = component_labels(links).toDF("number", "part")
    copies = copies.join(linked, "number", "left").join(parts, "number", "left").withColumn("part", F.coalesce("part", "number"))
    smallest = copies.groupBy("part").agg(F.min("id").alias("component"))
    groups = copies.join(smallest, "part").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links"), "component")
    found = rows.where(usable).join(groups, ["label", "embedding"]).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    rest = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_vectors(spark, folder: str) -> DataFrame:
    """Near-duplicates among the embeddings in ``folder``."""
    ship_package(spark)
    return near_duplicate_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
