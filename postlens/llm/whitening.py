"""Whitening of embeddings along exact principal components.

Spark sums one integer scatter matrix over the distinct vectors; everything
after that works on this small matrix. Its characteristic polynomial is computed
exactly: modulo many primes by reduction to Hessenberg form, then joined by
Chinese remaindering. The polynomial has only real roots, so the number of roots
above a value is the number of sign changes after shifting it there. Halving
intervals by that count isolates every eigenvalue to any precision, repeated ones
included. Inverse iteration in high precision then gives the components.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.clustering import matrix, usable_vectors
from postlens.llm.shipping import ship_package

#: Scaled entries lie within this limit, so that products of a block of rows add up exactly in doubles.
LARGEST_ENTRY = 2**25
ROOT_BITS = 120
SOLVER_BITS = 400
SCATTER = "i int, j int, n long, total decimal(38,0)"


# --- exact eigenvalues of an integer matrix -----------------------------------

def primes_below(top: int):
    """Primes below ``top``, falling."""
    sieve = np.ones(int(top**0.5) + 2, bool)
    sieve[:2] = False
    for p in range(2, int(len(sieve)**0.5) + 1):
        if sieve[p]:
            sieve[p * p::p] = False
    small = np.flatnonzero(sieve)
    for p in range(top - 1, 2, -1):
        if (p % small[small < p]).all():
            yield p


def hessenberg(a: np.ndarray, p: int) -> np.ndarray:
    """A matrix similar to ``a`` modulo the prime ``p``, zero below the first subdiagonal."""
    a = a.copy()
    for j in range(len(a) - 2):
        pivots = np.flatnonzero(a[j + 1:, j])
        if not len(pivots):
            continue
        k, i = j + 1, j + 1 + pivots[0]
        a[[k, i]] = a[[i, k]]
        a[:, [k, i]] = a[:, [i, k]]
        factors = a[k + 1:, j] * pow(int(a[k, j]), -1, p) % p
        a[k + 1:] = (a[k + 1:] - factors[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1:] * factors % p).sum(axis=1)) % p
    return a


def polynomial_modulo(a: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - a)`` modulo ``p``, lowest power first."""
    h = hessenberg(a, p)
    d = len(h)
    found = np.zeros((d + 1, d + 1), np.int64)
    found[0, 0] = 1
    for k in range(d):
        factors, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            factors[i] = h[i, k] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (found[:k + 1] * factors[:, None] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(a: list[list[int]]) -> list[int]:
    """Exact coefficients of ``det(x - a)``, lowest power first, for a symmetric integer matrix without negative eigenvalues."""
    # No coefficient exceeds the product of (1 + eigenvalue), which is at most (1 + trace)^d.
    bound = 2 * (1 + sum(a[i][i] for i in range(len(a)))) ** len(a)
    exact = np.array(a, object)
    total, modulus = [0] * (len(a) + 1), 1
    for p in primes_below(2**31):
        if modulus > bound:
            break
        step = pow(modulus, -1, p)
        part = polynomial_modulo((exact % p).astype(np.int64), p).tolist()
        total = [t + modulus * ((r - t) * step % p) for t, r in zip(total, part)]
        modulus *= p
    return [t - modulus if t > modulus // 2 else t for t in total]


def roots_above(coefficients: list[int], x: int, bits: int) -> int:
    """Roots greater than ``x / 2**bits``, counted as often as they occur, of a polynomial with only real roots."""
    d = len(coefficients) - 1
    shifted = [c << bits * (d - i) for i, c in enumerate(coefficients)]
    for first in range(d):
        for i in range(d - 1, first - 1, -1):
            shifted[i] += x * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], k: int) -> list[Fraction]:
    """The ``k`` largest roots, falling, each within ``2**-ROOT_BITS`` of its size, of a polynomial whose roots are real
    and not negative; roots that are zero are left out."""
    zeros = next(i for i, c in enumerate(coefficients) if c)
    coefficients = coefficients[zeros:]
    k = min(k, len(coefficients) - 1)
    if k == 0:
        return []
    # (low, high, bits, roots above high, roots above low), in units of 2**-bits
    top = 1 << int(-coefficients[-2]).bit_length()
    work, done = [(0, top, 0, 0, len(coefficients) - 1)], []
    while work:
        low, high, bits, above, below = work.pop()
        if above >= k:
            continue
        if low and (high - low) << ROOT_BITS <= low:
            done += [(Fraction(low + high, 2 << bits), below - above)]
            continue
        if below - above == 1 and low:
            done += [(refined(coefficients, low, high, bits), 1)]
            continue
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        here = roots_above(coefficients, middle, bits)
        if here < below:
            work.append((low, middle, bits, here, below))
        if here > above:
            work.append((middle, high, bits, above, here))
    return [root for root, times in sorted(done, reverse=True) for _ in range(times)][:k]


def refined(coefficients: list[int], low: int, high: int, bits: int) -> Fraction:
    """The only root in ``(low, high]``, in units of ``2**-bits``, found by the sign of the polynomial."""

    def positive(x: int, bits: int) -> bool:
        value, unit = 0, 0
        for c in reversed(coefficients):
            value = value * x + (c << unit)
            unit += bits
        return value > 0

    low_sign = positive(low, bits)
    while (high - low) << ROOT_BITS > low:
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        if positive(middle, bits) == low_sign:
            low = middle
        else:
            high = middle
    return Fraction(low + high, 2 << bits)


def null_vector(a: np.ndarray, root: Fraction, earlier: list[np.ndarray]) -> np.ndarray:
    """Unit vector ``v`` with ``a v = root v``, orthogonal to ``earlier`` ones, by inverse iteration on fixed-point integers."""
    d, one = len(a), 1 << SOLVER_BITS
    scale = max(int(abs(x)) for x in a.flat) or 1
    m = np.array([[int(x) * one // scale for x in row] for row in a], object)
    # Shifted a little beside the root, so that the matrix can be inverted even when the root is exact.
    m[np.diag_indices(d)] -= int(root * one / scale) + (one >> ROOT_BITS)
    order, lower = np.arange(d), np.zeros((d, d), object)
    for j in range(d):
        pivot = j + int(np.argmax(np.abs(m[j:, j])))
        for rows in (m, lower, order):
            rows[[j, pivot]] = rows[[pivot, j]]
        m[j, j] = m[j, j] or 1
        lower[j + 1:, j] = m[j + 1:, j] * one // m[j, j]
        m[j + 1:, j:] -= lower[j + 1:, j, None] * m[j, j:] // one

    def unit(v: np.ndarray) -> np.ndarray:
        largest = max(abs(int(x)) for x in v)
        v = v * one // largest
        for _ in range(2):
            for e in earlier:
                v = v - e * ((v * e).sum() // one) // one
        return v * one // isqrt(int((v * v).sum()))

    v = unit(np.array([one + (one * i * i) // (7 * d * d) * (-1) ** i for i in range(d)], object))
    for _ in range(4):
        v = v[order]
        for j in range(d):
            v[j + 1:] -= lower[j + 1:, j] * v[j] // one
        for j in range(d - 1, -1, -1):
            v[j] = v[j] * one // m[j, j]
            v[:j] -= m[:j, j] * v[j] // one
        v = unit(v)
    return v


def principal_components(scatter: list[list[int]], k: int) -> tuple[list[Fraction], np.ndarray]:
    """Up to ``k`` largest positive eigenvalues of an integer scatter matrix, falling, and their unit eigenvectors as rows."""
    roots = largest_roots(characteristic_polynomial(scatter), k)
    a, found = np.array(scatter, object), []
    for root in roots:
        found.append(null_vector(a, root, found))
    vectors = np.array([[float(Fraction(int(x), 1 << SOLVER_BITS)) for x in v] for v in found]).reshape(len(found), len(a))
    signs = np.sign(vectors[np.arange(len(found)), np.abs(vectors).argmax(axis=1)]) if found else np.ones(0)
    return roots, vectors * signs[:, None]


# --- the embeddings ------------------------------------------------------------

def _sum_products(batches):
    """Sums of products of every two dimensions, and of every dimension (``j`` is -1), over all batches."""
    n, total = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column("x")
        x = matrix(column, len(column[0]))
        if np.abs(x).max() > LARGEST_ENTRY:
            raise ValueError(f"a scaled entry lies beyond {LARGEST_ENTRY}")
        x = np.hstack([x, np.ones((len(x), 1))])
        step = max(1, int(2**53 // max(1, np.abs(x).max()) ** 2))
        part = sum((x[i:i + step].T @ x[i:i + step]).astype(np.int64) for i in range(0, len(x), step))
        n, total = n + len(x), part if total is None else total + part
    if n:
        d = len(total) - 1
        i, j = np.nonzero(np.tri(d, dtype=bool))
        i, j = np.concatenate([i, np.arange(d)]), np.concatenate([j, np.full(d, -1)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(np.full(len(i), n)),
             pa.array([Decimal(int(t)) for t in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "n", "total"])


def whiten(rows: DataFrame, components: int = 16, dimension: int = 64, scale: int = 64) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for ``rows (vec_id, embedding)``.

    Every entry ``c`` counts as the integer ``floor(scale * c)``. Mean and
    covariance are those of the ``n`` distinct integer vectors, so copies don't
    pull the components towards themselves. There is one row for each vector and
    component, numbered from 1 by falling variance. ``whitened`` is the centred
    vector along the component over the component's standard deviation,
    ``explained`` the component's share of the variance, ``deviation`` the exact
    sum over dimensions of ``(n * x - sum of x)^2`` and ``identity_error`` the
    largest entry by which the covariance of all whitened components differs from
    the identity.

    Embeddings that are null, of another length, or hold null or non-finite
    entries get no rows. Components without variance are left out, so fewer than
    ``components`` come back for vectors that span fewer dimensions, and none for
    a single distinct vector or an empty table. Repeated rows and rows without an
    id are answered like others. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    vectors = usable_vectors(rows, dimension).select("vec_id", scaled.alias("x"))
    sums = vectors.select("x").distinct().mapInArrow(_sum_products, SCATTER).groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if not sums:
        return rows.sparkSession.createDataFrame([], schema)
    n, total = sums[0]["n"], {(r["i"], r["j"]): int(r["total"]) for r in sums}
    s = [total[i, -1] for i in range(dimension)]
    scatter = [[n * total[max(i, j), min(i, j)] - s[i] * s[j] for j in range(dimension)] for i in range(dimension)]
    roots, directions = principal_components(scatter, components)
    trace = sum(scatter[i][i] for i in range(dimension))
    # The scatter matrix is n^2 times the covariance.
    weights = np.array([v / float(root) ** 0.5 * n for v, root in zip(directions, roots)]).reshape(len(roots), dimension)
    covariance = np.array([[float(Fraction(x, n * n)) for x in row] for row in scatter])
    error = float(np.abs(weights @ covariance @ weights.T - np.eye(len(roots))).max(initial=0))
    explained = [float(root / trace) for root in roots]
    base = [x // n for x in s]
    rest = [x % n for x in s]
    squares = sum(r * r for r in rest)

    def project(batches):
        k = len(weights)
        for batch in batches:
            for first in range(0, batch.num_rows if k else 0, 2000):
                part = batch.slice(first, 2000)
                x = matrix(part.column("x"), dimension).astype(np.int64) - np.array(base)
                whitened = (x - np.array([r / n for r in rest])) @ weights.T
                cross = x.astype(object) @ np.array(rest, object)
                deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip((x * x).sum(axis=1).tolist(), cross)]
                at = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(at), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                     pa.array(np.full(k * len(x), n)), pa.array(deviation, pa.decimal128(38, 0)).take(at), pa.array(whitened.ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(k * len(x), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The embeddings in ``folder`` along their first 16 components; ``deviation`` is null where it exceeds a long."""
    ship_package(spark)
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
