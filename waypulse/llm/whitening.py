"""Embedding whitening from an exact characteristic polynomial.

Entries are rounded down to a grid, so the scatter matrix of all vectors is a
matrix of integers and is summed without rounding. Its characteristic
polynomial is computed modulo many primes, one Spark row each, by reduction to
Hessenberg form, and put together by Chinese remaindering. The roots of that
polynomial are isolated with integer arithmetic, and each root's null space
gives one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits to which roots are isolated, relative to the sum of all roots.
ROOT_BITS = 96
#: Fractional bits of the vectors whose residuals are computed in integers.
VECTOR_BITS = 80


@dataclass(frozen=True)
class Grid:
    """Entry c counts as the integer ``floor(scale * c) + offset``."""

    scale: int = 64
    offset: int = 1_000_000

    def usable(self, vector: Column) -> Column:
        """Whether a vector is there and all its entries are finite and fit the grid.

        Entries of 2**52 / scale or more have no fraction left and would not fit.
        """
        fits = F.forall(vector, lambda c: F.coalesce(F.abs(c) < 2.0**52 / self.scale, F.lit(False)))
        return F.coalesce((F.size(vector) > 0) & fits, F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """Exact moments of the vectors, and their leading components."""

    n: int
    sums: list[int]                 # per dimension, of the entries on the grid without its offset
    components: np.ndarray          # (dimension, component), unit length
    variances: np.ndarray           # per component
    explained: np.ndarray           # share of the total variance


def _rows(batch: pa.RecordBatch, column: str, scale: int) -> np.ndarray:
    """The vectors of a batch on the grid, without its offset."""
    lists = batch.column(column)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * float(scale)).astype(np.int64).reshape(len(lists), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in unbounded integers.

    Blocks whose sums stay below 2**53 are multiplied as doubles, which is exact.
    """
    block = 2**53 // (int(np.abs(rows).max(initial=0)) ** 2 + 1)
    if not block:
        return rows.astype(object).T @ rows.astype(object)
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for i in range(0, len(rows), block):
        part = rows[i:i + block].astype(np.float64)
        total = total + (part.T @ part).astype(np.int64).astype(object)
    return total


def _moments(vectors: DataFrame, grid: Grid) -> tuple[int, list[int], np.ndarray]:
    """Count, sums and sums of products of the vectors of the most common length."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for d in np.unique(lengths).tolist():
                rows = _rows(batch.filter(pa.array(lengths == d)), "vector", grid.scale)
                totals[d] = totals.get(d, 0) + exact_products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        for d, total in totals.items():
            cells = total[np.triu_indices(d + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cells), d, np.int32)), pa.array(np.arange(len(cells), dtype=np.int64)),
                 pa.array([Decimal(c) for c in cells], pa.decimal128(38, 0))], names=["d", "cell", "value"])

    totals = (vectors.mapInArrow(add_up, "d int, cell long, value decimal(38, 0)")
              .groupBy("d", "cell").agg(F.sum("value").alias("value")))
    common = totals.where("cell = 0").orderBy(F.desc("value"), F.desc("d")).first()
    if common is None:
        return 0, [], np.zeros((0, 0), dtype=object)
    found = {r.cell: int(r.value) for r in totals.where(F.col("d") == common.d).collect()}
    upper = np.zeros((common.d + 1,) * 2, dtype=object)
    upper[np.triu_indices(common.d + 1)] = [found[i] for i in range(len(found))]
    products = upper[1:, 1:]
    return upper[0, 0], upper[0, 1:].tolist(), products + np.triu(products, 1).T


def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these bases leave no doubt below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(any(pow(base, odd << i, n) == n - 1 for i in range(twos)) or pow(base, odd, n) == 1 for base in (2, 3, 5, 7))


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31, from the largest down, whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def characteristic_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo the prime p, constant first, of det(x - matrix), by Hessenberg reduction."""
    h = np.array(matrix % p, dtype=np.int64)
    d = len(h)
    for k in range(1, d - 1):
        nonzero = np.flatnonzero(h[k:, k - 1])
        if not len(nonzero):
            continue
        pivot = k + int(nonzero[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), dtype=np.int64)
    minors[0, 0] = 1
    for k in range(1, d + 1):
        minors[k, 1:] = minors[k - 1, :-1]
        weights, below = np.zeros(k, dtype=np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        minors[k] = (minors[k] - (minors[:k] * weights[:, None] % p).sum(axis=0)) % p
    return minors[d]


def characteristic_polynomial(vectors: DataFrame, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric matrix of integers without negative roots.

    By Maclaurin's inequality no coefficient exceeds ``comb(d, k) * (trace / d)**k``.
    """
    d = len(matrix)
    mean = int(np.trace(matrix)) // d + 1
    primes = primes_beyond(2 * max(math.comb(d, k) * mean**k for k in range(d + 1)))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [characteristic_mod(matrix, p).tolist() for p in batch.column("prime").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["prime", "coefficients"])

    table = vectors.sparkSession.createDataFrame([(p,) for p in primes], "prime long")
    value, modulus = [0] * (d + 1), 1
    for row in table.mapInArrow(reduce, "prime long, coefficients array<long>").collect():
        inverse = pow(modulus, -1, row.prime)
        value = [v + modulus * ((c - v) * inverse % row.prime) for v, c in zip(value, row.coefficients)]
        modulus *= row.prime
    return [v - modulus if v > modulus // 2 else v for v in value]


def _roots_above(coefficients: list[int], x: int) -> int:
    """How many roots exceed x: the sign changes after a shift by x, exact as all roots are real."""
    shifted = list(coefficients)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], top: int, count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, rounded up to integers, falling, with their multiplicity.

    All roots must be real and below ``top``. Intervals are halved until each
    holds one root or is one wide; a single root is then closed in by signs.
    """
    found, wanted = [], count
    intervals = [(0, top, _roots_above(coefficients, 0), 0)]
    while intervals and wanted > 0:
        low, high, above_low, above_high = intervals.pop()
        inside = above_low - above_high
        if inside == 1:
            while high - low > 1:
                middle, value = (low + high) // 2, 0
                for c in reversed(coefficients):
                    value = value * middle + c
                if value == 0 or (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if high - low == 1 and inside:
            found.append((high, inside))
            wanted -= inside
        elif inside:
            middle = (low + high) // 2
            above = _roots_above(coefficients, middle)
            intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, shift: int, root: int, count: int) -> np.ndarray:
    """Orthonormal vectors v with ``matrix @ v = root / 2**shift * v``, by inverse iteration.

    A single vector is then corrected twice by its residual, which is computed
    in integers, so close neighbouring roots cost no accuracy.
    """
    d, scale = len(matrix), int(np.trace(matrix)) << shift
    exact = matrix * (1 << shift) - np.diag(np.array([root] * d, dtype=object))
    near = (exact / scale).astype(np.float64)
    v = np.random.default_rng(d).normal(size=(d, count))
    for _ in range(4):
        v = np.linalg.qr(np.linalg.solve(near - 2.0**-46 * np.eye(d), v))[0]
    if count > 1:
        return v
    v = v[:, 0]
    fixed = np.array([int(x * 2.0**VECTOR_BITS) for x in v], dtype=object)
    bordered = np.block([[near, v[:, None]], [v[None, :], np.zeros((1, 1))]])
    for _ in range(2):
        residual = ((exact @ fixed) / scale / (1 << VECTOR_BITS)).astype(np.float64)
        step = np.linalg.solve(bordered, np.append(-residual, 0))[:d]
        fixed = fixed + np.array([int(x * 2.0**VECTOR_BITS) for x in step], dtype=object)
    v = (fixed / (1 << VECTOR_BITS)).astype(np.float64)
    return (v / np.linalg.norm(v))[:, None]


def fit_whitening(vectors: DataFrame, components: int, grid: Grid = Grid()) -> Whitening:
    """Fit on the column ``vector`` of all rows, which must be usable on the grid.

    Only sums over all rows reach the driver; their size depends on the
    dimension alone. Components without variance are left out.
    """
    n, sums, products = _moments(vectors, grid)
    scatter = n * products - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
    divisor = math.gcd(*scatter.ravel().tolist())
    if not divisor:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    matrix = scatter // divisor
    d, trace = len(matrix), int(np.trace(matrix))
    shift = max(0, ROOT_BITS - trace.bit_length())
    polynomial = [c << shift * (d - k) for k, c in enumerate(characteristic_polynomial(vectors, matrix))]
    roots = largest_roots(polynomial, (trace << shift) + 1, components)
    found = np.hstack([null_vectors(matrix, shift, root, count) for root, count in roots])[:, :components]
    values = [root for root, count in roots for _ in range(count)][:components]
    return Whitening(n, sums, found, np.array([r * divisor / (n * n << shift) for r in values]),
                     np.array([r / (trace << shift) for r in values]))


def _whitened(rows: np.ndarray, fit: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Each row times n less the sums, exactly, and its whitened coordinates."""
    wide = fit.n * int(np.abs(rows).max(initial=0)) >= 2**61
    centred = fit.n * rows.astype(object if wide else np.int64) - np.array(fit.sums, dtype=object if wide else np.int64)
    return centred, (centred / fit.n).astype(np.float64) @ (fit.components / np.sqrt(fit.variances))


def _identity_error(vectors: DataFrame, fit: Whitening, grid: Grid) -> float:
    """Largest entry by which the covariance of all whitened rows differs from the identity."""
    k = len(fit.variances)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            white = _whitened(_rows(batch, "vector", grid.scale), fit)[1]
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["cell", "value"])

    sums = vectors.mapInArrow(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    error = F.abs(F.col("value") / fit.n - F.when(F.col("cell") % (k + 1) == 0, 1.0).otherwise(0.0))
    return sums.agg(F.max(error)).first()[0]


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32,
           grid: Grid = Grid()) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Returns ``<id_column>, component`` (from 1, by falling variance), ``n`` (vectors
    fitted on), ``deviation`` (sum over the dimensions of (n * x - sum of x)**2 for
    grid entries x, exact), ``whitened``, ``explained`` (the component's share of the
    total variance) and ``identity_error`` (measured over all whitened rows).

    Null and empty vectors and those with null, non-finite or huge entries are
    left out, and so are vectors of another length than most (the greater length
    wins ties). Repeated rows count each time. Fewer components are returned
    where fewer have variance: none for an empty table or for equal vectors.
    Other columns are ignored.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    vectors = table.select(F.col(f"`{id_column}`").alias("id"), vector.alias("vector")).where(grid.usable(F.col("vector")))
    fit = fit_whitening(vectors.select("vector"), components, grid)
    vectors = vectors.where(F.size("vector") == len(fit.sums))
    k = len(fit.variances)
    error = _identity_error(vectors.select("vector"), fit, grid) if k else 0.0

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, white = _whitened(_rows(batch, "vector", grid.scale), fit)
            if len(fit.sums) * float(np.abs(centred).max(initial=0)) ** 2 >= 2**62:
                centred = centred.astype(object)
            deviation = [Decimal(int(x)) for x in (centred * centred).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(white), pa.list_(pa.float64()))],
                names=["id", "deviation", "white"])

    kind = vectors.schema["id"].dataType.simpleString()
    rows = vectors.mapInArrow(transform, f"id {kind}, deviation decimal(38, 0), white array<double>")
    return (rows.select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.element_at(F.array(*[F.lit(float(x)) for x in fit.explained]).cast("array<double>"), F.col("at") + 1)
                    .alias("explained"), F.lit(float(error)).alias("identity_error")))
