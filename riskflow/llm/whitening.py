"""Whitening of embeddings with principal components from exact integer arithmetic.

Vectors are rounded to a fixed grid, so that their scatter matrix is a sum of integers and comes out the same however
the rows are spread. Its characteristic polynomial is computed modulo many primes, one small Hessenberg reduction each,
and put together by the Chinese remainder theorem. As a scatter matrix has only real roots, the number of roots above a point
is the number of sign changes of the polynomial moved there; halving intervals isolates every eigenvalue to any
precision, however close its neighbours are. Inverse iteration in long fixed-point numbers then gives the components.

Spark sums the scatter matrix, reduces it modulo the primes, solves for the components and transforms the rows. The driver holds
the matrix and the polynomial, whose sizes depend on the dimension alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import read_table

#: Steps of the grid per unit.
GRID = 64
COMPONENTS = 32
#: Binary digits after the point of eigenvalues, relative to the trace, and of the numbers that solve for components.
ROOT_BITS, SOLVER_BITS = 128, 384
_LIMB = 32


def on_grid(vectors: np.ndarray) -> np.ndarray:
    """``floor(GRID * x)`` as integers of any length."""
    steps = np.floor(vectors * GRID)
    if steps.size and np.abs(steps).max() >= 2.0 ** 62:
        return np.array([int(v) for v in steps.ravel()], object).reshape(steps.shape)
    return steps.astype(np.int64)


def exact_scatter(steps: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, as Python integers."""
    largest = int(np.abs(steps).max()) if steps.size else 0
    if largest ** 2 * len(steps) < 1 << 53:  # then every partial sum is exact in double precision
        values = steps.astype(np.float64)
        return (values.T @ values).astype(np.int64).astype(object)
    values = steps.astype(object)
    return values.T @ values


def primes_below(limit: int, least_product: int) -> list[int]:
    """The largest primes under ``limit`` (at most 2**32) whose product exceeds ``least_product``."""
    found, product, n = [], 1, limit - 1 - limit % 2
    while product <= least_product:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases tell primes from all other numbers of this size.
        if all((x := pow(base, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))
               for base in (2, 3, 5, 7)):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial of an integer matrix modulo the prime ``p`` under 2**31, highest power first."""
    a = (matrix % p).astype(np.int64)
    d = len(a)
    for m in range(1, d - 1):
        nonzero = np.flatnonzero(a[m:, m - 1])
        if not len(nonzero):
            continue
        if nonzero[0]:
            i = m + nonzero[0]
            a[[m, i]] = a[[i, m]]
            a[:, [m, i]] = a[:, [i, m]]
        factor = a[m + 1:, m - 1] * pow(int(a[m, m - 1]), -1, p) % p
        a[m + 1:] = (a[m + 1:] - factor[:, None] * a[m]) % p
        a[:, m] = (a[:, m] + (a[:, m + 1:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks, lowest power first
    leading[0, 0] = 1
    for k in range(1, d + 1):
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = a[i, k - 1] * below % p
            below = below * int(a[i, i - 1]) % p if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[d, ::-1]


def from_remainders(remainders: np.ndarray, primes: list[int]) -> list[int]:
    """The integers of least size that have these remainders (one row per prime)."""
    product = prod(primes)
    parts = [product // p * pow(product // p, -1, p) for p in primes]
    values = [sum(int(r) * part for r, part in zip(column, parts, strict=True)) % product for column in remainders.T]
    return [v - product if 2 * v > product else v for v in values]


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots of a polynomial that has only real roots, none negative.

    Returns (root * 2**bits rounded up, how many roots lie there) from the largest down. Roots that this precision cannot
    tell apart count as one with several.
    """
    while polynomial[-1] == 0:
        polynomial = polynomial[:-1]
    degree = len(polynomial) - 1
    scaled = [c << bits * k for k, c in enumerate(polynomial)]

    def above(point: int) -> int:
        moved = list(scaled)
        for end in range(degree, 0, -1):
            for i in range(1, end + 1):
                moved[i] += point * moved[i - 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    def value_at(point: int) -> int:
        value = 0
        for c in scaled:
            value = value * point + c
        return value

    top = (-polynomial[1] << bits) + 1 if degree else 1
    found, open_intervals = [], [(0, top, degree, 0)]  # from low (excluded) to high, with the roots above either
    while open_intervals and sum(m for _, m in found) < count:
        low, high, n_low, n_high = open_intervals.pop()
        if n_low == n_high:
            continue
        if n_low - n_high == 1:
            while high - low > 1:
                middle = (low + high) // 2
                value = value_at(middle)
                if value and (value < 0) == (n_low % 2 == 1):  # as many roots lie above as above ``low``
                    low = middle
                else:
                    high = middle
        if high - low == 1:
            found.append((high, n_low - n_high))
            continue
        middle = (low + high) // 2
        n_middle = above(middle)
        open_intervals += [(low, middle, n_low, n_middle), (middle, high, n_middle, n_high)]
    return found


def null_vectors(matrix: np.ndarray, root: int, bits: int, count: int) -> np.ndarray:
    """Orthogonal unit vectors, one per row, of the ``count``-fold eigenvalue ``root / 2**bits`` of a symmetric matrix."""
    d, trace = len(matrix), int(matrix.trace())
    shift = matrix * (1 << bits) - np.diag(np.array([root] * d, object))
    start = np.random.default_rng(11).integers(-1 << 20, 1 << 20, (d, count))
    columns = np.array([int(v) << SOLVER_BITS - 20 for v in start.ravel()], object).reshape(d, count)
    for _ in range(2):
        rows = np.concatenate((shift * (1 << SOLVER_BITS) // (trace << bits), columns), axis=1)
        for k in range(d):
            best = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
            rows[[k, best]] = rows[[best, k]]
            rows[k, k] = rows[k, k] or 1  # the eigenvalue is exact: any small number stands for its distance
            factor = rows[k + 1:, k] * (1 << SOLVER_BITS) // rows[k, k]
            rows[k + 1:, k:] -= factor[:, None] * rows[k, k:] >> SOLVER_BITS
        solved = rows[:, d:]
        for k in range(d - 1, -1, -1):
            solved[k] = ((solved[k] << SOLVER_BITS) - (rows[k, k + 1:d, None] * solved[k + 1:]).sum(axis=0)) // rows[k, k]
        length = [isqrt(int((c * c).sum())) or 1 for c in solved.T]
        columns = np.stack([c * (1 << SOLVER_BITS) // n for c, n in zip(solved.T, length, strict=True)], axis=1)
    unit = (columns / (1 << SOLVER_BITS)).astype(np.float64)
    return unit.T if count == 1 else np.linalg.qr(unit)[0].T


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, of vectors of the most frequent length without null or non-finite entries."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e300))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) \
        .where(finite & (F.size("embedding") > 0))
    common = kept.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return kept.where(F.size("embedding") == (common.d if common else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return on_grid(batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))


def scatter(kept: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums of the columns, and ``n * sum(x x') - sum(x) sum(x)'``, all on the grid and exact."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                steps = _matrix(batch)
                total = total + exact_scatter(np.concatenate((np.ones((len(steps), 1), steps.dtype), steps), axis=1))
        if isinstance(total, np.ndarray):
            cells = [(i, j, int(total[i, j])) for i in range(len(total)) for j in range(i, len(total))]
            limbs = [(i, j, k, (1 if v > 0 else -1) * (abs(v) >> k * _LIMB & (1 << _LIMB) - 1))
                     for i, j, v in cells for k in range(max(1, -(-v.bit_length() // _LIMB)))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*limbs, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.int64()), strict=True)], ["i", "j", "k", "v"])

    cells = kept.select("embedding").mapInArrow(add, "i int, j int, k int, v long").groupBy("i", "j", "k").agg(F.sum("v").alias("v")).collect()
    d = max((c.j for c in cells), default=0) + 1
    total = np.zeros((d, d), object)
    for c in cells:
        total[c.i, c.j] += c.v << c.k * _LIMB
    total = np.triu(total) + np.triu(total, 1).T
    n, sums = int(total[0, 0]), total[0, 1:]
    return n, sums, n * total[1:, 1:] - sums[:, None] * sums[None, :]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, for a symmetric matrix without negative eigenvalues."""
    d, trace = len(matrix), int(matrix.trace())
    # The elementary symmetric function of d numbers of this sum is largest where all are equal.
    primes = primes_below(1 << 31, 2 * max(comb(d, k) * (trace ** k // d ** k + 1) for k in range(d + 1)))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch["p"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array(found, pa.list_(pa.int64()))], ["p", "remainders"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(
        reduce, "p long, remainders array<long>").collect()
    return from_remainders(np.array([r.remainders for r in rows]), [r.p for r in rows])


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of an integer scatter matrix from the largest down, and a unit vector per row; zero ones are left out."""
    if not int(matrix.trace()):
        return np.zeros(0), np.zeros((0, len(matrix)))
    bits = max(8, ROOT_BITS - int(matrix.trace()).bit_length())
    roots = largest_roots(characteristic_polynomial(spark, matrix), count, bits)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [null_vectors(matrix, *roots[i][:1], bits, roots[i][1]).tolist() for i in batch["root"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["root"], pa.array(found, pa.list_(pa.list_(pa.float64())))], ["root", "vectors"])

    tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    solved = spark.createDataFrame([(i,) for i in range(len(roots))], "root int").repartition(tasks).mapInArrow(
        solve, "root int, vectors array<array<double>>").collect()
    values = [root / (1 << bits) for root, copies in roots for _ in range(copies)]
    return np.array(values[:count]), np.array([v for r in sorted(solved) for v in r.vectors][:count])


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all ``vectors`` (``vec_id``, ``embedding``) on up to ``count`` principal components.

    Vectors are rounded down to a grid of 1/64 (``GRID``); mean and covariance (divisor n) are those of all rounded vectors, repeated rows
    included. Returns a row per vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (exact sum of ``(n x - sum(x))**2`` over the dimensions, in steps of the grid; null beyond 38 digits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (largest entry by which the covariance
    of the results departs from the identity). Components without variance are left out, so equal vectors, or a single one, give no rows.
    Vectors that are null, empty, hold null or non-finite entries (or beyond 1e300), or have another length than most take no part. Rows
    without vec_id are kept. Other columns are not read.
    """
    spark, kept = vectors.sparkSession, usable_vectors(vectors)
    n, sums, matrix = scatter(kept)
    values, components = principal_components(spark, matrix, count)
    scaled = components / np.sqrt(values)[:, None]
    covariance = scaled @ matrix.astype(np.float64) @ scaled.T
    error = float(np.abs(covariance - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / float(matrix.trace()) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            steps = _matrix(batch)
            largest = n * int(np.abs(steps).max()) + max(abs(int(s)) for s in sums)
            # Python integers only where 64 bits would not hold the squares.
            exact = np.int64 if largest ** 2 * len(sums) < 1 << 63 else object
            centred = n * steps.astype(exact) - sums.astype(exact)
            squares = [Decimal(int(v)) if v < 10 ** 38 else None for v in (centred * centred).sum(axis=1)]
            row = pa.array(np.repeat(np.arange(len(steps)), len(values)))
            rows = len(row)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(row), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(steps))),
                 pa.array(np.full(rows, n)), pa.array(squares, pa.decimal128(38, 0)).take(row),
                 pa.array((centred.astype(np.float64) @ scaled.T).ravel()), pa.array(np.tile(explained, len(steps))),
                 pa.array(np.full(rows, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(project, f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
                                    "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened ``embeddings`` under ``root``; ``deviation`` is null where 64 bits do not hold it."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
