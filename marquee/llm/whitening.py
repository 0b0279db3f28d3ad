"""Whitening of embeddings, with components from an exact characteristic polynomial.

The vectors are turned into integers, so that sums over any number of rows
are exact.  The scatter matrix of the distinct vectors has an integer
characteristic polynomial: tasks compute it modulo many primes, by reduction to
Hessenberg form, and Chinese remaindering joins the residues.  All its roots
are real, so the sign changes of its coefficients, shifted by x, count the
roots above x; bisection isolates each root to ``BITS`` bits below the largest.
A root's null space, by inverse iteration in ``DIGITS`` digits, is the component.

Only the matrix, of the size of a vector squared, and its polynomial pass
through the driver.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import saved

SCALE, SHIFT = 64, 1_000_000
#: Sums of squares of smaller entries stay exact in 38 decimal digits, for up to 10**11 vectors.
LIMIT = 2.0 ** 38
BITS, DIGITS = 100, 60

WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
            "identity_error double")


@dataclass
class Whitening:
    """Centre and components of a list of ``n`` integer vectors; ``sums`` are per dimension."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector per row
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact."""
        shifted = [s - self.n * SHIFT for s in self.sums]
        small = self.n * (int(np.abs(x - SHIFT).max(initial=0)) + 1) < 2 ** 61
        return self.n * (x - SHIFT).astype(np.int64 if small else object) - np.array(shifted, np.int64 if small else object)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x).astype(np.float64) / self.n) @ self.components.T / np.sqrt(self.variances)


def integer_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each usable vector as integers: ``key`` and x = floor(64 * entry) + 1000000.

    Left out are null vectors, and those with an entry that is null, not
    finite or 2**38 or more in size.  Where vectors differ in length, those of
    the most frequent length are used (of equally frequent ones, the longest).
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LIMIT, F.lit(False)))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    found = df.where(usable & (F.size(vector) > 0)).select(F.col(key), x.alias("x"))
    length = found.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return found.where(F.size("x") == (length["d"] if length else 0))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches whose last column holds vectors of one length, with these as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _totals(df: DataFrame, kind: str, totals) -> list:
    """Add up a fixed number of values over all vectors: ``totals`` gives a batch's share as a flat list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _batches(batches):
            part = np.array(totals(x), object)
            total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(v)) if kind.startswith("decimal") else float(v) for v in total]
            arrow = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(values, arrow)], ["i", "v"])

    summed = df.mapInArrow(run, f"i int, v {kind}").groupBy("i").agg(F.sum("v").alias("v"))
    return [row["v"] for row in summed.orderBy("i").collect()]


def _exact_products(x: np.ndarray) -> list[int]:
    """Number of rows, sums per dimension, and sums of products of every two dimensions, all exact."""
    size = int(np.abs(x).max()) + 1
    values = x.astype(np.float64 if size * size * len(x) < 2 ** 53 else object)  # exact either way
    return [len(x), *values.sum(axis=0), *(values.T @ values).ravel()]


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Centre and leading components of distinct integer vectors (column x); None without any.

    Components belong to the largest variances, falling; there are fewer if
    fewer variances are above zero.  The components of equal variances are
    any orthogonal ones.
    """
    totals = _totals(vectors.select(F.transform("x", lambda c: c - SHIFT).alias("x")), "decimal(38,0)", _exact_products)
    if not totals:
        return None
    n, *rest = map(int, totals)
    d = isqrt(len(rest))
    sums, products = rest[:d], rest[d:]
    # n squared times the covariance: an integer matrix
    scatter = [[n * products[i * d + j] - sums[i] * sums[j] for j in range(d)] for i in range(d)]
    trace = sum(scatter[i][i] for i in range(d))
    spark = vectors.sparkSession
    roots = largest_roots(characteristic_polynomial(spark, scatter), trace, components)
    vectors_of = null_spaces(spark, scatter, roots)
    values = [root for root, times in roots for _ in range(times)][:components]
    scale = 2 ** BITS * n * n
    return Whitening(n, [s + n * SHIFT for s in sums], np.array(vectors_of[:components]).reshape(-1, d),
                     np.array([v / scale for v in values]), np.array([v / (2 ** BITS * trace) for v in values]))


# ------------------------------------------------------ characteristic polynomial

def _is_prime(n: int) -> bool:
    """Miller-Rabin with the bases that decide every number below 3.2 * 10**9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_covering(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, candidate = [], 1, 2 ** 31 - 1
    while product <= bound:
        if _is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x * I - matrix) modulo a prime below 2**31, constant first."""
    h, d = matrix.copy(), len(matrix)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)  # row m: the polynomial of the first m rows and columns
    minors[0, 0] = 1
    for m in range(1, d + 1):
        weights, path = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weights[i] = int(h[i, m - 1]) * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        minors[m, 1:] = minors[m - 1, :-1]
        minors[m] = (minors[m] - (weights[:, None] * minors[:m] % p).sum(axis=0)) % p
    return minors[d].tolist()


def characteristic_polynomial(spark: SparkSession, scatter: list[list[int]]) -> list[int]:
    """Integer coefficients of det(x * I - scatter), constant first, for a matrix without negative eigenvalues."""
    d, trace = len(scatter), sum(scatter[i][i] for i in range(len(scatter)))
    # eigenvalues add up to the trace, so the coefficients are largest when they are all equal
    bound = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_covering(2 * bound)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p, polynomial_modulo(np.array([[v % p for v in row] for row in scatter], np.int64), p))
                     for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int64()),
                                              pa.array([r for _, r in found], pa.list_(pa.int64()))], ["p", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks)
    product = prod(primes)
    total = [0] * (d + 1)
    for row in listed.mapInArrow(run, "p bigint, residues array<bigint>").collect():
        others = product // row["p"]
        unit = others * pow(others, -1, row["p"])
        total = [t + unit * r for t, r in zip(total, row["residues"])]
    total = [t % product for t in total]
    return [t - product if t > product // 2 else t for t in total]


# ------------------------------------------------------------------------- roots

def _shifted(polynomial: list[int], x: int) -> list[int]:
    """Coefficients of p(y + x), constant first."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += x * c[j + 1]
    return c


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots, repeated ones included, exceed ``x``, if all roots are real."""
    signs = [c > 0 for c in _shifted(polynomial, x) if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], top: int, number: int) -> list[tuple[int, int]]:
    """The largest positive roots as (root * 2**BITS, rounded up; how many roots it stands for), falling.

    ``top`` is no less than any root.  Roots closer than 2**-BITS count as equal.
    At least ``number`` roots are found, if there are so many.
    """
    d = len(polynomial) - 1
    scaled = [c << BITS * (d - k) for k, c in enumerate(polynomial)]  # its roots are 2**BITS times larger

    def value(x: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * x + c
        return total

    found: list[tuple[int, int]] = []
    # ranges low < root <= high, with the numbers of roots above their ends; the highest range comes last
    ranges = [(0, top << BITS, roots_above(scaled, 0), 0)]
    while ranges and sum(times for _, times in found) < number:
        low, high, above_low, above_high = ranges.pop()
        times = above_low - above_high
        while times == 1 and high - low > 1:  # the value at x is above zero if an even number of roots exceeds x
            middle = (low + high) // 2
            at = value(middle)
            low, high = (low, middle) if at == 0 or (at > 0) == (above_high % 2 == 0) else (middle, high)
        if times and high - low <= 1:
            found.append((high, times))
        elif times:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


# ------------------------------------------------------------------- eigenvectors

def null_space(matrix: list[list[int]], root: int, size: int) -> list[list[float]]:
    """``size`` orthogonal unit vectors that the matrix stretches by root / 2**BITS, by inverse iteration."""
    with localcontext() as context:
        context.prec = DIGITS
        d, value = len(matrix), Decimal(root) / 2 ** BITS
        a = np.array([[Decimal(v) for v in row] for row in matrix], object)
        a[range(d), range(d)] -= value
        least = value.scaleb(-DIGITS + 10)  # in place of a pivot that vanishes
        order = list(range(d))
        for k in range(d):  # decomposition into triangles, by rows
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            order[k], order[pivot] = order[pivot], order[k]
            if abs(a[k, k]) < least:
                a[k, k] = least
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= a[k + 1:, k, None] * a[k, k + 1:]
        chance = random.Random(0)
        basis = [np.array([Decimal(chance.randint(1, 10 ** 6)) for _ in range(d)], object) for _ in range(size)]
        for _ in range(3):
            for s, start in enumerate(basis):
                x = start[order]
                for k in range(d):
                    x[k + 1:] -= a[k + 1:, k] * x[k]
                for k in range(d - 1, -1, -1):
                    x[k] /= a[k, k]
                    x[:k] -= a[:k, k] * x[k]
                for _ in range(2):
                    x = x / x.dot(x).sqrt()
                    for other in basis[:s]:
                        x = x - other * x.dot(other)
                basis[s] = x / x.dot(x).sqrt()
        return [[float(v) for v in x] for x in basis]


def null_spaces(spark: SparkSession, scatter: list[list[int]], roots: list[tuple[int, int]]) -> list[list[float]]:
    """The eigenvectors of all roots, in their order; one task per root."""
    if not roots:
        return []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_pylist()
            bases = [null_space(scatter, *roots[i]) for i in places]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(bases, pa.list_(pa.list_(pa.float64())))],
                                             ["id", "basis"])

    found = spark.range(0, len(roots), 1, len(roots)).mapInArrow(run, "id bigint, basis array<array<double>>").collect()
    return [vector for row in sorted(found) for vector in row["basis"]]


# --------------------------------------------------------------------- whitening

def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest entry, in size, of the whitened vectors' covariance minus the identity."""
    k = len(whitening.components)

    def totals(x: np.ndarray) -> list[float]:
        w = whitening.whiten(x)
        return [*w.sum(axis=0), *(w.T @ w).ravel()]

    sums = np.array(_totals(vectors.select("x"), "double", totals)) / whitening.n
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Whiten every vector: its uncorrelated coordinates of unit variance along the leading components.

    The components are fitted to the distinct integer vectors (see
    :func:`integer_vectors`, which tells what is left out), so repeated rows
    don't weigh more; they are whitened all the same, as are rows with a null
    key.  Returns one row per vector and component: vec_id; component, from 1
    by falling variance; n, the number of distinct vectors; deviation, the sum
    of (n * x - sums)**2, null if too large for a long; whitened; explained,
    the component's share of the total variance; identity_error, see there.
    Without vectors, or if all are equal, the result is empty.
    """
    vectors = integer_vectors(df, key, vector)
    distinct = saved(vectors.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    if fitted is None or not len(fitted.components):
        return df.sparkSession.createDataFrame([], WHITENED)
    error, k = identity_error(distinct, fitted), len(fitted.components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _batches(batches):
            rows, centred = len(x), fitted.centred(x)
            if int(np.abs(centred).max()) ** 2 * x.shape[1] >= 2 ** 63:
                centred = centred.astype(object)
            deviation = [v if v < 2 ** 63 else None for v in (centred * centred).sum(axis=1).tolist()]
            places = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()).take(pa.array(places)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, fitted.n)), pa.array(deviation, pa.int64()).take(pa.array(places)),
                pa.array(fitted.whiten(x).ravel()), pa.array(np.tile(fitted.explained, rows)),
                pa.array(np.full(rows * k, error))], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, WHITENED)
