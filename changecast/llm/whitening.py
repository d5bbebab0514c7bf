"""Whiten embeddings by principal components that come from an exact characteristic polynomial.

Vectors are rounded down to multiples of 1/256, so that their scatter matrix is a matrix of integers.  Its
characteristic polynomial is computed modulo many primes, each by reduction to Hessenberg form, and put together by the
Chinese remainder theorem.  All its roots are real, so the signs of its coefficients, shifted to a place, count the
roots above that place exactly; bisection finds the largest ones to as many digits as wanted, repeated ones included.
Inverse iteration in the same precision then gives each root's vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal, localcontext
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.storage import stored
from changecast.llm.vectors import as_matrix, is_finite

SCALE = 256
COMPONENTS = 4
DIGITS = 60  # of the roots and vectors
ROOT_BITS = 200  # of a root, counted from the trace
WHOLE = "decimal(38,0)"


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Exact number of vectors, sums, and sums of products.  Each task adds up its own rows first."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            for offset in range(0, batch.num_rows, 4096):
                rows = as_matrix(batch.column(0).slice(offset, 4096), width)
                rows = np.hstack([rows, np.ones((len(rows), 1), dtype=np.int64)])
                small = float(np.abs(rows.astype(float)).max()) ** 2 * len(rows) < 2 ** 62
                total += rows.T @ rows if small else rows.T.astype(object) @ rows.astype(object)
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "value"])

    parts = vectors.select("x").mapInArrow(add, f"i long, j long, value {WHOLE}")
    products = [[0] * (width + 1) for _ in range(width + 1)]
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():  # one row per pair of dimensions
        products[i][j] = products[j][i] = int(value)
    return products[width][width], products[width][:width], [row[:width] for row in products[:width]]


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo the primes by Fermat's little theorem; zero stays zero."""
    result, power, left = np.ones_like(values), values % primes, primes - 2
    while left.any():
        result = np.where(left & 1, result * power % primes, result)
        power, left = power * power % primes, left >> 1
    return result


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo each prime (below 2 ** 31), constant first; ``matrix`` has one layer per prime."""
    h, p = matrix.copy(), primes[:, None]
    layers, size = np.arange(len(primes)), h.shape[1]
    for k in range(1, size - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        for view in (h, h.transpose(0, 2, 1)):  # the same swap of rows and of columns keeps the polynomial
            view[layers, pivot], view[:, k] = view[:, k].copy(), view[layers, pivot].copy()
        factor = h[:, k + 1:, k - 1] * _inverse(h[:, k, k - 1], primes)[:, None] % p
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, k, None, :] % p[:, :, None]) % p[:, :, None]
        for i in range(size - k - 1):
            h[:, :, k] = (h[:, :, k] + factor[:, i, None] * h[:, :, k + 1 + i]) % p
    found = np.zeros((size + 1, len(primes), size + 1), dtype=np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] = (found[k + 1] - h[:, k, k, None] * found[k]) % p
        below = np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            found[k + 1] = (found[k + 1] - (h[:, i, k] * below % primes)[:, None] * found[i]) % p
    return found[size]


def large_primes(bits: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product has more than ``bits`` bits."""
    sieve_to, primes, product = 1 << 31, [], 1
    small = np.flatnonzero([n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1)) for n in range(46342)])
    while product.bit_length() <= bits:
        block = np.arange(sieve_to - 65536, sieve_to)
        whole = np.ones(len(block), dtype=bool)
        for prime in small.tolist():
            whole[-block[0] % prime::prime] = False
        for prime in block[whole][::-1].tolist():
            if product.bit_length() <= bits:
                primes.append(prime)
                product *= prime
        sieve_to -= 65536
    return primes


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(t - matrix), constant first, for a symmetric matrix without negative roots.

    The primes are dealt to tasks.  Each coefficient is at most (1 + trace) ** size, which bounds how many are needed.
    """
    size = len(matrix)
    primes = large_primes(size * (1 + sum(matrix[i][i] for i in range(size))).bit_length() + 2)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, own = np.array(shared.value, dtype=object), batch.column(0).to_numpy()
            for offset in range(0, len(own), 32):
                part = own[offset:offset + 32]
                found = polynomials_modulo(np.stack([(values % p).astype(np.int64) for p in part.tolist()]), part)
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(found.tolist(), pa.list_(pa.int64()))], names=["prime", "polynomial"])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(-(-len(primes) // 32))
    modulus, result = 1, [0] * (size + 1)
    for prime, found in table.mapInArrow(reduce, "prime long, polynomial array<long>").collect():
        inverse = pow(modulus, -1, prime)
        result = [value + modulus * ((rest - value) * inverse % prime) for value, rest in zip(result, found, strict=True)]
        modulus *= prime
    return [value - modulus if value > modulus // 2 else value for value in result]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots lie above a place, for a polynomial with real roots only: sign changes after a shift to it."""
    shifted = polynomial[::-1]
    for last in range(len(shifted), 1, -1):
        for i in range(1, last):
            shifted[i] += place * shifted[i - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[Decimal]:
    """The largest roots above zero, repeated ones as often as they occur, each cut off ``bits`` below the sum of all roots."""
    size = len(polynomial) - 1
    total = -polynomial[-2]
    shift = max(0, bits - total.bit_length())
    scaled = [value << shift * (size - i) for i, value in enumerate(polynomial)]
    roots, high = [], (total << shift) + 1
    for number in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low = 0
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= number else (low, middle)
        roots.append(Decimal(high) / (1 << shift))
    return roots


def null_vectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """A unit vector for each root by inverse iteration, at right angles to those before, in ``DIGITS`` digits."""
    vectors = np.zeros((0, len(matrix)), dtype=object)
    whole = np.array([[Decimal(value) for value in row] for row in matrix], dtype=object)
    tiny = roots[0].scaleb(-DIGITS) if roots else Decimal(0)
    draw = np.random.default_rng(13)
    for root in roots:
        upper, vector = whole - np.diag([root] * len(whole)), np.array([Decimal(int(v)) for v in draw.integers(1, 1000, len(whole))], dtype=object)
        order, lower = np.arange(len(whole)), np.zeros_like(whole)
        for k in range(len(whole)):
            pivot = k + int(np.argmax(np.abs(upper[k:, k])))
            for part in (upper, lower, order):
                part[[k, pivot]] = part[[pivot, k]]
            if abs(upper[k, k]) < tiny:
                upper[k, k] = tiny
            lower[k + 1:, k] = upper[k + 1:, k] / upper[k, k]
            upper[k + 1:, k:] -= np.outer(lower[k + 1:, k], upper[k, k:])
        for _ in range(3):
            vector = vector[order]
            for k in range(len(whole)):
                vector[k + 1:] -= lower[k + 1:, k] * vector[k]
            for k in reversed(range(len(whole))):
                vector[k] /= upper[k, k]
                vector[:k] -= upper[:k, k] * vector[k]
            vector /= abs(vector).max()
            for _ in range(2):
                vector = vector - vectors.T @ (vectors @ vector) if len(vectors) else vector
            vector /= (vector @ vector).sqrt()
        vectors = np.vstack([vectors, vector])
    return vectors


def _projected(x: pa.ListArray, centre: tuple[int, list[int]], axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact differences from the mean, times the number of vectors, and the whitened values."""
    n, sums = centre
    rows = as_matrix(x, len(sums))
    small = n * (float(np.abs(rows.astype(float)).max(initial=0)) + 1) < 2 ** 61
    apart = rows * n - np.array(sums) if small else rows.astype(object) * n - np.array(sums, dtype=object)
    return apart, (apart.astype(float) / n) @ axes.T


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened values of every row by ``component``, numbered from 1 by falling variance.

    Mean and covariance are those of the distinct rounded vectors ``x`` (``SCALE`` times the ``embedding``, rounded down), so
    copies don't count.  Besides ``whitened`` there are ``n``, the number of distinct vectors, ``deviation``, the exact squared
    length of n * x minus the sum of all x, ``explained``, the component's share of the variance, and ``identity_error``, how
    far the covariance of the whitened distinct vectors is from the identity at most.

    Vectors that are null or hold null or non-finite numbers give no rows; shorter ones end in zeros.  Directions without
    variance are no components, so a table of equal vectors gives no rows.  Repeated rows and null ids are kept.
    """
    spark = embeddings.sparkSession
    x = F.transform("embedding", lambda value: F.floor(SCALE * value.cast("double")).cast("long"))
    rows = stored(embeddings.where(is_finite(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")), "rounded-vectors")
    schema = f"vec_id long, component int, n long, deviation {WHOLE}, whitened double, explained double, identity_error double"
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    zeros = F.array_repeat(F.lit(0).cast("long"), width - F.size("x"))
    distinct = stored(rows.select(F.concat("x", zeros).alias("x")).distinct(), "distinct-rounded-vectors")

    n, sums, products = _sums(distinct, width)
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)]  # n * n times the covariance
    common = gcd(*(value for row in scatter for value in row)) or 1
    scatter = [[value // common for value in row] for row in scatter]
    trace = sum(scatter[i][i] for i in range(width))
    with localcontext(prec=DIGITS + 5):
        roots = largest_roots(characteristic_polynomial(spark, scatter), components)
        spread = [(root * common).sqrt() / n for root in roots]
        axes = np.array([[float(value / s) for value in vector] for vector, s in zip(null_vectors(scatter, roots), spread, strict=True)]).reshape(-1, width)
        explained = [float(root / trace) for root in roots]

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(axes), len(axes)))
        for batch in batches:
            values = _projected(batch.column(0), (n, sums), axes)[1]
            total += values.T @ values
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "value"])

    covariance = distinct.mapInArrow(multiply, "i long, j long, value double").groupBy("i", "j").agg((F.sum("value") / n).alias("value"))
    error = covariance.agg(F.max(F.abs(F.col("value") - (F.col("i") == F.col("j")).cast("double")))).first()[0]

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 4096):
                part = batch.slice(offset, 4096)
                apart, values = _projected(part.column(1), (n, sums), axes)
                small = float(np.abs(apart.astype(float)).max()) ** 2 * width < 2 ** 62
                squares = (apart * apart if small else apart.astype(object) ** 2).sum(axis=1)
                each = lambda array: array.take(pa.array(np.repeat(np.arange(len(part)), len(axes))))
                numbers = np.tile(np.arange(len(axes)), len(part))
                deviation = pa.array([Decimal(int(value)) for value in squares], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [each(part.column(0)), pa.array((numbers + 1).astype(np.int32)), pa.array(np.full(len(numbers), n)), each(deviation),
                     pa.array(values.ravel()), pa.array(np.array(explained)[numbers]), pa.array(np.full(len(numbers), error, dtype=float))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema) if roots else spark.createDataFrame([], schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first components of every embedding, whitened."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
