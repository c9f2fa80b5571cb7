"""Whitening of embeddings by principal components of an exactly computed covariance."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import count, islice
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.common import materialise

LIMB, ROWS = 19, 2**13  # sums of ROWS products of two limbs are exact in doubles
DIGITS = 60


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers of up to 64 bits, as Python integers."""
    limbs = []
    while len(x) and (np.abs(x) >> LIMB).any():
        limbs.append(x & (2**LIMB - 1))
        x = x >> LIMB
    limbs = [limb.astype(float) for limb in [*limbs, x]]
    return sum((a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j) for i, a in enumerate(limbs) for j, b in enumerate(limbs))


def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of every two dimensions over a partition; a leading dimension of ones counts and adds up."""
    total = 0
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            x = np.stack(batch["x"].iloc[start:start + ROWS])
            total = total + exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
    if np.ndim(total):
        i, j = np.triu_indices(len(total))
        cells = total[i, j]
        last = max(int(c).bit_length() for c in cells) // 40
        for part in range(last + 1):  # parts of 40 bits, the last with the sign, leave room to add up many partitions
            value = cells >> 40 * part if part == last else cells >> 40 * part & 2**40 - 1
            yield pd.DataFrame({"i": i, "j": j, "part": part, "value": value.astype(np.int64)})


def scatter(fit: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, sums and ``rows**2`` times the covariance of the vectors ``x``, all exact."""
    parts = fit.mapInPandas(add_up, "i int, j int, part int, value long").groupBy("i", "j", "part").agg(F.sum("value").alias("value"))
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for i, j, part, value in parts.collect():
        total[i, j] += value << 40 * part
        total[j, i] = total[i, j]
    n, sums = total[0, 0], total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.outer(sums, sums)


def primes() -> Iterator[int]:
    """Primes below 2**31, from the largest down, by Miller and Rabin's test, whose bases decide up to there."""
    for p in count(2**31 - 1, -2):
        twos = (p - 1 & 1 - p).bit_length() - 1
        chains = [[pow(a, p - 1 >> k, p) for k in range(twos, -1, -1)] for a in (2, 3, 5, 7)]
        if all(chain[0] == 1 or p - 1 in chain[:-1] for chain in chains):
            yield p


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo ``p``, the leading one first, by way of Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        hit = np.flatnonzero(h[k:, k - 1])
        if not len(hit):
            continue
        swap = [k + hit[0], k]
        h[[k, k + hit[0]]] = h[swap]
        h[:, [k, k + hit[0]]] = h[:, swap]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)  # row k: polynomial of the leading k x k block, lowest power first
    minors[0, 0] = 1
    for k in range(1, d + 1):
        minors[k, 1:] = minors[k - 1, :-1]
        weight = np.ones(k, np.int64)
        for i in range(k - 2, -1, -1):
            weight[i] = weight[i + 1] * h[i + 1, i] % p
        weight = weight * h[:k, k - 1] % p
        minors[k] = (minors[k] - (weight[:, None] * minors[:k] % p).sum(0)) % p
    return minors[d, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix) for a positive semidefinite matrix of integers, the leading one first.

    Each task works modulo a few primes; the remainders are put together again.  The coefficients'
    sizes add up to det(1 + matrix), which the trace bounds, and that says how many primes it takes.
    """
    d = len(matrix)
    bits = d * (1 + int(matrix.trace()) // d + 1).bit_length() + 2
    chosen = list(islice(primes(), bits // 30 + 1))

    def reduce_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "found": [polynomial_mod(matrix, int(p)) for p in batch["p"]]})

    tasks = spark.createDataFrame([(p,) for p in chosen], "p long").repartition(min(len(chosen), 2 * spark.sparkContext.defaultParallelism))
    whole, total = prod(chosen), np.zeros(d + 1, object)
    for p, found in tasks.mapInPandas(reduce_all, "p long, found array<long>").collect():
        rest = whole // p
        total += np.array(found, object) * (rest * pow(rest, -1, p))
    return [int(c) - whole if c > whole // 2 else int(c) for c in total % whole]


def largest_roots(coefficients: list[int], wanted: int, bound: int) -> list[Decimal]:
    """The largest positive roots, repeated ones as often as they count, to about ``DIGITS`` digits.

    All roots are real, so the sign changes in the polynomial shifted by t count the roots above t.
    Halving parts the roots; a root on its own is then narrowed by the polynomial's sign.
    """
    scaled = lambda shift: [c << shift * k for k, c in enumerate(coefficients)]

    def above(at: int, shift: int) -> int:
        c = scaled(shift)
        for end in range(len(c), 1, -1):
            for k in range(1, end):
                c[k] += at * c[k - 1]
        signs = [x > 0 for x in c if x]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def positive(at: int, shift: int) -> bool:
        value = 0
        for c in scaled(shift):
            value = value * at + c
        return value > 0

    roots = []
    for number in range(min(wanted, above(0, 0))):
        low, high, shift = 0, bound + 1, 0
        more, most = above(0, 0), 0  # roots above low and above high
        while low.bit_length() < 3.33 * DIGITS and high - low > 0:
            low, high, shift = 2 * low, 2 * high, shift + 1
            middle = (low + high) // 2
            if more - most == 1:
                inside = positive(middle, shift) != (most % 2 == 0)
            else:
                inside = (n := above(middle, shift)) > number
                more, most = (n, most) if inside else (more, n)
            low, high = (middle, high) if inside else (low, middle)
        roots.append(Decimal(low + high) / 2 ** (shift + 1))
    return roots


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchanges over decimals; a pivot of zero counts as a very small one."""
    a, d = np.column_stack([matrix, right]), len(matrix)
    tiny = abs(matrix).max() * Decimal(10) ** -(2 * DIGITS)
    for k in range(d):
        best = k + int(np.argmax(abs(a[k:, k])))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    x = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        x[k] = (a[k, d] - a[k, k + 1:d] @ x[k + 1:]) / a[k, k]
    return x


def principal_components(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[list[Decimal], np.ndarray]:
    """The largest positive eigenvalues of ``matrix`` and their unit eigenvectors, as rows."""
    found: list[np.ndarray] = []
    with localcontext(prec=2 * DIGITS):
        roots = largest_roots(characteristic_polynomial(spark, matrix), wanted, int(matrix.trace()))
        exact = np.vectorize(Decimal, otypes=[object])(matrix)
        unit = lambda v: v / (v @ v).sqrt()
        for number, root in enumerate(roots):
            v = np.array([Decimal(1 + (k * (number + 7)) % 11) for k in range(len(matrix))], object)
            for _ in range(3):
                v = unit(solve(exact - root * np.eye(len(matrix), dtype=int), unit(v)))
                for earlier in found:
                    v = v - (v @ earlier) * earlier
            found.append(unit(v) * (1 if max(v, key=abs) > 0 else -1))
    return roots, np.array(found, object).reshape(len(found), len(matrix))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """Coordinates of every vector on the first principal components, with variance one and no correlation.

    Entries become whole numbers, ``floor(scale * entry)``, so that copies which differ by rounding
    agree.  Each distinct vector counts once when the covariance is fitted.  Its characteristic
    polynomial is worked out exactly, its largest roots and their eigenvectors to more digits than
    a double holds, which keeps nearly equal components apart.  The work besides the sums grows with
    the fourth power of the dimensions, not with the rows, and suits some hundred dimensions.

    One row for each vector and component: the id, ``component`` (from 1), ``n`` vectors fitted,
    ``deviation`` (the exact sum of ``(n * x - sum)**2``, null beyond 64 bits), ``whitened``,
    ``explained`` share of the variance, and ``identity_error``: how far the covariance of
    ``whitened`` is from the identity.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so are
    those of another length than most.  Components without variance don't exist: if all vectors
    are equal, the result is empty.  Repeated rows and null ids stay.  Other columns are ignored.
    """
    spark, vector = vectors.sparkSession, F.col(vector_column)
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    rows = vectors.where(usable(vector) & (F.size(vector) > 0)).select(F.col(id_column), whole.alias("x"))
    id_type = vectors.schema[id_column].dataType.simpleString()
    result = (f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], result)
    rows = materialise(rows.where(F.size("x") == usual["length"]), "whole-vectors")
    n, sums, matrix = scatter(rows.select("x").distinct(), usual["length"])
    if not matrix.trace():
        return spark.createDataFrame([], result)
    roots, exact = principal_components(spark, matrix, components)
    axes = exact.astype(float)
    with localcontext(prec=2 * DIGITS):
        applied = np.vectorize(Decimal, otypes=[object])(axes)
        spread = applied @ matrix @ applied.T
        error = float(max(abs(spread[i, j] / (a * b).sqrt() - (i == j)) for i, a in enumerate(roots) for j, b in enumerate(roots)))
        explained = [float(root / int(matrix.trace())) for root in roots]
        project = (applied / np.array([root.sqrt() / n for root in roots], object)[:, None]).astype(float).T
    mean = np.array([s / n for s in sums], float)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"])
            room = len(sums) * (n * int(np.abs(x).max()) + int(max(abs(sums)))) ** 2 < 2**63
            from_mean = (x if room else x.astype(object)) * n - (sums.astype(np.int64) if room else sums)
            deviation = [int(v) if v < 2**63 else None for v in (from_mean * from_mean).sum(1)]
            k = len(roots)
            yield pd.DataFrame({
                id_column: batch[id_column].repeat(k), "component": np.tile(np.arange(1, k + 1), len(x)), "n": n,
                "deviation": pd.array(deviation, "Int64").repeat(k), "whitened": ((x - mean) @ project).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error})

    return rows.mapInPandas(apply, result)
