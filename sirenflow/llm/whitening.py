"""Whitening of embeddings by exact principal components.

Vectors are whole numbers, so n times their scatter around the mean is a matrix
of whole numbers, too. Its characteristic polynomial is found modulo many primes
(each in a task of its own) and put together by the Chinese remainder theorem.
As all its roots are real, counting sign changes isolates them exactly; zero
roots, equal roots and close ones are told apart for certain. The components
come from inverse iteration at the roots, in sixty-digit arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import reduce
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.session import checkpoint_dir

# Binary and decimal digits to which roots and components are found.
ROOT_BITS, DIGITS = 90, 60


class Whitening(NamedTuple):
    """n vectors with the sums `sums`; rows of `components` are unit vectors, `variances` theirs, `explained` their shares."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]


def _gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of x[i] * x[j] over vectors x with a 1 in front: their number, sums and products."""
    total = 0
    for batch in batches:
        x = np.stack(batch["x"].to_list())
        x = np.hstack([np.ones((len(x), 1), np.int64), x])
        # Products of doubles are exact below 2**53.
        exact = float(np.abs(x).max()) ** 2 * len(x) < 2**53
        total = total + ((x.T @ x.astype(float)).astype(np.int64) if exact else x.T.astype(object) @ x.astype(object)).astype(object)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "value": [Decimal(int(v)) for v in total[i, j]]})


def _primes(above: int) -> list[int]:
    """The largest primes below 2**31 whose product is over `above`."""
    found, product, p = [], 1, 2**31 - 1
    while product <= above:
        # Fermat's test is quick and rules out most; trial division decides.
        if pow(2, p - 1, p) == 1 and all(p % q for q in range(3, 46_341, 2)):
            found.append(p)
            product *= p
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime p < 2**31, highest power first."""
    a, d = (matrix % p).astype(np.int64), len(matrix)
    # A similar matrix with zeros below the first subdiagonal.
    for m in range(1, d - 1):
        pivot = m + int(np.argmax(a[m:, m - 1] != 0))
        if not a[pivot, m - 1]:
            continue
        a[[m, pivot]] = a[[pivot, m]]
        a[:, [m, pivot]] = a[:, [pivot, m]]
        factors = a[m + 1 :, m - 1] * pow(int(a[m, m - 1]), -1, p) % p
        a[m + 1 :] = (a[m + 1 :] - factors[:, None] * a[m] % p) % p
        a[:, m] = (a[:, m] + (a[:, m + 1 :] * factors % p).sum(axis=1)) % p
    # Polynomials of its leading blocks, each from the smaller ones; lowest power first.
    blocks = np.zeros((d + 1, d + 2), np.int64)
    blocks[0, 0] = 1
    for m in range(d):
        weights, below = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = int(a[i, m]) * below % p
            below = below * int(a[i, i - 1]) % p if i else 0
        blocks[m + 1, 1:] = blocks[m, :-1]
        blocks[m + 1] = (blocks[m + 1] - (weights[:, None] * blocks[: m + 1] % p).sum(axis=0)) % p
    return blocks[d, d::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), highest power first, for a positive semidefinite matrix of whole numbers."""
    d, trace = len(matrix), int(np.trace(matrix))
    # The sizes of all coefficients add up to the product of 1 + root, at most this.
    primes = _primes((2 + trace // d) ** d)

    @F.pandas_udf("array<long>")
    def modulo(p: pd.Series) -> pd.Series:
        return pd.Series([polynomial_modulo(matrix, int(q)) for q in p])

    tasks = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    product, sums = prod(primes), [0] * (d + 1)
    for row in tasks.select("p", modulo("p").alias("rest")).collect():
        others = product // row["p"]
        unit = others * pow(others, -1, row["p"])
        sums = [s + unit * r for s, r in zip(sums, row["rest"])]
    # Signs alternate, as no root is negative.
    return [s % product if k % 2 == 0 else -(-s % product) for k, s in enumerate(sums)]


def _roots_above(polynomial: list[int], t: int) -> int:
    """How many roots are over t > 0: the sign changes of the polynomial in x - t, as all roots are real."""
    d = len(polynomial) - 1
    # In x / t, so that the shift is by 1 and takes additions only.
    shifted = np.array([c * t ** (d - k) for k, c in enumerate(polynomial)], dtype=object)
    for last in range(d, 0, -1):
        shifted[: last + 1] = np.add.accumulate(shifted[: last + 1])
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The `count` largest positive roots times 2**bits, rounded up, largest first, and `bits`; equal roots are repeated."""
    while polynomial[-1] == 0:
        polynomial = polynomial[:-1]
    d, trace = len(polynomial) - 1, -polynomial[1] if len(polynomial) > 1 else 0
    count = min(count, d)
    # No root among the first `count` is smaller than the inverse of trace**(count - 1) * 2**d.
    bits = ROOT_BITS + d + count * trace.bit_length()
    scaled = [c << bits * k for k, c in enumerate(polynomial)]
    roots = []
    for nth in range(1, count + 1):
        low, high, above_low, above_high = 0, trace << bits, d, 0
        while high - low > 1 + (high >> ROOT_BITS):
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = _roots_above(scaled, middle)
            else:
                # One root is left: the sign says on which side it lies.
                value = reduce(lambda v, c: v * middle + c, scaled, 0)
                above = above_low if value * (-1) ** above_low > 0 else above_high
            low, above_low, high, above_high = (middle, above, high, above_high) if above >= nth else (low, above_low, middle, above)
        roots.append(high)
    return roots, bits


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a nearly singular system of decimals; a pivot of zero counts as a tiny one."""
    a = np.hstack([matrix, right[:, None]])
    tiny = max(abs(a).max(), Decimal(1)).scaleb(-DIGITS)
    for k in range(len(a)):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k:] = a[k + 1 :, k:] - np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = a[:, -1].copy()
    for k in range(len(a) - 1, -1, -1):
        x[k] = (x[k] - (a[k, k + 1 : -1] * x[k + 1 :]).sum()) / a[k, k]
    return x


def components_at(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix of whole numbers at its `roots`, orthogonal also where roots are equal."""
    found = []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])(matrix)
        start = np.random.default_rng(0).integers(1, 1000, (len(roots), len(matrix)))
        for root, first in zip(roots, start):
            x = np.array([Decimal(int(v)) for v in first], dtype=object)
            for _ in range(3):
                x = _solve(exact - np.diag([root] * len(matrix)), x)
                x = x / abs(x).max()
                for earlier in found:
                    x = x - earlier * (earlier * x).sum()
                x = x / (x * x).sum().sqrt()
            found.append(x)
    return np.array(found, dtype=float)


def fit(vectors: DataFrame, count: int) -> Whitening:
    """Whitening of distinct vectors (column x, whole numbers, one dimension of at least 1) onto up to `count` components.

    Directions without any variance give no component. The driver holds one
    matrix, whatever the number of vectors.
    """
    sums = vectors.select("x").mapInPandas(_gram, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    rows = sums.collect()
    gram = np.zeros([1 + max(r["i"] for r in rows)] * 2, dtype=object)
    for r in rows:
        gram[r["i"], r["j"]] = gram[r["j"], r["i"]] = int(r["value"])
    n, totals = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - np.outer(totals, totals)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, totals, np.empty((0, len(totals))), np.empty(0), [])
    roots, bits = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), count)
    with localcontext() as context:
        context.prec = DIGITS
        exact = [Decimal(r) / 2**bits for r in roots]
        variances = np.array([float(r / n**2) for r in exact])
        return Whitening(n, totals, components_at(scatter, exact), variances, [float(r / trace) for r in exact])


def projected(model: Whitening) -> Column:
    """(deviation, whitened) of the column x: n**2 times its squared distance to the mean, exactly, and its whitened components."""

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        apart = model.n * np.stack(x.to_list()).astype(object) - model.sums
        if len(apart) and abs(apart).max() ** 2 * len(model.sums) < 2**63:
            apart = apart.astype(np.int64)
        whitened = (apart / model.n).astype(float) @ model.components.T / np.sqrt(model.variances)
        return pd.DataFrame({"deviation": [Decimal(int(v)) for v in (apart * apart).sum(axis=1)], "whitened": list(whitened)})

    return project("x")


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) from `vectors` (vec_id, vector of whole numbers).

    Each distinct vector counts once for the fit, which has `n` of them. Every
    row gets one result per component, numbered from 1 by falling variance;
    `explained` is its share of all variance. `identity_error` is how far the
    covariance of the whitened distinct vectors is from the identity at most.
    Vectors of another dimension have a fit of their own. Null and empty vectors,
    and those without any variance around them, give no rows; repeated rows stay.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("x")).where("size(x) > 0 and forall(x, v -> v is not null)")
    distinct = rows.select("x").distinct().checkpoint()
    results = []
    for (size,) in sorted(distinct.select(F.size("x")).distinct().collect()):
        alike = distinct.where(F.size("x") == size)
        model = fit(alike, components)
        found = len(model.variances)
        if not found:
            continue
        w = alike.select(projected(model).alias("p")).select(*[F.col("p.whitened")[i].alias(f"w{i}") for i in range(found)])
        pairs = [(i, j) for i in range(found) for j in range(i, found)]
        errors = w.agg(*[F.abs(F.covar_pop(f"w{i}", f"w{j}") - int(i == j)) for i, j in pairs]).first()
        explained = F.array(*[F.lit(e) for e in model.explained])
        results.append(
            rows.where(F.size("x") == size).select("vec_id", projected(model).alias("p"))
            .select("vec_id", F.col("p.deviation").alias("deviation"), F.posexplode("p.whitened").alias("place", "whitened"))
            .select(
                "vec_id", (F.col("place") + 1).alias("component"), F.lit(int(model.n)).cast("long").alias("n"), "deviation", "whitened",
                explained[F.col("place")].alias("explained"), F.lit(float(max(errors))).alias("identity_error"),
            )
        )
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return reduce(DataFrame.union, results) if results else vectors.sparkSession.createDataFrame([], schema)
