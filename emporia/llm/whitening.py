"""Whitening of vectors: uncorrelated components of unit variance, by spectrum slicing.

Vectors are given in fixed point, as lists of whole numbers (:func:`fixed_point`), so that
their sums and second moments are exact in whatever order tasks add them up.  Only these
sums, one per pair of dimensions, reach the driver.

There, each leading eigenvalue of the covariance is first isolated: the signs of the pivots
of an LDLᵀ factorisation, shifted by ``s``, tell how many eigenvalues lie above ``s``.
Rayleigh quotient iteration then converges to the pair inside the isolated interval, and
two more counts, on either side of the result, certify its number.

Vectors take no part if they are null, hold a null or a number of ``LIMIT`` or more, or have
another length than most.  Directions without variance give no component, so a table of one
vector, or of equal vectors, gives rows without components; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import unused

LIMIT = 1 << 40
ROUNDING = np.finfo(float).eps
SMALL = 1 << 20  # squares of smaller numbers, summed over BLOCK rows, are exact doubles
BLOCK = 4096


def fixed_point(vector: Column, scale: float, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of each entry; null if an entry is null or not finite."""
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c)
    whole = F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + offset)
    return F.when(F.forall(vector, finite), whole)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return np.asarray(lists.flatten(), np.int64).reshape(-1, width)


def _gram(x: np.ndarray) -> np.ndarray:
    """``x.T @ x``, exact: through doubles where these suffice, else through Python's integers."""
    if not len(x) or np.abs(x).max() < SMALL:
        parts = [x[i:i + BLOCK].astype(float) for i in range(0, len(x), BLOCK)]
        return sum((np.rint(p.T @ p).astype(np.int64).astype(object) for p in parts), np.zeros((x.shape[1],) * 2, object))
    return x.astype(object).T @ x.astype(object)


def _cell_sums(vectors: DataFrame, width: int, centre: np.ndarray | None) -> dict[int, int]:
    """Sums of each dimension, or with ``centre`` of each product of two centred dimensions.

    A task gives one row per cell, whatever its number of vectors; Spark adds these up.
    """
    upper = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total = total + (x.astype(object).sum(0) if centre is None else _gram(x - centre)[upper])
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total.tolist()), pa.decimal128(38, 0))],
                                  names=["cell", "part"])

    parts = vectors.mapInArrow(add_up, "cell int, part decimal(38,0)")
    return {row["cell"]: int(row["total"]) for row in parts.groupBy("cell").agg(F.sum("part").alias("total")).collect()}


class Spectrum:
    """Counts the eigenvalues of a symmetric matrix above any number.

    The matrix is first made tridiagonal by reflections, which keep its eigenvalues; the
    pivots of a shifted LDLᵀ factorisation then cost one step per row.
    """

    def __init__(self, matrix: np.ndarray):
        a = matrix.copy()
        for j in range(len(a) - 2):
            u = a[j + 1:, j].copy()
            u[0] += np.copysign(np.linalg.norm(u), u[0])
            if length := np.linalg.norm(u):
                u /= length
                a[j + 1:] -= 2 * np.outer(u, u @ a[j + 1:])
                a[:, j + 1:] -= 2 * np.outer(a[:, j + 1:] @ u, u)
        self.diagonal = np.diag(a).tolist()
        self.squares = [0.0, *(np.diag(a, 1) ** 2).tolist()]
        self.bound = float(np.abs(matrix).sum(1).max(initial=0))
        self.tolerance = 4 * len(a) * ROUNDING * self.bound

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for diagonal, square in zip(self.diagonal, self.squares):
            pivot = diagonal - shift - square / pivot
            if pivot == 0:
                pivot = -ROUNDING * (self.bound or 1)
            count += pivot > 0
        return count


def _inside(matrix: np.ndarray, shift: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvector nearest to ``shift``, beside those ``found``."""
    free = lambda x: x - found.T @ (found @ x)
    unit = lambda x: x / np.linalg.norm(x)
    x, identity = unit(free(rng.standard_normal(len(matrix)))), np.eye(len(matrix))
    scale, error = np.abs(matrix).max(), np.inf
    for step in range(40):
        if step > 2:  # the first steps keep the shift, which settles the direction
            shift = x @ matrix @ x
            now = np.linalg.norm(matrix @ x - shift * x)
            if now >= error / 2 and error < 1e3 * len(x) * ROUNDING * scale:
                break
            error = now
        try:
            y = np.linalg.solve(matrix - shift * identity, x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            y = np.linalg.solve(matrix - (shift + scale * ROUNDING * len(x)) * identity, x)
        x = unit(free(free(unit(y))))
    return x @ matrix @ x, x


def leading_pairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues above zero, falling, and their unit eigenvectors as rows."""
    spectrum, rng = Spectrum(matrix), np.random.default_rng(11)
    values, vectors = [], np.empty((0, len(matrix)))
    wanted = min(wanted, spectrum.above(spectrum.tolerance))
    for number in range(1, wanted + 1):
        low, high = 0.0, spectrum.bound * 1.01
        while True:
            alone = spectrum.above(low) == number and spectrum.above(high) == number - 1
            if alone or high - low <= spectrum.tolerance:
                value, vector = _inside(matrix, (low + high) / 2, vectors, rng)
                near = spectrum.tolerance
                # As many eigenvalues lie above the result as its number says.
                if spectrum.above(value - near) >= number > spectrum.above(value + near):
                    break
                if high - low <= spectrum.tolerance / 8:
                    raise ArithmeticError(f"eigenvalue {number} of the covariance was not found")
            middle = (low + high) / 2
            low, high = (middle, high) if spectrum.above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass
class Whitening:
    """A fitted transformation; ``explained`` is each component's share of the variance.

    ``identity_error`` is the largest difference between the covariance of the whitened fit
    vectors, which follows exactly from that of the vectors, and the identity.
    """

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, rows: DataFrame, vector: str, into: str) -> DataFrame:
        """Add struct ``into``: the ``whitened`` components and the squared ``deviation``.

        ``deviation`` is the sum of ``(n * x - sum)²`` over the dimensions, exact, or null if
        it exceeds a long.  Vectors that take no part give null.
        """
        n, width = self.count, len(self.sums)
        centre = np.array([(2 * s + n) // (2 * n) for s in self.sums] if n else [], np.int64)
        rest = [s - n * int(c) for s, c in zip(self.sums, centre)]
        weights = (self.vectors / np.sqrt(self.values)[:, None]).T

        @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
        def whiten(lists: pa.Array) -> pa.Array:
            there = np.asarray(lists.is_valid())
            x = _matrix(lists.drop_null(), width) - centre
            whole = n * x.astype(float) - np.array(rest, float)
            if len(x) and (whole ** 2).sum(1).max() < 2.0 ** 62:
                deviations = ((n * x - np.array(rest, np.int64)) ** 2).sum(1).tolist()
            else:
                deviations = [d if d < 1 << 63 else None for d in ((n * x.astype(object) - np.array(rest, object)) ** 2).sum(1)]
            out = (x - np.array(rest, float) / max(n, 1)) @ weights
            places = np.where(there, np.cumsum(there) - 1, -1)
            places = pa.array(places, mask=~there)
            whitened = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * out.shape[1], out.ravel())
            return pa.StructArray.from_arrays([whitened.take(places), pa.array(deviations, pa.int64()).take(places)],
                                              names=["whitened", "deviation"])

        return rows.withColumn(into, F.when(usable(F.col(vector), width), whiten(F.when(usable(F.col(vector), width), F.col(vector)))))


def usable(vector: Column, width: int) -> Column:
    """Whether a fixed-point vector takes part."""
    entries = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return F.coalesce((F.size(vector) == width) & entries, F.lit(False))


def fit_whitening(rows: DataFrame, vector: str, components: int = 32) -> Whitening:
    """Fit the transformation to every usable vector of ``rows``."""
    sizes = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    width = sizes["size"] if sizes else 0
    vectors = rows.where(usable(F.col(vector), width)).select(vector)
    n = vectors.count() if width else 0
    if not n:
        return Whitening(0, [0] * width, np.empty(0), np.empty((0, width)), np.empty(0), 0.0)
    sums = [s for _, s in sorted(_cell_sums(vectors, width, None).items())]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    products = _cell_sums(vectors, width, centre)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    covariance = np.empty((width, width))
    for cell, (i, j) in enumerate(zip(*map(np.ndarray.tolist, np.triu_indices(width)))):
        covariance[i, j] = covariance[j, i] = (n * products[cell] - rest[i] * rest[j]) / (n * n)
    values, directions = leading_pairs(covariance, components)
    scaled = directions / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, values, directions, values / np.trace(covariance) if len(values) else values, float(error))


def whiten_rows(rows: DataFrame, vector: str, components: int = 32) -> DataFrame:
    """One row per usable vector and component: other columns, ``component`` (from 1), ``whitened``, ``deviation``."""
    fitted = fit_whitening(rows, vector, components)
    into = unused(rows, "whitening")
    done = fitted.apply(rows, vector, into).where(F.col(into).isNotNull())
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return done.select(*[c for c in rows.columns if c != vector], F.posexplode(f"{into}.whitened").alias("_at", "_value"), into).select(
        *[c for c in rows.columns if c != vector], (F.col("_at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
        F.col(into)["deviation"].alias("deviation"), F.col("_value").alias("whitened"), F.get(shares, F.col("_at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))
