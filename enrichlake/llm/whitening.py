"""Whitening of embeddings: uncorrelated directions of unit variance, from an exact covariance.

1. Entries are rounded down to multiples of ``1 / scale``, as whole numbers. The covariance is fitted on each distinct
   vector once, so a vector that many rows share doesn't pull the components.
2. Means and the scatter matrix are sums of whole numbers, centred before they are multiplied, so they are exact and the
   same in whatever order tasks finish. Each task sends one sum for each pair of dimensions.
3. The covariance's pivoted Cholesky factor L (covariance = L L') is rotated from the right by one-sided Jacobi rotations
   until its columns are orthogonal. Their squared norms are the eigenvalues, the columns scaled to length one the components.
   The covariance itself is never multiplied again, so small eigenvalues keep their digits.

Rows whose vector is null, has a null or non-finite entry, or has another length than most vectors, take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import written
from .vectors import common_length, usable

EXACT = 1 << 53


@dataclass(frozen=True)
class Whitening:
    """``components`` are rows of length one by falling ``variances``; those without any variance are left out."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray, most: int | None = None) -> np.ndarray:
        """Whitened coordinates of the rows of ``x`` along the first ``most`` components."""
        mean = np.array([s / self.count for s in self.sums])
        return (x - mean) @ (self.components[:most] / np.sqrt(self.variances[:most, None])).T


def in_steps(rows: DataFrame, vector_col: str, scale: int = 256) -> DataFrame:
    """``rows`` with usable vectors of the common length, which become whole numbers of steps of ``1 / scale``."""
    rows = rows.where(usable(F.col(vector_col)))
    steps = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale))
    return rows.where(F.size(vector_col) == common_length(rows, vector_col)).withColumn(vector_col, steps)


def _blocks(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(points: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """Sum over all points of the whole numbers that ``of_block`` makes of a block of vectors, by their place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_block(_blocks(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))], names=["place", "part"])

    parts = points.mapInArrow(run, "place int, part decimal(38,0)").groupBy("place").agg(F.sum("part").alias("total"))
    return {r.place: int(r.total) for r in parts.collect()}


def products(x: np.ndarray) -> np.ndarray:
    """``x' x`` for whole numbers, without rounding."""
    peak = int(max(x.max(), -x.min(), 1))
    if peak**2 >= EXACT:
        return x.T.astype(object) @ x.astype(object)
    step, total = EXACT // peak**2, np.zeros((x.shape[1],) * 2, object)
    for i in range(0, len(x), step):
        part = x[i : i + step].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def covariance(points: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """(number, sums, covariance with that number as divisor) of a table of whole-number vectors."""
    sums = _total(points, lambda x: np.append(x.astype(object).sum(0), len(x)))
    if not sums:
        return 0, [], np.zeros((0, 0))
    *sums, n = [sums[k] for k in sorted(sums)]
    centre = [(2 * s + n) // (2 * n) for s in sums]  # nearest whole number to the mean; what is left is at most half
    shift = np.array(centre, np.int64)
    found = _total(points, lambda x: products(x - shift))
    d = len(sums)
    left = [s - n * c for s, c in zip(sums, centre)]
    return n, sums, np.array([[(n * found[i * d + j] - left[i] * left[j]) / n**2 for j in range(d)] for i in range(d)]).reshape(d, d)


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """L with ``v = L L'``, triangular up to the order of its rows; it ends where only rounding errors are left of ``v``."""
    d = len(v)
    left, order, factor = np.diag(v).copy(), np.arange(d), np.zeros((d, d))
    least = d * np.finfo(float).eps * left.max(initial=0)
    for k in range(d):
        p = k + int(left[order[k:]].argmax())
        order[[k, p]] = order[[p, k]]
        pivot, later = order[k], order[k + 1 :]
        if left[pivot] <= least:
            return factor[:, :k]
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[later, k] = (v[later, pivot] - factor[later, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[later] -= factor[later, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, by one-sided Jacobi rotations of disjoint pairs."""
    a, k = factor.copy(), factor.shape[1]
    seats = np.arange(k + k % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            p, q = p[np.maximum(p, q) < k], q[np.maximum(p, q) < k]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            worst = max(worst, (np.abs(xy) / np.sqrt(xx * yy)).max(initial=0))
            half = (yy - xx) / (2 * np.where(xy == 0, 1, xy))
            tan = np.where(xy == 0, 0, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)))
            cos = 1 / np.hypot(1, tan)
            a[:, p], a[:, q] = cos * (x - tan * y), cos * (tan * x + y)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-9:  # what a rotation leaves is the square of that
            break
    return a


def fit(rows: DataFrame, vector_col: str) -> tuple[Whitening, DataFrame]:
    """(model, the distinct vectors it was fitted on) of ``rows`` from ``in_steps``. One vector alone has no components."""
    points = written(rows.select(F.col(vector_col).alias("x")).distinct(), "distinct-vectors")
    n, sums, v = covariance(points)
    turned = orthogonal_columns(pivoted_cholesky(v))
    variances = (turned**2).sum(0)
    order = np.argsort(-variances, kind="stable")
    components = (turned[:, order] / np.sqrt(variances[order])).T
    peaks = np.take_along_axis(components, np.abs(components).argmax(1)[:, None], 1) if len(components) else np.ones((0, 1))
    return Whitening(n, sums, components * np.sign(peaks), variances[order], float(np.trace(v))), points


def identity_error(points: DataFrame, model: Whitening, most: int | None = None) -> float:
    """Largest difference between the covariance of the whitened ``points`` and the identity matrix."""
    k = len(model.components[:most])
    if not k:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            if len(batch):
                w = model.apply(_blocks(batch.column(0)), most)
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k, dtype=np.int32)), pa.array(total.ravel())], names=["place", "part"])

    parts = points.mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("total")).collect()
    found = np.zeros(k * k)
    found[[r.place for r in parts]] = [r.total for r in parts]
    return float(np.abs(found.reshape(k, k) / model.count - np.eye(k)).max())


def whiten(rows: DataFrame, vector_col: str, model: Whitening, most: int | None = None) -> DataFrame:
    """``rows`` from ``in_steps``, each with its coordinates ``whitened`` along the first ``most`` components."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    at = rows.columns.index(vector_col)
    schema = rows.drop("whitened").withColumn("whitened", F.array().cast("array<double>")).schema
    keep = [i for i, name in enumerate(rows.columns) if name != "whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                w = shared.value.apply(_blocks(batch.column(at)), most)
                lists = pa.ListArray.from_arrays(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1], w.ravel())
                yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in keep], lists], names=schema.names)

    return rows.mapInArrow(run, schema)
