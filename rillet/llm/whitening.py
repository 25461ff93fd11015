"""Whiten embedding vectors: project them on their leading components, each with variance 1.

Vectors are first put on a grid: an entry ``c`` becomes the whole number ``floor(256 * c)``. The
components are those of the distinct grid vectors, so copies of a vector don't bend them.

Spark finds the distinct vectors, their sums and their centred products. Tasks add up their own rows
first, and only sums, whose number depends on the width of a vector alone, reach the driver. It
reduces the covariance to a tridiagonal matrix by reflections, finds the leading eigenvalues by
counting signs and halving intervals, and their vectors by inverse iteration, where vectors of
close eigenvalues are kept at right angles. The components are then broadcast to project all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import stored

GRID = 256
#: Eigenvalues nearer to each other than this share of the largest count as a cluster.
CLUSTER = 1e-3
#: Rows that a task multiplies at once.
ROWS = 4096


class Whitening(NamedTuple):
    """Fitted on ``n`` distinct vectors with the exact sums ``sums``: ``components`` are rows of
    length 1, ``variances`` belong to them, ``total`` is the variance in all directions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        """The rows' whitened coordinates."""
        return (rows - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """For each row the exact sum of (n * x - sums)^2, null if it doesn't fit 64 bits."""
        furthest = max(self.n * float(np.abs(rows).max(initial=0)), float(np.abs(self.sums).max(initial=0)))
        if 4 * furthest ** 2 * rows.shape[1] < 2 ** 63:
            return ((self.n * rows - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.n * rows.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [x if x < 2 ** 63 else None for x in exact]


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A symmetric matrix by Householder reflections as Q T Q': T's diagonal, the one beside it, Q."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _below(diagonal: np.ndarray, beside: np.ndarray, x: float) -> int:
    """The number of eigenvalues below x: the negative terms of the Sturm sequence there."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    count, term = 0, 1.0
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        term = d - x - b * b / term
        if abs(term) < least:
            term = -least
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    lowest, highest = (diagonal - reach).min(), (diagonal + reach).max()
    found = []
    for i in range(k):
        low, high = lowest, highest
        while low < (middle := (low + high) / 2) < high:
            if _below(diagonal, beside, middle) >= len(diagonal) - i:
                high = middle
            else:
                low = middle
        found.append(high)
    return np.array(found)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one a row, by inverse iteration.

    A vector is kept at right angles to those of the eigenvalues in its cluster before it.
    """
    n, scale = len(diagonal), max(np.abs(values).max(), np.finfo(float).tiny)
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors, cluster = np.zeros((len(values), n)), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * scale:
            cluster = i
        # Off by a few roundings, and by other ones for equal eigenvalues, so it can be inverted.
        shifted = matrix - (value + (i - cluster + 1) * 4 * np.finfo(float).eps * scale) * np.eye(n)
        vector = np.random.default_rng(i).standard_normal(n)
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector -= vectors[cluster:i].T @ (vectors[cluster:i] @ vector)
            vector /= np.linalg.norm(vector)
        vectors[i] = vector
    return vectors


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit vectors, those that are zero left out.

    Each vector's largest entry is positive.
    """
    diagonal, beside, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(k, len(diagonal)))
    least = len(diagonal) * np.finfo(float).eps * max(values.max(initial=0), 0)
    values = values[values > least]
    if not len(values):
        return values, np.zeros((0, len(diagonal)))
    vectors = eigenvectors(diagonal, beside, values) @ q.T
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    return values, vectors * np.sign(largest)


def _matrices(batches, column: str, width: int):
    for batch in batches:
        values = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        yield from (values[i:i + ROWS] for i in range(0, len(values), ROWS))


def _summed(grid: DataFrame, width: int, kind: str, total: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``total`` of the grid vectors, summed over all of them. Each task sends one sum a cell."""
    def sums(batches):
        found = [total(rows) for rows in _matrices(batches, "x", width)]
        if found:
            cells = np.sum(found, axis=0).ravel()
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "value": cells})

    cells = (grid.select("x").mapInArrow(sums, f"cell long, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    return cells["value"].to_numpy()


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is whole, with its grid vector ``x``, an array of long.

    Rows go whose vector is null, empty or holds null or non-finite entries. Vectors of another
    length than the widest one raise an error when they are read.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    # The filter is part of the column, so no entry is converted before it is known to be finite.
    grid = F.when(usable & (F.size(column) > 0),
                  F.transform(column, lambda c: F.floor(c.cast("double") * GRID).cast("long")))
    return vectors.withColumn("x", grid).where("x is not null")


def fit(grid: DataFrame, k: int) -> tuple[Whitening | None, float]:
    """The whitening by the ``k`` leading components of the distinct grid vectors ``x``, and by how
    much the covariance of the whitened vectors is off the identity at most.

    None if there are no vectors.
    """
    distinct = stored(grid.select("x").distinct(), "grid_vectors")
    n, width = distinct.agg(F.count("x"), F.max(F.size("x"))).first()
    if not n:
        return None, 0.0
    sums = _summed(distinct, width, "long", lambda x: x.sum(axis=0))
    centred = lambda x: x - sums / n
    covariance = _summed(distinct, width, "double", lambda x: centred(x).T @ centred(x)).reshape(width, width) / n
    variances, components = leading_components((covariance + covariance.T) / 2, k)
    whitening = Whitening(n, sums, components, variances, float(np.trace(covariance)))
    if not len(variances):
        return whitening, 0.0
    mean = _summed(distinct, width, "double", lambda x: whitening.project(x).sum(axis=0)) / n
    spread = lambda x: (whitening.project(x) - mean).T @ (whitening.project(x) - mean)
    whitened = _summed(distinct, width, "double", spread).reshape(len(variances), -1) / n
    return whitening, float(np.abs(whitened - np.eye(len(variances))).max())


def whiten(grid: DataFrame, whitening: Whitening) -> DataFrame:
    """The rows of :func:`on_grid` with ``whitened``, an array with one number for each component,
    and ``deviation``, the exact sum of (n * x - sums)^2 (null if it doesn't fit 64 bits)."""
    shared = grid.sparkSession.sparkContext.broadcast(whitening)
    width = len(whitening.sums)

    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def project(x: pa.Array) -> pa.Array:
        rows = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        whitened = shared.value.project(rows)
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(len(rows) + 1) * whitened.shape[1], pa.int32()), pa.array(whitened.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(shared.value.deviations(rows), pa.int64())],
                                          ["whitened", "deviation"])

    found = grid.withColumn("_found", project("x"))
    return found.select(*[c for c in grid.columns if c not in ("whitened", "deviation")], "_found.*")
