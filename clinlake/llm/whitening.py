"""Whitened principal components of vectors, by contour integration (FEAST).

The covariance of all different vectors is summed in Spark; a vector of ``d`` entries makes ``d * d / 2`` numbers,
however many vectors there are.  Its greatest eigenvalues are then enclosed in an interval:

- Inertia counts (signs of the pivots of a shifted factorisation) say how many eigenvalues lie above a
  number, and bisection with them finds an interval that holds the wanted ones.
- Solves with the covariance shifted to points on a circle around the interval, summed with quadrature
  weights, project random vectors onto the eigenvectors inside.
- Rayleigh-Ritz extracts these from the projected space; the steps repeat until the residuals vanish.
- There must be as many as the inertia counts say; otherwise the space is enlarged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.session import checkpointed

SCALE = 256
NODES = 8  # points on the upper half of the circle
MOST_STEPS = 40
BLOCK = 4096  # vectors that are centred at a time
_PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by Sylvester's law of inertia.

    The pivots of the shifted matrix are single numbers or blocks of two with one positive eigenvalue each; the greatest
    entry left decides, so that no pivot is small.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        at = int(np.argmax(np.abs(rest.diagonal())))
        row, column = divmod(int(np.argmax(np.abs(rest))), len(rest))
        if rest[row, column] == 0:
            break  # what is left equals the shift exactly
        own = [at] if abs(rest[at, at]) >= _PIVOT * abs(rest[row, column]) else [row, column]
        above += 1 if len(own) == 2 else int(rest[at, at] > 0)
        others = np.delete(np.arange(len(rest)), own)
        side = rest[np.ix_(others, own)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(own, own)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _bracket(matrix: np.ndarray, number: int, most: float) -> tuple[float, float]:
    """Bounds, within a fiftieth, of the eigenvalue with this number (from 1, falling); the lower one is 0 if it is tiny."""
    low, high = 0.0, most
    while high - low > 0.02 * high and high > 1e-12 * most:
        middle = (low + high) / 2 if low else high / 4
        low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
    return low, high


def greatest_components(covariance: np.ndarray, number: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as rows: at most ``number``, positive ones only."""
    size = len(covariance)
    most = 1.01 * float(np.abs(covariance).sum(axis=1).max(initial=0.0))  # no eigenvalue is greater
    number = min(number, size)
    # Rounding alone can make eigenvalues up to this size out of 0.
    tiny = 1e-13 * size * most
    if most > 0:
        number = min(number, eigenvalues_above(covariance, tiny))
    if most == 0 or number == 0:
        return np.zeros(0), np.zeros((0, size))
    low, high = max(0.98 * _bracket(covariance, number, most)[0], tiny), 1.02 * _bracket(covariance, 1, most)[1]
    inside = eigenvalues_above(covariance, low)
    middle, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (points + 1) / 2)
    width = min(size, 2 * inside + 8)
    space = np.random.default_rng(seed).standard_normal((size, width))
    for _ in range(MOST_STEPS):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights, strict=True):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - covariance, space)
            projected += weight / 2 * (radius * turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ covariance @ basis)
        space = basis @ mixed
        chosen = np.flatnonzero(values > low)[::-1]
        missing = np.abs(covariance @ space[:, chosen] - space[:, chosen] * values[chosen]).max(initial=0.0)
        if len(chosen) == inside and missing <= 1e-14 * size ** 0.5 * values[-1]:
            return values[chosen][:number], space[:, chosen[:number]].T
        if len(chosen) < inside and width < size:
            width = min(size, 2 * width)
            space = np.hstack([space, np.random.default_rng(seed + width).standard_normal((size, width - space.shape[1]))])
    if len(chosen) != inside:
        raise ArithmeticError(f"found {len(chosen)} of {inside} eigenvalues above {low}")
    return values[chosen][:number], space[:, chosen[:number]].T


class Whitening(NamedTuple):
    """What was learned: ``n`` different vectors, their sums, the components (rows) and their eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def scaled(vectors: DataFrame, vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """All columns and ``x``, the entries times ``scale`` rounded down, without rows that hold no such vector.

    A vector that is null or empty, or has an entry that is null, not finite or too great for a long, is left out.
    """
    entries = F.transform(vector_column, lambda c: F.floor(c.cast("double") * scale))
    usable = F.forall(vector_column, lambda c: c.isNotNull() & (F.abs(c.cast("double") * scale) < 2.0 ** 62))
    return vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & usable).withColumn("x", entries)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, size)


def _summed(vectors: DataFrame, values: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the small matrix that ``values`` makes of a block of them.

    Each task sends one row for each row of the matrix, and equal rows of all tasks are added up in parallel.
    """

    def rows(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            values = pa.array([total.tolist() for total in totals.values()], pa.list_(pa.int64() if kind == "long" else pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), values], ["place", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                found = values(batch.column("x").slice(at, BLOCK))
                total = found if total is None else total + found
        yield from rows({} if total is None else dict(enumerate(total)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, sums in zip(batch.column("place").to_pylist(), batch.column("sums"), strict=True):
                sums = np.asarray(sums.values)
                totals[place] = totals[place] + sums if place in totals else sums
        yield from rows(totals)

    schema = f"place int, sums array<{kind}>"
    found = vectors.select("x").mapInArrow(add, schema).repartition("place").mapInArrow(merge, schema)
    return np.array([row.sums for row in sorted(found.toLocalIterator(), key=lambda row: row.place)])


def fit(vectors: DataFrame, number: int = 4) -> Whitening | None:
    """Learn from every different ``x`` of ``vectors``, each once; None without vectors.

    All must have the same number of entries.  Components without variance are left out, so there may be fewer than ``number``.
    """
    distinct = checkpointed(vectors.select("x").distinct())
    widths = [row[0] for row in distinct.select(F.size("x")).distinct().limit(2).collect()]
    if not widths:
        return None
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(widths)}")
    size = widths[0]

    def sums(x: pa.Array) -> np.ndarray:
        return np.append(_matrix(x, size).sum(axis=0), len(x))[None]

    *totals, n = _summed(distinct, sums, "long")[0].tolist()
    mean = np.array([total / n for total in totals])

    def products(x: pa.Array) -> np.ndarray:
        centred = _matrix(x, size) - mean
        return centred.T @ centred

    covariance = _summed(distinct, products, "double") / n
    covariance = (covariance + covariance.T) / 2
    values, components = greatest_components(covariance, number)
    scaling = (components / np.sqrt(values)[:, None]).T

    def whitened(x: pa.Array) -> np.ndarray:
        white = (_matrix(x, size) - mean) @ scaling
        return np.vstack([white.sum(axis=0), white.T @ white])

    error = 0.0
    if len(values):
        means, *squares = _summed(distinct, whitened, "double") / n
        error = float(np.abs(squares - np.outer(means, means) - np.eye(len(values))).max())
    return Whitening(n, totals, components, values, float(np.trace(covariance)), error)


def whiten(vectors: DataFrame, number: int = 4, id_column: str = "vec_id", vector_column: str = "embedding",
           scale: int = SCALE) -> tuple[DataFrame, Whitening | None]:
    """Id, ``whitened`` (one number for each component) and ``deviation`` of every row with a usable vector, and the model.

    ``deviation`` is the exact sum of ``(n * x - sums) ** 2``, or null where that does not fit a long.  Rows as in ``scaled``;
    repeated rows are kept, other columns are dropped.  Without variance the lists are empty.
    """
    rows = scaled(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector", scale).select("id", "x")
    model = fit(rows, number)
    schema = T.StructType([rows.schema["id"], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    if model is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column), None
    n, sums, size = model.n, np.array(model.sums), len(model.sums)
    scaling = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                x = _matrix(part.column("x"), size)
                white = (x - sums / n) @ scaling
                rough = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
                exact = ((n * x - sums) ** 2).sum(axis=1)  # right modulo 2**64, so right wherever it fits
                bounds = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(exact, mask=rough > 9.2e18)], schema.names)

    return rows.mapInArrow(apply, schema).withColumnRenamed("id", id_column), model
