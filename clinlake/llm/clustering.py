"""Exact k-means over whole numbers that looks at few centroids again: geometric drift tightening.

Every vector keeps a lower bound of its distance to all centroids but its own.  When centroids move, the
bound must be loosened by as much as any of them can have come nearer.  That is at most the way it moved, but
usually less: the vectors of a cluster lie in a sphere around its centroid, and seen from the middle of another
centroid's way, all of that sphere lies within an angle of the direction of the move.  In the plane through the way and the
sphere's centre the greatest gain is ``way * cos(angle)``, nothing if the centroid moves off.

A vector whose own centroid is nearer than its bound stays where it is.  The others are ambiguous: they are compared
with all centroids.  Distances between whole numbers are exact, so results equal those of a full comparison.

Vectors are stored in blocks, one row each, with their clusters and bounds.  What reaches the driver is one sum for each
centroid and entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.whitening import SCALE, scaled
from clinlake.session import checkpointed

BLOCK_BYTES = 4_000_000
EXACT = 1 << 20  # differences of smaller numbers have squares that doubles add up without error, up to 2048 entries
SURE = 1 + 1e-9  # bounds are doubles; this is far more than they can be off


class Centroids(NamedTuple):
    """Centroids of one round, and by how much bounds of the vectors of each cluster must be loosened since the last."""

    places: np.ndarray
    loosened: np.ndarray


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid; Python's integers step in for great numbers."""
    most = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if most >= EXACT or vectors.shape[1] > 2048:
        a, b = vectors.astype(object), centroids.astype(object)
        return np.stack([((a - c) ** 2).sum(axis=1) for c in b], axis=1)
    a, b = vectors.astype(float), centroids.astype(float)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any other centroid can have come nearer to one of its vectors.

    ``radius`` is the greatest distance of the cluster's vectors to their centroid ``before``.
    """
    moved = after - before
    way = np.sqrt((moved ** 2).sum(axis=1))
    middle = (before + after) / 2
    gain = np.zeros((len(before), len(before)))
    for j in np.flatnonzero(way > 0):
        to = before - middle[j]
        far = np.sqrt((to ** 2).sum(axis=1))
        outside = far > radius
        angle = np.arccos(np.clip(to[outside] @ moved[j] / (far[outside] * way[j]), -1, 1)) - np.arcsin(radius[outside] / far[outside])
        gain[:, j] = way[j]
        gain[outside, j] = way[j] * np.maximum(np.cos(np.clip(angle, 0, np.pi)), 0)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1, initial=0)


def assign(vectors: np.ndarray, cluster: np.ndarray, bound: np.ndarray, now: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """New clusters and bounds, squared distances, and how many vectors were ambiguous.  Clusters of -1 are unknown."""
    cluster, bound = cluster.copy(), bound - now.loosened[cluster]
    own = np.zeros(len(vectors), np.int64)
    ambiguous = cluster < 0
    known = np.flatnonzero(~ambiguous)
    if len(known):
        gap = vectors[known] - now.places[cluster[known]]
        if np.abs(gap).max(initial=0) >= 2 * EXACT:
            gap = gap.astype(object)
        exact = (gap * gap).sum(axis=1)
        own = own.astype(exact.dtype)
        own[known] = exact
        ambiguous[known] = np.sqrt(exact.astype(float)) * SURE >= bound[known]
    scan = np.flatnonzero(ambiguous)
    if len(scan):
        distances = squared_distances(vectors[scan], now.places)
        nearest = distances.argmin(axis=1)  # the first of equal ones
        rows = np.arange(len(scan))
        own = own.astype(np.result_type(own, distances))
        own[scan], cluster[scan] = distances[rows, nearest], nearest
        others = distances.astype(float)
        others[rows, nearest] = np.inf
        bound[scan] = np.sqrt(others.min(axis=1)) / SURE
    return cluster, bound, own, len(scan)


STATE = ["ids", "vectors", "clusters", "bounds"]


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Ids and vectors (``x``) in blocks of bounded size, clusters unknown."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(1, BLOCK_BYTES // (8 * size))
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                x = np.asarray(part.column("x").flatten(), np.int64)
                yield _row(part.column("id"), x.astype(_narrowest(x)), np.full(part.num_rows, -1), np.zeros(part.num_rows))

    return rows.mapInArrow(pack, _state_schema(rows))


def _narrowest(x: np.ndarray) -> str:
    """The smallest integer type that holds all numbers."""
    return next(kind for kind in ("<i2", "<i4", "<i8") if np.iinfo(kind).min <= x.min(initial=0) and x.max(initial=0) <= np.iinfo(kind).max)


def _state_schema(rows: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)), *[T.StructField(c, T.BinaryType()) for c in STATE[1:]]])


def _row(ids: pa.Array, vectors: np.ndarray, clusters: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    packed = [pa.array([x.tobytes()], pa.binary()) for x in (vectors, clusters.astype("<i4"), bounds.astype("<f8"))]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *packed], STATE)


def _unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            vectors, clusters, bounds = (batch.column(c)[i].as_py() for c in STATE[1:])
            clusters = np.frombuffer(clusters, "<i4")
            width = len(vectors) // (size * max(len(clusters), 1))
            yield (batch.column("ids")[i].values, np.frombuffer(vectors, f"<i{width}").reshape(-1, size).astype(np.int64),
                   clusters, np.frombuffer(bounds, "<f8"))


def _step(state: DataFrame, now: Centroids, size: int) -> DataFrame:
    """The state after every vector went to its nearest centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, clusters, bounds in _unpacked(batches, size):
            clusters, bounds, _, _ = assign(vectors, clusters, bounds, now)
            yield _row(ids, vectors.astype(_narrowest(vectors)), clusters, bounds)

    return state.mapInArrow(run, state.schema)


def _members(state: DataFrame, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each cluster the number of its vectors, their sums, and the greatest distance to their centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, far = np.zeros((len(places), size + 1), np.int64), np.zeros(len(places))
        for _, vectors, clusters, _ in _unpacked(batches, size):
            order = np.argsort(clusters, kind="stable")
            present, first = np.unique(clusters[order], return_index=True)
            if len(present):
                sums[present, :size] += np.add.reduceat(vectors[order], first, axis=0)
                sums[present, size] += np.diff(np.append(first, len(order)))
                gap = (vectors - places[clusters]).astype(float)
                np.maximum.at(far, clusters, np.sqrt((gap ** 2).sum(axis=1)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(np.repeat(far, size + 1))], ["place", "value", "far"])

    rows = state.mapInArrow(add, "place long, value long, far double").groupBy("place").agg(
        F.sum("value").alias("value"), F.max("far").alias("far"))
    sums, far = np.zeros((len(places), size + 1), np.int64), np.zeros((len(places), size + 1))
    for row in rows.toLocalIterator():
        sums.flat[row.place], far.flat[row.place] = row.value, row.far
    return sums[:, size], sums[:, :size], far[:, 0]


def cluster_vectors(vectors: DataFrame, starts: DataFrame, rounds: int = 5, size: int = 64, id_column: str = "vec_id",
                    vector_column: str = "embedding", scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Id, ``cluster`` and squared ``distance`` of every row with a usable vector of ``size`` entries, and the centroids.

    Entries are multiplied by ``scale`` and rounded down; rows with a null, an entry that is null or not finite, or another
    number of entries are left out.  ``starts`` has the first centroids in its column ``x``, by its column ``number``.  Each round
    assigns every vector to its nearest centroid (the first of equal ones) and moves it to their mean, rounded down;
    one without vectors stays.  Then vectors are assigned once more.  Repeated rows are kept, other columns are dropped.
    A distance that does not fit a long is null.
    """
    rows = usable(vectors, size, id_column, vector_column, scale)
    places = np.array([row.x for row in starts.orderBy("number").select("x").toLocalIterator()], np.int64).reshape(-1, size)
    schema = T.StructType([rows.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not len(places):
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column), places
    state, now = _blocks(rows, size), Centroids(places, np.zeros(len(places)))
    for _ in range(rounds):
        state = checkpointed(_step(state, now, size))
        count, sums, radius = _members(state, now.places, size)
        filled = count > 0
        places = now.places.copy()
        places[filled] = sums[filled] // count[filled, None]
        now = Centroids(places, loosening(now.places.astype(float), places.astype(float), radius * SURE) * SURE)
    last = now

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own, clusters, bounds in _unpacked(batches, size):
            clusters, _, distances, _ = assign(own, clusters, bounds, last)
            fits = distances < 1 << 63 if distances.dtype == object else np.ones(len(distances), bool)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(clusters, pa.int32()), pa.array(np.where(fits, distances, 0).astype(np.int64), mask=~fits.astype(bool))],
                schema.names)

    return state.mapInArrow(finish, schema).withColumnRenamed("id", id_column), now.places


def usable(vectors: DataFrame, size: int = 64, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``id`` and ``x`` of the rows that ``cluster_vectors`` keeps."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    return scaled(rows, "vector", scale).where(F.size("x") == size).select("id", "x")


def hashed_starts(rows: DataFrame, number: int = 40, seed: str = "2") -> DataFrame:
    """``number`` and ``x`` of the rows of ``usable`` whose ids have the smallest SHA-256 after ``seed`` and a colon; null ids come last."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return rows.select(rank.alias("number"), "x").orderBy(F.col("number").asc_nulls_last(), "x").limit(number)
