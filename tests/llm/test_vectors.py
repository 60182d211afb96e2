"""Whitening and clustering against numpy on small made-up vectors."""

import numpy as np
import pytest

from clinlake.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, cluster string"


def made_vectors(n: int, size: int, seed: int = 5) -> tuple[list[tuple], np.ndarray]:
    """Rows around a few centres with null, broken, short and repeated ones among them, and the whole numbers of the good ones."""
    rnd = np.random.default_rng(seed)
    values = (rnd.standard_normal((6, size))[rnd.integers(0, 6, n)] + 0.3 * rnd.standard_normal((n, size))).astype(np.float32)
    values[n // 2:] = values[0]  # half of all rows are copies
    rows = [(i, v.tolist(), "a", None) for i, v in enumerate(values)]
    broken = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    rows += [(n + i, v, "b", None) for i, v in enumerate(broken)] + [rows[1], (None, rows[2][1], "c", None)]
    return rows, np.floor(256 * np.vstack([values, values[1], values[2]]).astype(float)).astype(np.int64)


def test_whitened_components_equal_numpy(spark):
    rows, x = made_vectors(300, 12)
    found, model = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found.collect()
    assert len(got) == len(x) and model.n == len(fit) and model.identity_error < 1e-9
    np.testing.assert_allclose(model.eigenvalues, values[:-5:-1], rtol=1e-12)
    number = {None: 301} | {i: i for i in range(300)}
    for row in got:
        at = number[row.vec_id]
        np.testing.assert_allclose(np.abs(row.whitened), np.abs(want[at]), atol=1e-9)
        assert row.deviation == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(x[at], fit.sum(axis=0), strict=True))


def test_whitening_without_variance_or_rows(spark):
    none, model = whitening.whiten(spark.createDataFrame([(1, None, "", "")], SCHEMA))
    assert none.count() == 0 and model is None
    same, model = whitening.whiten(spark.createDataFrame([(1, [0.5, 2.0], "", ""), (2, [0.5, 2.0], "", "")], SCHEMA))
    assert [r.whitened for r in same.collect()] == [[], []] and model.n == 1
    line, model = whitening.whiten(spark.createDataFrame([(i, [i / 1.0, 2.0 * i], "", "") for i in range(9)], SCHEMA))
    assert {len(r.whitened) for r in line.collect()} == {1} and model.eigenvalues[0] == pytest.approx(model.trace)


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 5, 1, 1, 1], [9, 4, 3, 2, 1, 0, 0, 0], [1] * 8, [2, 0, 0, 0, 0, 0, 0, 0]])
def test_contour_finds_repeated_and_missing_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((8, 8)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = whitening.greatest_components((matrix + matrix.T) / 2, 4)
    want = [v for v in values if v > 0][:4]
    np.testing.assert_allclose(found, want, rtol=1e-12)
    np.testing.assert_allclose(vectors @ matrix @ vectors.T, np.diag(want), atol=1e-12)


def test_inertia_counts_eigenvalues_above_any_shift():
    rnd = np.random.default_rng(2)
    for size in (1, 2, 7, 20):
        matrix = rnd.standard_normal((size, size))
        matrix += matrix.T
        for shift in rnd.uniform(-9, 9, 20):
            assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def brute_clusters(x: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for number in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if number < rounds:
            centroids = np.array([x[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c
                                  for j, c in enumerate(centroids)])
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("scale", [256, 1 << 26])
def test_clusters_equal_full_comparison(spark, scale):
    rows, _ = made_vectors(400, 8)
    vectors = spark.createDataFrame(rows + [(999, [1.0], "short", None)], SCHEMA).repartition(3)
    kept = clustering.usable(vectors, 8, scale=scale)
    starts = clustering.hashed_starts(kept, 9).cache()
    found, centroids = clustering.cluster_vectors(vectors, starts, 4, 8, scale=scale)
    x = np.array([r.x for r in kept.orderBy("id", "x").collect()])
    nearest, distances, places = brute_clusters(x, np.array([r.x for r in starts.orderBy("number").collect()]), 4)
    got = found.orderBy("vec_id").collect()
    assert centroids.tolist() == places.tolist()
    ids = [r.id for r in kept.orderBy("id", "x").collect()]
    assert sorted((str(i), c, d) for i, c, d in zip(ids, nearest, distances, strict=True)) == sorted((str(r[0]), r[1], r[2]) for r in got)


def test_ties_and_empty_clusters(spark):
    vectors = spark.createDataFrame([(i, [float(i % 2)], "", "") for i in range(6)], SCHEMA)
    starts = spark.createDataFrame([(0, [0]), (1, [0]), (2, [512]), (3, [9999])], "number long, x array<long>")
    found, centroids = clustering.cluster_vectors(vectors, starts, 2, 1)
    # Equal distances go to the first centroid; those without vectors stay where they were.
    want = brute_clusters(np.array([[0], [256]] * 3), np.array([[0], [0], [512], [9999]]), 2)[2]
    assert centroids.tolist() == want.tolist() and centroids[1].tolist() == [0] and centroids[3].tolist() == [9999]
    assert found.count() == 6
    empty, centroids = clustering.cluster_vectors(vectors.limit(0), starts.limit(0), 2, 1)
    assert empty.count() == 0 and len(centroids) == 0


def test_bounds_hold_for_every_vector_and_spare_comparisons():
    rnd = np.random.default_rng(4)
    centres = 4000 * rnd.standard_normal((12, 16))
    x = (centres[rnd.integers(0, 12, 3000)] + 300 * rnd.standard_normal((3000, 16))).astype(np.int64)
    now = clustering.Centroids(x[:12] + rnd.integers(-500, 500, (12, 16)), np.zeros(12))
    cluster, bound, _, scanned = clustering.assign(x, np.full(3000, -1), np.zeros(3000), now)
    assert scanned == 3000
    radius = np.array([np.sqrt(((x[cluster == j] - now.places[j]) ** 2).sum(axis=1).max(initial=0)) for j in range(12)])
    moved = now.places + rnd.integers(-200, 200, (12, 16))
    loosened = clustering.loosening(now.places.astype(float), moved.astype(float), radius)
    way = np.sqrt(((moved - now.places) ** 2).sum(axis=1))
    assert (loosened <= way.max() + 1e-9).all() and loosened.sum() < 12 * way.max()
    others = np.sqrt(((x[:, None] - moved) ** 2).sum(axis=2))
    others[np.arange(3000), cluster] = np.inf
    assert (bound - loosened[cluster] <= others.min(axis=1) + 1e-6).all()
    again, _, distances, scanned = clustering.assign(x, cluster, bound, clustering.Centroids(moved, loosened))
    assert scanned < 3000 and (distances == ((x[:, None] - moved) ** 2).sum(axis=2).min(axis=1)).all()
    assert (again == ((x[:, None] - moved) ** 2).sum(axis=2).argmin(axis=1)).all()
