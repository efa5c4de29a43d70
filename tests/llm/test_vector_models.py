"""Clusters and whitened vectors against plain versions, on vectors made up here."""
import hashlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import centroids, whitening

NAN, INF = float("nan"), float("inf")
ODD = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [0.1, NAN, 0.2, 0.3]), (904, [0.1, INF, 0.2, 0.3]), (905, [0.1, None, 0.2, 0.3])]


def frame(spark, vectors):
    rows = [(i, [float(x) for x in v], "x", 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(i, v, None, 1) for i, v in ODD], "vec_id long, embedding array<float>, point string, x int")


def plain_clusters(points, centres, rounds):
    """K-means over lists of whole numbers, one pair at a time."""
    def place(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for p in points:
            groups.setdefault(place(p)[1], []).append(p)
        centres = [[sum(col) // len(groups[k]) for col in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    return [place(p) for p in points], centres


@pytest.mark.parametrize("kind", ["spread", "few different", "equal"])
def test_clusters_match_plain_k_means(spark, kind):
    draw = np.random.default_rng(4)
    vectors = {"spread": draw.normal(size=(120, 4)), "few different": draw.integers(-2, 3, (90, 4)) / 4, "equal": np.ones((30, 4))}[kind]
    points = centroids.whole_vectors(frame(spark, vectors), "vec_id", "embedding", length=4, scale=256)
    first = centroids.smallest_hashes(points, 7, seed=2)
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int).tolist()
    order = sorted(range(len(whole)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:7]
    assert first.tolist() == [whole[i] for i in order]
    want, centres = plain_clusters(whole, first.tolist(), 5)
    found = {r.id: r for r in centroids.clustered(points, first, 5).collect()}
    assert len(found) == len(whole)
    shares = Counter()
    for d, k in want:
        shares[k] += d
    for i, (distance, cluster) in enumerate(want):
        assert (found[i].cluster, found[i].distance, found[i].centroid) == (cluster, distance, centres[cluster])
        assert (found[i].cluster_inertia, found[i].inertia) == (shares[cluster], sum(shares.values()))


def test_bounds_never_exceed_distances():
    points = np.random.default_rng(5).integers(-1000, 1000, (200, 3))
    points[100:150, 1:] = 0  # on a line, where the bounds are tight
    pivots = centroids.Pivots(points[:40])
    bounds = pivots.bounds(pivots.distances(points), points[60:140])
    exact = ((points[:, None] - points[None, 60:140]) ** 2).sum(axis=2)
    assert (bounds <= exact).all() and (bounds > exact * 0.5).mean() > 0.1


def test_no_vectors_to_cluster(spark):
    points = centroids.whole_vectors(frame(spark, []), "vec_id", "embedding", length=4, scale=256)
    assert centroids.clustered(points, centroids.smallest_hashes(points, 7, seed=2), 5).collect() == []


@pytest.mark.parametrize("matrix", [np.eye(5), np.zeros((3, 3)), np.diag([4.0, 4, 2, 1, 1, 0]), np.ones((6, 6)), np.diag([3.0, 2, 1]),
                                    np.cov(np.random.default_rng(6).normal(size=(40, 300)) * np.logspace(0, -5, 40)[:, None])])
def test_components_solve_the_eigenvalue_problem(matrix):
    values, vectors = whitening.components(matrix, 4)
    size = max(1e-300, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-13 * size * len(matrix))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors_match_numpy(spark):
    vectors = np.random.default_rng(7).normal(size=(60, 4)) * [3, 2, 1, 0.5]
    vectors[50:] = vectors[3]  # copies count once
    found = whitening.whitened(frame(spark, vectors), most=3).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    different = np.unique(whole, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    want = (whole - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert sorted((r.id, r.component) for r in found) == [(i, c) for i in range(60) for c in (1, 2, 3)]
    table = np.zeros((60, 3))
    for r in found:
        table[r.id, r.component - 1] = r.whitened
        assert r.n == n == 50 and r.deviation == ((n * whole[r.id] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
    assert np.allclose(table * np.sign((table * want[:, :3]).sum(axis=0)), want[:, :3], atol=1e-9)


def test_deviation_beyond_a_long_is_null(spark):
    rows = spark.createDataFrame([(1, [0.0, 3e7]), (2, [1.0, 0.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.id: r.deviation for r in whitening.whitened(rows).collect()}[1] is None


def test_nothing_to_whiten(spark):
    assert whitening.whitened(frame(spark, [])).where("id < 900").count() == 0
    assert whitening.whitened(frame(spark, np.ones((5, 4)))).collect() == []
