"""k-means steps against a NumPy implementation of the same rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import kmeans
from tickwise.plans import kmeans as kmeans_plans
from tickwise.plans.tables import initial_centroids, instances
from tickwise.sources.centroids import seed_centroids


@pytest.fixture(scope="module")
def points(spark, small_dir):
    return kmeans.instance_features(instances(spark, small_dir)).cache()


@pytest.fixture(scope="module")
def matrix(points):
    return np.array([[r.duration, r.cpu_avg, r.mem_avg] for r in points.collect()])


@pytest.fixture(scope="module")
def seeds(spark, small_dir):
    return seed_centroids(initial_centroids(spark, small_dir), "k4")


def nearest(x, centres):
    d = np.sqrt(((x[:, None, :] - np.asarray(centres)[None, :, :]) ** 2).sum(axis=2))
    return d.argmin(axis=1), d.min(axis=1)


def numpy_fit(x, seeds, steps, w=1.0, tol=None):
    c = np.asarray(seeds, dtype=float)
    out = []
    for _ in range(steps):
        ids, _ = nearest(x, c)
        new = c.copy()
        counts = []
        for k in range(len(c)):
            members = x[ids == k]
            counts.append(len(members))
            if len(members):
                new[k] = (members.sum(axis=0) + w * c[k]) / (len(members) + w)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        out.append((new, counts, shift))
        c = new
        if tol is not None and shift <= tol:
            break
    return out


@pytest.mark.parametrize("w", [1.0, 0.0])
def test_ten_steps(points, matrix, seeds, w):
    history = kmeans.kmeans_fit(points, seeds, iterations=10, anchor_weight=w)
    expected = numpy_fit(matrix, seeds, 10, w)
    for it, (centres, counts, _) in zip(history, expected):
        assert it.counts == counts
        assert np.allclose(it.centroids, centres, rtol=1e-9)


def test_converged(spark, small_dir, matrix, seeds):
    got = {r.cluster_id: r for r in kmeans_plans.kmeans_converged(spark, small_dir).collect()}
    expected = numpy_fit(matrix, seeds, 100, 1.0, tol=1e-6)
    centres, counts, _ = expected[-1]
    assert {r.steps_run for r in got.values()} == {len(expected)}
    for k in range(len(seeds)):
        assert got[k].point_count == counts[k]
        assert np.allclose([got[k].duration, got[k].cpu_avg, got[k].mem_avg], centres[k], rtol=1e-9)


def test_cost_history(spark, small_dir, matrix, seeds):
    rows = sorted(kmeans_plans.kmeans_cost_history(spark, small_dir).collect())
    expected = numpy_fit(matrix, seeds, 10)
    prev = np.asarray(seeds)
    for r, (centres, _, shift) in zip(rows, expected):
        _, d = nearest(matrix, centres)
        assert r.cost == pytest.approx((d**2).sum(), rel=1e-9)
        assert r.max_shift == pytest.approx(np.sqrt(((centres - prev) ** 2).sum(axis=1)).max(), rel=1e-9)
        prev = centres


def test_summary_and_assignments(spark, small_dir, matrix, seeds):
    final = numpy_fit(matrix, seeds, 10)[-1][0]
    ids, d = nearest(matrix, final)
    summary = {r.cluster_id: r for r in kmeans_plans.kmeans_cluster_summary(spark, small_dir).collect()}
    assert sorted(summary) == list(range(len(seeds)))
    for k, r in summary.items():
        members = matrix[ids == k]
        assert r.point_count == len(members)
        if len(members):
            assert r.mean_duration == pytest.approx(members[:, 0].mean(), rel=1e-9)
            assert r.sse == pytest.approx((d[ids == k] ** 2).sum(), rel=1e-9)
            assert r.max_distance == pytest.approx(d[ids == k].max(), rel=1e-9)
        else:
            assert r.mean_duration is None and r.sse == 0.0
    assigned = kmeans_plans.kmeans_assignments(spark, small_dir)
    counts = {r.cluster_id: r["count"] for r in assigned.groupBy("cluster_id").count().collect()}
    assert counts == {k: int((ids == k).sum()) for k in range(len(seeds)) if (ids == k).any()}


def test_far_seed_stays_and_same_seeds_tie(spark, small_dir, points):
    centroids = initial_centroids(spark, small_dir)
    far = seed_centroids(centroids, "k5_far")
    history = kmeans.kmeans_fit(points, far, iterations=3)
    assert history[-1].centroids[4] == far[4] and history[-1].counts[4] == 0
    same = seed_centroids(centroids, "k2_same")
    (it,) = kmeans.kmeans_fit(points, same, iterations=1)
    assert it.counts[1] == 0 and it.counts[0] == points.count()


def test_last_point_update(spark, points, seeds):
    ordered = points.withColumn("_pos", F.monotonically_increasing_id())
    rows = ordered.collect()
    (it,) = kmeans.kmeans_fit_last_point(ordered, seeds, iterations=1)
    x = np.array([[r.duration, r.cpu_avg, r.mem_avg] for r in rows])
    ids, _ = nearest(x, seeds)
    for k in range(len(seeds)):
        idx = np.where(ids == k)[0]
        if len(idx) == 0:
            assert it.centroids[k] == seeds[k]
        else:
            last = idx[np.argmax([rows[i]._pos for i in idx])]
            assert np.allclose(it.centroids[k], x[last] / (len(idx) + 1))
