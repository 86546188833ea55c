"""Seeding and k-means against worked cases and a plain NumPy version."""

import numpy as np
import pytest

from quiver.operators import clustering


def points(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "value double")


@pytest.mark.parametrize(
    "values,k,mode,seeds",
    [
        (list(range(1, 11)) + [3, 3, 7], 3, "spread", [1, 5, 9]),
        (range(1, 101), 4, "spread", [1, 33, 65, 97]),
        (range(1, 101), 4, "fixed", [1, 26, 51, 76]),
        (range(1, 31), 4, "fixed", [1, 26]),
        (range(1, 3), 4, "spread", [1, 2]),
        (range(1, 4), 3, "spread", [1, 2, 3]),
        ([5, 2, 9], 1, "spread", [2]),
    ],
)
def test_seeds(spark, values, k, mode, seeds):
    got = clustering.seed_centroids(points(spark, values), k, mode).orderBy("cluster").collect()
    assert [(r.cluster, r.centroid) for r in got] == list(enumerate(float(s) for s in seeds))


def test_seed_arguments_checked(spark):
    with pytest.raises(ValueError):
        clustering.seed_centroids(points(spark, [1, 2]), 0)
    with pytest.raises(ValueError):
        clustering.seed_centroids(points(spark, []), 3)


def numpy_kmeans(values, seeds, max_iter=10, epsilon=10.0):
    """Plain NumPy Lloyd iterations with the same stop rule, for comparison."""
    x = np.asarray(values, dtype=float)
    cents = np.array(sorted(set(seeds)), dtype=float)
    out, previous = [], 0.0
    for t in range(max_iter):
        d = np.abs(x[:, None] - cents[None, :])
        idx = d.argmin(axis=1)  # first minimum: the lower centroid on ties
        sse = float((d[np.arange(len(x)), idx] ** 2).sum())
        new = [x[idx == c].mean() if (idx == c).any() else cents[c] for c in range(len(cents))]
        out += [(t, c, float(new[c]), int((idx == c).sum()), sse) for c in range(len(cents))]
        if abs(sse - previous) < epsilon:
            break
        previous = sse
        cents = np.array(sorted(set(new)))
    return out


def close(a, b):
    return len(a) == len(b) and all(
        x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-6 and x[3] == y[3] and abs(x[4] - y[4]) < 1e-6 * max(1, y[4])
        for x, y in zip(a, b)
    )


def test_strict_threshold_continues_then_stops(spark):
    got = [tuple(r) for r in clustering.kmeans(points(spark, [1, 2, 3, 10, 11, 12]), [1, 12]).collect()]
    assert [r[4] for r in got] == [10.0, 10.0, 4.0, 4.0]
    assert [r[2] for r in got if r[0] == 1] == [2.0, 11.0]


def test_seeds_picked_from_the_distinct_points(spark):
    def pick(values):
        found = sorted(r["value"] for r in values.collect())
        assert found == [1, 2, 3, 10, 11, 12]
        return found[0], found[-1]

    values = points(spark, [1, 1, 2, 3, 10, 11, 12, 12])
    assert clustering.kmeans(values, pick).collect() == clustering.kmeans(values, [1, 12]).collect()


def test_tie_empty_cluster_marker_and_zero_sum(spark):
    one = [tuple(r) for r in clustering.kmeans(points(spark, [5]), [0, 10]).collect()]
    assert one[:2] == [(0, 0, 5.0, 1, 25.0), (0, 1, 10.0, 0, 25.0)]
    assert clustering.kmeans(points(spark, [-1, 3]), [0]).first().centroid == 1.0
    assert clustering.kmeans(points(spark, [-2, 2]), [5]).first().centroid == 0.0


def test_random_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(1, 6, 300), rng.integers(20, 40, 80), rng.integers(70, 90, 30), [500, 700]])
    seeds = [1, 30, 80, 500]
    got = [tuple(r) for r in clustering.kmeans(points(spark, values), seeds).orderBy("iteration", "cluster").collect()]
    assert close(got, numpy_kmeans(values, seeds))


def test_sse_never_rises(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(1, 300, 500)
    got = clustering.kmeans(points(spark, values), [1, 2, 3, 4]).collect()
    sses = [r.sse for r in sorted(got, key=lambda r: r.iteration) if r.cluster == 0]
    assert all(b <= a + 1e-9 for a, b in zip(sses, sses[1:]))


def test_assign_update_sse(spark):
    df = points(spark, [1, 2, 9, 10, 5.5])
    assigned = sorted(tuple(r) for r in clustering.assign_clusters(df, [10, 1]).collect())
    # 5.5 is equally far from 1 and 10: the lower centroid wins.
    assert assigned == [(1.0, 0, 1.0, 0.0), (2.0, 0, 1.0, 1.0), (5.5, 0, 1.0, 4.5), (9.0, 1, 10.0, 1.0),
                        (10.0, 1, 10.0, 0.0)]
    upd = [tuple(r) for r in clustering.update_step(df, [1, 10, 100]).orderBy("cluster").collect()]
    assert upd == [(0, 17.0 / 6, 3), (1, 9.5, 2), (2, 100.0, 0)]
    assert clustering.clustering_sse(df, [1, 10]).first().sse == pytest.approx(1 + 4.5**2 + 1)


def test_resume_runs(spark):
    saved = spark.createDataFrame(
        [("a", 0, 1.0), ("a", 1, 1.0), ("a", 1, 12.0), ("b", 9, 3.0), ("c", 0, 2.0), ("c", 0, 2.0)],
        "run_id string, iteration int, centroid double",
    )
    df = points(spark, [1, 2, 3, 10, 11, 12])
    got = clustering.resume_runs(df, saved).collect()
    runs = {r.run_id for r in got}
    assert runs == {"a", "c"}  # b already reached the last iteration
    a = sorted((r.iteration, r.cluster, r.centroid, r.size, r.sse) for r in got if r.run_id == "a")
    assert a == [(2, 0, 2.0, 3, 10.0), (2, 1, 11.0, 3, 10.0), (3, 0, 2.0, 3, 4.0), (3, 1, 11.0, 3, 4.0)]
    c = [r for r in got if r.run_id == "c"]
    assert min(r.iteration for r in c) == 1
