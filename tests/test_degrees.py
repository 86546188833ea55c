"""Follower statistics on worked cases and properties."""

import random

from quiver.operators import degrees


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "follower_id long, followed_id long")


WORKED = [(2, 1), (3, 1), (4, 1), (1, 2), (3, 2), (3, 2), (5, 5), (1, 3)]


def test_counts_sorted_frequency_histogram(spark):
    counts = degrees.follower_count(edges(spark, WORKED))
    assert sorted(map(tuple, counts.collect())) == [(1, 3), (2, 3), (3, 1), (5, 1)]
    ordered = degrees.sorted_counts(counts).orderBy("position").collect()
    assert [(r.position, r.followers) for r in ordered] == [(1, 3), (2, 3), (3, 1), (4, 1)]
    freq = degrees.count_frequency(counts)
    assert sorted(map(tuple, freq.collect())) == [(1, 2), (3, 2)]
    hist = degrees.degree_histogram(counts).orderBy("bucket").collect()
    assert [tuple(r) for r in hist] == [(0, "1", 2), (1, "2-5", 2), (2, "6-25", 0), (3, "26-I", 0)]


def test_ranked_counts_break_ties_by_id(spark):
    counts = degrees.follower_count(edges(spark, WORKED))
    ranked = degrees.ranked_counts(counts).orderBy("position").collect()
    assert [tuple(r) for r in ranked] == [(1, 1, 3), (2, 2, 3), (3, 3, 1), (4, 5, 1)]


def test_histogram_bin_edges_and_weights(spark):
    freq = spark.createDataFrame(
        [(0, 1), (1, 2), (2, 4), (5, 8), (6, 16), (10, 32), (11, 64), (25, 128), (26, 256)], "followers long, users long"
    )
    hist = degrees.degree_histogram(freq, "followers", "users").orderBy("bucket").collect()
    assert [r.users for r in hist] == [3, 12, 240, 256]
    head = degrees.distribution_head(freq, "followers", 10)
    assert head.count() == 6


def test_histogram_of_nothing_has_four_zero_bins(spark):
    empty = spark.createDataFrame([], "followers long")
    assert [r.users for r in degrees.degree_histogram(empty).orderBy("bucket").collect()] == [0, 0, 0, 0]


def test_positions_are_a_permutation(spark):
    # Many equal counts: positions still run 1..n without gaps.
    df = spark.createDataFrame([(i, i % 3) for i in range(1000)], "followed_id long, followers long")
    got = degrees.sorted_counts(df).collect()
    assert sorted(r.position for r in got) == list(range(1, 1001))
    by_pos = [r.followers for r in sorted(got, key=lambda r: r.position)]
    assert by_pos == sorted(by_pos, reverse=True)


def test_counts_sum_to_edges(spark, sf001):
    from quiver.sources import load_edges

    e = load_edges(spark, sf001)
    counts = degrees.follower_count(e)
    assert counts.agg({"followers": "sum"}).first()[0] == e.count()
    hist = degrees.degree_histogram(counts)
    assert hist.agg({"users": "sum"}).first()[0] == counts.count()


def test_overtakings_match_all_pairs(spark):
    rng = random.Random(4)
    accounts = [(i, rng.choice([-3, 0, 1, 1, 1, 2, 7, 9, 2**40]), rng.choice([0, 1, 1, 2, 5, 8])) for i in range(200)]
    found = degrees.overtakings(spark.createDataFrame(accounts, "user_id long, exported long, actual long")).collect()
    passed = lambda a, b: b[1] < a[1] and b[2] > a[2]
    assert sorted(map(tuple, found)) == [
        (*a, sum(passed(a, b) for b in accounts), sum(passed(b, a) for b in accounts)) for a in accounts
    ]
    assert degrees.overtakings(spark.createDataFrame([], "user_id long, exported long, actual long")).collect() == []


def test_approx_quantiles_within_rank_error(spark, sf001):
    from quiver.sources import load_edges

    counts = degrees.follower_count(load_edges(spark, sf001))
    values = sorted(r.followers for r in counts.collect())
    n = len(values)
    for r in degrees.approx_quantiles(counts).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.followers]
        assert ranks, "quantile must be an actual count"
        assert min(abs(k - r.probability * n) for k in ranks) <= 0.01 * n + 1
