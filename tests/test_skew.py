"""The join that splits hot keys: same rows as a plain join, no key whole in one task."""

import pytest
from pyspark.sql import functions as F

from quiver.operators import graph, skew

LEFTS = {1: 1200, 2: 1, 3: 700, 4: 2, 5: 3}
RIGHTS = {1: 1, 2: 1200, 3: 600, 4: 2, 6: 3}


def side(spark, sizes, name):
    rows = [(key, n) for key, size in sizes.items() for n in range(size)] + [(None, 0)]
    return spark.createDataFrame(rows, f"k int, {name} int")


@pytest.mark.parametrize("grid", [None, (2, 3)])
@pytest.mark.parametrize("block_pairs", [5000, 100_000, 1 << 22])
def test_keys_hot_on_either_side_or_both_give_every_pair_once(spark, grid, block_pairs):
    joined = skew.balanced_join(side(spark, LEFTS, "a"), side(spark, RIGHTS, "b"), "k", grid, block_pairs)
    assert joined.columns == ["k", "a", "b"]
    found = joined.groupBy("k").agg(F.count("*"), F.count_distinct("a", "b")).collect()
    pairs = {k: LEFTS[k] * RIGHTS[k] for k in LEFTS.keys() & RIGHTS.keys()}
    assert {r[0]: (r[1], r[2]) for r in found} == {k: (n, n) for k, n in pairs.items()}


def test_the_grid_follows_the_work_of_each_key(spark):
    def shapes(grid=None, block_pairs=1000):
        blocks = skew.block_counts(side(spark, LEFTS, "a"), side(spark, RIGHTS, "b"), "k", grid, block_pairs)
        return {k: (rows, cols) for k, rows, cols in blocks.collect()}

    assert shapes() == {1: (2, 1), 2: (1, 2), 3: (23, 19)}
    assert shapes(block_pairs=100_000) == {3: (3, 2)}  # keys with less work stay whole
    assert shapes((15, 15)) == {1: (15, 1), 2: (1, 15), 3: (23, 19)}


def test_the_pairs_of_a_hub_are_spread_in_cycle_counts(spark, monkeypatch):
    monkeypatch.setattr(skew.balanced_join, "__defaults__", (None, 2000))
    edges = spark.createDataFrame([(i, 0) for i in range(1, 301)] + [(0, i) for i in range(1, 301)], "follower_id long, followed_id long")
    tasks = graph.two_hop_paths(edges).where("mid = 0").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 300 * 300
    assert max(r["count"] for r in tasks) < 300 * 300 / 4
    assert graph.triangle_count_shuffle(edges.union(spark.createDataFrame([(1, 2)], edges.schema))).first().triangles == 1
