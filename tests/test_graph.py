"""Directed 3-cycle counts: worked cases and brute force on small graphs."""

import itertools
import random

import pytest

from quiver.operators import graph

CASES = {
    # name: (edges, paths, shuffle closed/tri, broadcast closed/tri, simple triangles)
    "cycle": ([(1, 2), (2, 3), (3, 1)], 3, (3, 1), (3, 1), 1),
    "transitive": ([(1, 2), (2, 3), (1, 3)], 1, (0, 0), (0, 0), 0),
    "both orientations": ([(1, 2), (2, 3), (3, 1), (2, 1), (3, 2), (1, 3)], 12, (6, 2), (6, 2), 2),
    "mutual pair": ([(1, 2), (2, 1)], 2, (0, 0), (0, 0), 0),
    "repeated edge": ([(1, 2)] * 4 + [(2, 3), (3, 1)], 9, (9, 3), (6, 2), 1),
    "self-loops": ([(1, 1), (2, 2), (3, 3)], 3, (3, 1), (3, 1), 0),
    "loop and pair": ([(1, 1), (1, 2), (2, 1)], 5, (4, 1), (4, 1), 0),
}


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "follower_id long, followed_id long")


@pytest.mark.parametrize("name", list(CASES))
def test_worked_cases(spark, name):
    pairs, paths, shuffle, bcast, simple = CASES[name]
    e = edges(spark, pairs)
    assert graph.two_hop_paths(e).count() == paths
    assert tuple(graph.triangle_count_shuffle(e, None).first()) == shuffle
    assert tuple(graph.triangle_count_broadcast(e, None).first()) == bcast
    assert graph.triangle_count_simple(e, None).first().triangles == simple
    assert graph.closed_paths(e).count() == shuffle[0]
    assert graph.closed_paths_broadcast(e).count() == bcast[0]


def test_cap_is_strict(spark):
    e = edges(spark, [(1, 2), (2, 3), (3, 1)])
    assert graph.triangle_count_shuffle(e, 3).first().triangles == 0
    assert graph.triangle_count_shuffle(e, 4).first().triangles == 1


def brute(pairs):
    """Expected counts by direct enumeration over edge rows."""
    bag = list(pairs)
    present = set(bag)
    shuffle = sum(1 for (a, b), (b2, c) in itertools.product(bag, bag) if b == b2 and (c, a) in present)
    distinct = set(bag)
    broadcast = sum(
        1 for (a, b) in bag for c in {y for (x, y) in distinct if x == b} if (c, a) in distinct
    )
    simple_set = {(a, b) for (a, b) in distinct if a != b}
    simple = sum(
        1 for (a, b) in simple_set for (b2, c) in simple_set if b == b2 and (c, a) in simple_set
    )
    return shuffle, broadcast, simple


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_bags_match_enumeration(spark, seed):
    rnd = random.Random(seed)
    # a small dense bag with repeats, self-loops and a hub
    pairs = [(rnd.randint(0, 7), rnd.randint(0, 7)) for _ in range(60)] + [(k, 0) for k in range(8)] * 2
    e = edges(spark, pairs)
    shuffle, broadcast, simple = brute(pairs)
    assert graph.triangle_count_shuffle(e, None).first().closed_paths == shuffle
    assert graph.triangle_count_broadcast(e, None).first().closed_paths == broadcast
    assert graph.triangle_count_simple(e, None).first().closed_paths == simple
    assert graph.closed_paths(e).count() == shuffle
    assert graph.closed_paths_broadcast(e).count() == broadcast


def test_comparison_order_law(spark, sf001):
    from quiver.sources import load_edges

    row = graph.triangle_count_comparison(load_edges(spark, sf001), 20_000).first()
    assert row.simple_triangles <= row.broadcast_triangles <= row.shuffle_triangles


def test_tagged_union_keeps_every_row(spark):
    a = edges(spark, [(1, 2), (1, 2)])
    b = edges(spark, [(3, 4)])
    out = graph.tagged_union({"table": a, "text": b})
    assert sorted(map(tuple, out.collect())) == [(1, 2, "table"), (1, 2, "table"), (3, 4, "text")]
