"""Sparse matrix products against worked cases and NumPy."""

import random

import numpy as np
import pytest

from quiver.operators import matrix, relational


def entries(spark, triples):
    return spark.createDataFrame(triples, "i long, j long, v long")


def cells(df):
    return sorted((r.i, r.j, r.v) for r in df.collect())


@pytest.mark.parametrize("strategy", ["outer", "grid"])
def test_worked_cases(spark, strategy):
    dense = entries(spark, [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4)])
    assert cells(matrix.matmul(dense, strategy=strategy)) == [(0, 0, 7), (0, 1, 10), (1, 0, 15), (1, 1, 22)]
    cancel = entries(spark, [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, -1)])
    assert cells(matrix.matmul(cancel, strategy=strategy)) == [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 2)]
    repeated = entries(spark, [(0, 0, 1), (0, 0, 2)])
    assert cells(matrix.matmul(repeated, strategy=strategy)) == [(0, 0, 9)]
    assert cells(matrix.matmul(entries(spark, [(0, 1, 5)]), strategy=strategy)) == []
    big = entries(spark, [(0, 0, 50000)])
    assert cells(matrix.matmul(big, strategy=strategy)) == [(0, 0, 2_500_000_000)]


def test_cap_boundary(spark):
    m = entries(spark, [(115000, 115000, 2), (115001, 115001, 3)])
    assert cells(matrix.matmul(m, max_index=115000)) == [(115000, 115000, 4)]


@pytest.mark.parametrize("shape", [(1, 1), (3, 5), (15, 15)])
def test_random_matches_numpy_any_grid(spark, shape):
    rnd = random.Random(7)
    triples = [(rnd.randint(0, 9), rnd.randint(0, 9), rnd.randint(-9, 9)) for _ in range(80)]
    triples += [(3, 3, 70000), (3, 3, 70000)]  # hot, repeated, large
    dense = np.zeros((10, 10), dtype=np.int64)
    for i, j, v in triples:
        dense[i, j] += v
    support = np.zeros((10, 10), dtype=bool)
    nz = np.zeros((10, 10), dtype=np.int64)
    for i, j, _ in triples:
        nz[i, j] = 1
    support = (nz @ nz) > 0
    expected = sorted((i, j, int((dense @ dense)[i, j])) for i in range(10) for j in range(10) if support[i, j])
    m = entries(spark, triples)
    assert cells(matrix.matmul(m, strategy="outer")) == expected
    assert cells(matrix.matmul(m, strategy="grid", rows=shape[0], cols=shape[1])) == expected


def test_partial_products_count(spark):
    m = entries(spark, [(0, 1, 2), (1, 2, 3), (1, 2, 3), (2, 0, 1)])
    got = sorted(tuple(r) for r in matrix.partial_products(m).collect())
    assert got == [(0, 1, 2, 6), (0, 1, 2, 6), (1, 2, 0, 3), (1, 2, 0, 3), (2, 0, 1, 2)]


def test_overflow_fails(spark):
    m = entries(spark, [(0, 0, 2**40)])
    with pytest.raises(Exception):
        matrix.matmul(m).collect()


def test_grid_join_equals_filtered_pairs(spark):
    rnd = random.Random(3)
    left = spark.createDataFrame([(k, rnd.randint(0, 50)) for k in range(40)], "a long, x long")
    right = spark.createDataFrame([(k, rnd.randint(0, 50)) for k in range(30)], "b long, y long")
    got = sorted(tuple(r) for r in relational.grid_join(left, right, left.x < right.y, 4, 3).collect())
    lrows, rrows = left.collect(), right.collect()
    expected = sorted((l.a, l.x, r.b, r.y) for l in lrows for r in rrows if l.x < r.y)
    assert got == expected


def test_band_join_matches_pairs(spark):
    rnd = random.Random(5)
    left = spark.createDataFrame([(k, round(rnd.uniform(-50, 50), 2)) for k in range(60)] + [(99, None)],
                                 "s long, sb double")
    right = spark.createDataFrame([(k, round(rnd.uniform(-50, 50), 2)) for k in range(50)], "c long, cb double")
    got = sorted(tuple(r)[::2] for r in relational.band_join(left, right, "sb", "cb", 10).collect())
    expected = sorted((l.s, r.c) for l in left.collect() for r in right.collect()
                      if l.sb is not None and abs(l.sb - r.cb) < 10)
    assert got == expected
