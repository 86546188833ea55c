"""Hard negatives against all scores of small invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quiver.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (16, 64, 40), (37, 65, 91), (200, 3, 150)])
def test_product_is_exact(shape):
    rows, inner, cols = shape
    rng = np.random.default_rng(rows)
    a, b = rng.integers(-(10**6), 10**6, (rows, inner)), rng.integers(-(10**6), 10**6, (inner, cols))
    assert (hard_negatives.product(a, b) == a @ b).all()


def brute_force(rows):
    kept = {}
    for i, vector, label, _ in rows:
        if None in (i, vector, label) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        found = (label, [int(np.floor(256 * np.float64(np.float32(x)))) for x in vector])
        if sum(x * x for x in found[1]) < 2**55:
            kept[i] = min(found, kept.get(i, found))
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = []
    for anchor in (i for i in kept if i % 5 == 0):
        ranked = sorted((-score(anchor, i), i) for i in kept if i != anchor)
        for below, positive in [r for r in ranked if kept[r[1]][0] == kept[anchor][0]][:5]:
            others = [r for r in ranked if kept[r[1]][0] != kept[anchor][0] and 30 * -below <= -100 * r[0] <= 90 * -below]
            out += [(anchor, positive, k + 1, i, -below, -s) for k, (s, i) in enumerate(others[:10])]
    return sorted(out)


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 16)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 64)
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0.3, 0.5, 9).tolist(), int(rng.integers(3)), "clash") for i in range(240)]
    rows += [(240 + i, rows[10][1], i % 3, None) for i in range(60)]  # one vector many times: ties
    rows += [(300, None, 1, "x"), (305, [0.5] * 9, None, "x"), (None, [0.5] * 9, 1, "x"), (310, [0.5, None], 1, "x")]
    rows += [(315, [float("nan")] * 9, 1, "x"), (320, [float("inf")] * 9, 1, "x"), (325, [1e30] * 9, 1, "x")]
    rows += [(330, [], 1, "x"), (335, [0.9, 0.8], 2, "x"), (340, [0.0] * 9, 0, "x"), rows[20], (25, [0.1] * 9, 2, "x")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_an_empty_table_has_no_anchors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
