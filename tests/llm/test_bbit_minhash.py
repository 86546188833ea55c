"""Near-duplicates by MinHash against the similarities of all pairs of small invented texts."""

import random

import numpy as np

from quiver.llm import bbit_minhash

SCHEMA = "doc_id long, text string, node long, family string"


def shingle_set(text):
    words = (text or "").encode().lower().split()
    size = min(4, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def brute_force(rows):
    sets = [shingle_set(t) for _, t, *_ in rows]
    parts = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parts = [parts[i] if p == parts[j] else p for p in parts]
    first = {}
    for p, (i, *_) in zip(parts, rows):
        first[p] = min(first.get(p, i), i)
    return sorted((i, len(s), first[p], i == first[p]) for (i, *_), s, p in zip(rows, sets, parts))


def invented():
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A B  C", "É é", "x " * 9000, "x " * 50]
    for length in (6, 30, 80, 300, 5000):
        original = rng.choices(range(10_000), k=length)
        texts.append(" ".join(map(str, original)))
        for changes in range(1, 14):  # a family that drifts apart: some links hold only through others
            original = original.copy()
            original[rng.randrange(length)] = "other"
            texts.append(" ".join(map(str, original)))
    rng.shuffle(texts)
    return [(3 * i + 1, t, 5, "clash") for i, t in enumerate(texts)]


def test_components_match_brute_force(spark, monkeypatch):
    rows = invented()
    expected = brute_force(rows)
    found = bbit_minhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected
    monkeypatch.setattr(bbit_minhash, "CELL", 4)  # every family is now cut into cells
    found = bbit_minhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == expected


def test_repeated_and_null_ids(spark):
    text = "the same words in both of these rows"
    rows = [(4, text), (4, text), (9, text.upper()), (None, text), (None, "words of no other row at all"), (None, None), (2, None)]
    found = bbit_minhash.near_duplicate_groups(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()
    expected = [(4, 5, 4, True), (4, 5, 4, True), (9, 5, 4, False), (None, 5, 4, False), (None, 4, None, True), (None, 0, None, True), (2, 0, 2, True)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_an_empty_table_has_no_groups(spark):
    assert bbit_minhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_estimate_is_close_to_the_similarity():
    rng, errors = np.random.default_rng(3), []
    for share in np.linspace(0, 1, 40):
        both, own, other = (rng.integers(0, 1 << 63, n, np.uint64) for n in (int(1000 * share), *[int(1000 * (1 - share) / 2)] * 2))
        a, b = (bbit_minhash.packed(bbit_minhash.minima(np.append(both, x))) for x in (own, other))
        errors.append(float(bbit_minhash.estimate(a, b)) - len(both) / max(1, len(both) + len(own) + len(other)))
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.25
