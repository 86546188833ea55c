"""Exact and near deduplication against brute force over small invented texts."""

import hashlib
import random
from itertools import combinations

import numpy as np
import xxhash

from quiver.llm import chunk_dedup, simhash_dedup

SCHEMA = "doc_id long, text string, lang string, recipe string"


def invented(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 20, 200, 9000]))) for _ in range(25)]
    texts += [texts[3].upper(), texts[4], texts[4] + " ", None, "", " \t\n", "É", "é", "one two", "a" * 50_000, "A" * 50_000]
    for t in texts[5:15]:
        found = t.split()
        found[len(found) // 2] = "other"
        texts.append("  ".join(found))
    return [(i * 3, t, "en", "clash") for i, t in enumerate(texts)] + [(None, "only here", None, None), (6, texts[2], "en", "x")]


def test_exact_groups_match_brute_force(spark):
    rows = invented()
    lower = lambda t: (t or "").encode().lower()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(lower(t), []).append(i)
    expected = []
    for i, t, *_ in rows:
        ids = groups[lower(t)]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256(lower(t)).hexdigest()))
    found = chunk_dedup.duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(repr, (tuple(r)[:5] for r in found.collect()))) == sorted(map(repr, expected))


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = invented()
    kept = chunk_dedup.drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "recipe"]
    texts = [(r.text or "").encode().lower() for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(t or "").encode().lower() for _, t, *_ in rows})


def test_an_insertion_moves_few_cuts():
    data = np.random.default_rng(3).bytes(400_000)
    changed = data[:100_000] + b"inserted" + data[100_000:]

    def chunks(whole):
        ends = chunk_dedup.cut_points(whole)
        return [whole[a:b] for a, b in zip([0, *ends], ends)]

    assert len(chunks(data)) > 15
    assert len(set(chunks(data)) - set(chunks(changed))) <= 3
    assert b"".join(chunks(data)) == data


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= max_bits:
            parent[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_near_groups_match_brute_force(spark):
    rows = invented(2)
    prints = [brute_fingerprint(t) for _, t, *_ in rows]
    roots = brute_components(set(prints), 3)
    smallest = {}
    for (i, *_), p in zip(rows, prints):
        if i is not None:
            smallest[roots[p]] = min(i, smallest.get(roots[p], i))
    expected = [(i, f"{p:016x}", smallest.get(roots[p])) for (i, *_), p in zip(rows, prints)]
    found = simhash_dedup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, (tuple(r)[:3] for r in found))) == sorted(map(repr, expected))


def test_close_links_connect_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "CELL", 7)  # so that buckets are dealt into cells
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints)[:6]:
        for _ in range(30):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(base)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash_dedup.close_links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")).collect()
    unsigned = lambda p: p % (1 << 64)
    assert all((unsigned(r.src) ^ unsigned(r.dst)).bit_count() <= 3 for r in links)
    joined = {p: {p} for p in prints}
    for r in links:
        a, b = joined[unsigned(r.src)], joined[unsigned(r.dst)]
        if a is not b:
            a |= b
            for p in b:
                joined[p] = a
    roots = brute_components(prints, 3)
    assert {frozenset(s) for s in joined.values()} == {
        frozenset(p for p in prints if roots[p] == r) for r in set(roots.values())
    }


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert chunk_dedup.duplicate_groups(nothing).count() == 0
    assert simhash_dedup.near_duplicate_groups(nothing).count() == 0
    assert simhash_dedup.drop_near_copies(chunk_dedup.drop_exact_copies(nothing)).columns == nothing.columns
