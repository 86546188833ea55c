"""Spelling variants against all pairs of small invented vocabularies."""

import random
import re
from collections import Counter
from itertools import combinations

from quiver.llm import spelling_variants

SCHEMA = "doc_id long, text string, word string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_acceptor_finds_each_pair_once():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(90)} | {"", "aaaa", "aaaaa"})
    found = list(spelling_variants.Acceptor(words).one_edit_pairs())
    expected = {(a, b) for a, b in combinations(words, 2) if one_edit(a, b)}
    assert len(found) == len(expected)
    assert {tuple(sorted((words[i], words[j]))) for i, j in found} == expected


def expected_rows(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()), key=repr)


def test_variants_match_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉé", k=rng.randint(5, 8))) for _ in range(400)]
    texts = [" ".join(w for w in words for _ in range(int(rng.paretovariate(0.6)) % 4000)) for _ in range(4)]
    chain = ["letters"] * 3000 + ["lettersx"] * 500 + ["letterxx"] * 90 + ["etterxx"] * 6  # each the form of the next
    texts += [" ".join(chain), "LETTERS, letters' Ünïque×÷ " * 5, None, "", " 1 _ ", "日本語" * 9, "z" * 30_000 + " ", "short"]
    texts += [f"{'q' * 20_000}\n{'q' * 20_001}"] * 5
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "unnamed " * 5, None), (3, texts[3], None)]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = expected_rows([t for _, t, _ in rows])
    assert sorted(map(tuple, found), key=repr) == expected
    assert ("etterxx", "letterxx", "letters") in {r[:3] for r in expected}


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
