"""The two language models and the leak search over small invented texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from quiver.llm import benchmark_leaks, gru_lm


def sentences(rng, n):
    return " ".join(w for _ in range(n) for w in rng.choice([("the", "cat", "sat"), ("a", "dog", "ran"), ("it", "is", "so")]))


def test_language_model_beats_counts_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentences(rng, 40)) for i in range(120)] + [(200, None), (201, ""), (202, "Unseen É wörds"), (None, "the cat"), (5, "the")]
    scored = gru_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens(t))
    expected = sorted((repr(i), held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, round(base(t), 6)) for i, t in rows)
    assert sorted((repr(r[0]), *r[1:5], round(r[5], 6)) for r in scored) == expected
    new = [r for r in scored if r.held_out and r.n_tokens > 50]
    assert new and all(r.score > 0.7 * r.base_score for r in new)
    assert gru_lm.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_slopes_of_the_network_match_small_steps():
    rng = np.random.default_rng(0)
    size = gru_lm.CLASSES * gru_lm.CLASS_UNITS
    network = gru_lm.Network.fresh(rng.random(size) + 1)
    for name in ("classes", "units"):
        network.parts[name] = rng.normal(0, 0.3, network.parts[name].shape).astype(np.float32)
    given, wanted = rng.integers(0, size, (2, 4, 6))
    start = np.zeros((4, gru_lm.HIDDEN), np.float32)

    def mean():
        state, states = start, []
        for t in range(6):
            state, _ = network.step(state, given[:, t])
            states.append(state)
        return network.log_likelihood(np.concatenate(states), wanted.T.ravel())[0].astype(float).mean()

    for name, slopes in network._slopes(start, given, wanted)[1].items():
        weights = network.parts[name]
        place = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        old, found = weights[place], []
        for step in (0.01, -0.01):
            weights[place] = old + step
            found.append(mean())
        weights[place] = old
        assert (found[0] - found[1]) / 0.02 == pytest.approx(slopes[place], rel=0.02)


def test_the_network_reads_every_training_text(spark, monkeypatch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, sentences(rng, 3)) for i in range(4000)], "doc_id long, text string").repartition(3)
    read = spark.sparkContext.accumulator(0)
    whole = gru_lm.joined_units

    def counted(batches, lexicon):
        for units in whole(batches, lexicon):
            read.add(len(units))
            yield units

    monkeypatch.setattr(gru_lm, "joined_units", counted)
    monkeypatch.setattr(gru_lm, "FEWEST_STEPS", 1)
    gru_lm.train(docs, gru_lm.lexicon_of(gru_lm.word_counts(docs)))
    assert read.value == 4000 * 10


def edits(part, passage):
    """The fewest word edits between ``part`` and any stretch of ``passage``."""
    row = [0] * (len(passage) + 1)
    for word in part:
        new = [row[0] + 1]
        for k, other in enumerate(passage):
            new.append(min(new[-1] + 1, row[k + 1] + 1, row[k] + (word != other)))
        row = new
    return min(row)


def test_alignment_matches_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        part, passage = ([rng.choice("abcd") for _ in range(rng.randrange(1, n))] for n in (12, 90))
        assert benchmark_leaks.Part(" ".join(part)).distance(passage) == edits(part, passage)


def test_leaks_match_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n))
    items = [(i, text(rng.randrange(6, 40)), text(rng.randrange(1, 20))) for i in range(60)] + [(100, None, None), (None, "a b", "c")]
    rows = [(i, text(rng.randrange(1, 500))) for i in range(80)] + [(500, None), (501, "")]
    for i in range(120):
        k, q, a = rng.choice(items[:60])
        words = f"{q.upper()}, {a if i % 3 else ''}".split()
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = rng.choice(["other", "", "one more"])
        rows.append((1000 + i, f"{text(rng.randrange(200))} {' '.join(words)} {text(rng.randrange(200))}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, question string, answer string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}

    words_of, runs_of = benchmark_leaks.words_of, benchmark_leaks.shingles
    step = max(sum(len(words_of(x)) + len(words_of(x)) // 5 for x in item[1:]) for item in items[:60])

    def held(part, passage):
        runs = runs_of(part)
        size = len(next(iter(runs)))
        inside = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
        return len(runs & inside) >= 0.8 * len(runs) or edits(part, passage) * 5 <= len(part)

    expected = set()
    for i, t in rows:
        words = words_of(t)
        for at in range(0, max(1, len(words) - step), step):
            passage = words[at : at + 2 * step]
            near = [item for item in items[:60] if len(set(words_of(item[1])) - set(passage)) * 5 <= len(words_of(item[1]))]
            expected |= {(i, k) for k, q, a in near if held(words_of(q), passage) and held(words_of(a), passage)}
    assert got == expected and len(got) > 60


def test_items_with_a_changed_word_are_found(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {i: words(36) for i in range(200)}
    rows = []
    for i, item in items.items():
        changed = list(item)
        changed[rng.randrange(36)] = "changed"
        rows += [(i, " ".join(words(50) + changed + words(50))), (1000 + i, " ".join(words(150)))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark_leaks.halved(benchmark))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in items}


def test_without_items_nothing_leaks(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, question string, answer string")
    assert benchmark_leaks.find_leaks(docs, none).collect() == []
