"""Benchmark decontamination: which documents hold test items.

Test items are indexed for BM25; every passage of every document is a query.  Terms
carry their highest weight within each block of items, so a block is scored only when
those weights could reach the lowest threshold in it (block-max WAND).  All items above
their threshold are then compared with the passage word by word: both the question and
the answer must be in it, up to a few changed, added or missing words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import ddl, id_and_text, record_batch, without
from quiver.sources.tables import load_table

SHINGLE_WORDS = 5
OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
SHARD_ITEMS = 2000  # items of an index that a task holds at once

find_words = re.compile(r"\w+").findall


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return find_words((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; fewer words are one run."""
    return {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


class Part:
    """The question or the answer of an item, ready to be looked for in passages."""

    def __init__(self, text: str):
        words = words_of(text)
        self.runs, self.size = shingles(words), len(words)
        self.edits = int((1 - OVERLAP) * self.size + 1e-9)  # so many words may differ
        self.places: dict[str, int] = {}  # one bit for each place of a word
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def share(self, passage: list[str], runs: dict[int, set[tuple[str, ...]]]) -> float:
        """How much of the part is in ``passage``: by its five-word runs or, if that is more, by alignment."""
        if not self.size:
            return 1.0
        found = sum(s in runs[len(s)] for s in self.runs) / len(self.runs)
        missing = sum(places.bit_count() for word, places in self.places.items() if (word,) not in runs[1])
        if found >= OVERLAP or missing > self.edits:
            return found
        return max(found, 1 - self.distance(passage) / self.size)

    def distance(self, passage: list[str]) -> int:
        """The fewest word edits between the part and any stretch of ``passage``.

        Myers' bit-vector method: a column of the alignment table is two integers, which
        mark where its distances rise and where they fall.
        """
        everything, last = (1 << self.size) - 1, 1 << (self.size - 1)
        rises, falls, now, least = everything, 0, self.size, self.size
        for word in passage:
            same = self.places.get(word, 0)
            diagonal = (((same & rises) + rises) ^ rises) | same | falls
            right_rises, right_falls = falls | ~(diagonal | rises) & everything, rises & diagonal
            now += bool(right_rises & last) - bool(right_falls & last)
            least = min(least, now)
            right_rises, right_falls = right_rises << 1 & everything, right_falls << 1 & everything
            rises, falls = right_falls | ~(diagonal | right_rises) & everything, right_rises & diagonal
        return least


class ItemIndex:
    """An inverted index of test items with the highest weight of each term in each block."""

    def __init__(self, items: list[tuple[int, str, str]], idf: dict[str, float], mean_words: float):
        items = sorted(items, key=lambda x: len(words_of(f"{x[1]} {x[2]}")))  # alike thresholds share a block
        self.items = [(i, Part(q), Part(a)) for i, q, a in items]
        texts = [words_of(f"{q} {a}") for _, q, a in items]
        self.terms = {t: k for k, t in enumerate(dict.fromkeys(t for words in texts for t in words))}
        self.longest = max((len(words) + q.edits + a.edits for words, (_, q, a) in zip(texts, self.items)), default=1)
        idf_of = [idf[t] for t in self.terms]
        size = -(-len(items) // BLOCK_ITEMS)
        self.weights = np.zeros((len(self.terms) + 1, size * BLOCK_ITEMS), np.float32)  # the last row: other words
        self.least = np.full(size * BLOCK_ITEMS, np.inf, np.float32)
        for k, words in enumerate(texts):
            found, times = np.unique([self.terms[t] for t in words], return_counts=True)
            scale = K1 * (1 - B + B * len(words) / mean_words)
            own = np.array([idf_of[t] for t in found]) * times * (K1 + 1) / (times + scale)
            self.weights[found, k] = own
            # a missing word is an edit and breaks a run at least, so a passage with the item lacks no more words than this
            lacking = sum(part.edits for part in self.items[k][1:])
            self.least[k] = np.sort(own)[: len(own) - lacking].sum() - 1e-3 if lacking < len(own) else 0
        self.block_weights = self.weights.reshape(len(self.weights), size, BLOCK_ITEMS).max(2)
        self.block_least = self.least.reshape(size, BLOCK_ITEMS).min(1)

    def retrieve(self, words: list[str]) -> Iterator[tuple[int, int, int, float]]:
        """``first word, end, item, score`` of every passage and item above the item's threshold.

        Passages are twice the longest item and overlap by half, so each occurrence
        of an item lies whole in one of them.
        """
        other, step = len(self.terms), self.longest
        ids = np.fromiter((self.terms.get(w, other) for w in words), np.int64, len(words))
        places = np.flatnonzero(ids != other)
        if not len(places):
            return
        starts = np.arange(0, max(1, len(words) - step), step)
        # each known word is in the passage that starts before it and in the one before that
        passage = np.concatenate([places // step, places // step - 1])
        term = np.concatenate([ids[places], ids[places]])
        right = (passage >= 0) & (passage < len(starts))
        pairs = np.unique(passage[right] * (other + 1) + term[right])
        passage, term = pairs // (other + 1), pairs % (other + 1)
        begins = np.flatnonzero(np.diff(passage, prepend=-1))
        bounds = np.add.reduceat(self.block_weights[term], begins) if len(pairs) else np.zeros((0, len(self.block_least)))
        for row, block in zip(*np.nonzero(bounds >= self.block_least)):
            end = begins[row + 1] if row + 1 < len(begins) else len(term)
            columns = slice(block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS)
            scores = self.weights[term[begins[row] : end], columns].sum(0)
            first = int(starts[passage[begins[row]]])
            for k in np.flatnonzero(scores >= self.least[columns]):
                yield first, first + 2 * step, int(block * BLOCK_ITEMS + k), float(scores[k])

    def leaks(self, text: str) -> dict[int, tuple[float, float, float, int]]:
        """For each item in ``text``: score, share of its question and answer, first word of the passage."""
        words, found = words_of(text), {}
        runs: dict[int, set[tuple[str, ...]]] = {}
        for first, end, k, score in self.retrieve(words):
            item, question, answer = self.items[k]
            if first not in runs:
                passage = words[first:end]
                runs = {first: {n: {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} for n in range(1, SHINGLE_WORDS + 1)}}
            shares = [part.share(words[first:end], runs[first]) for part in (question, answer)]
            if min(shares) >= OVERLAP and score > found.get(item, (0,))[0]:
                found[item] = (score, *shares, first)
        return found


def index_shards(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of about ``SHARD_ITEMS`` items each, with term weights over all ``items``."""

    @F.arrow_udf("array<string>")
    def terms(questions: pa.Array, answers: pa.Array) -> pa.Array:
        pairs = zip(questions.to_pylist(), answers.to_pylist())
        return pa.array([words_of(f"{q} {a}") for q, a in pairs], pa.list_(pa.string()))

    held = (
        items.select("item_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")])
        .where("item_id is not null")
        .distinct()
        .withColumn("terms", terms("question", "answer"))
        .where("size(terms) > 0")
    )
    total, mean_words = held.agg(F.count("*"), F.avg(F.size("terms"))).first()
    shards = -(-total // SHARD_ITEMS)
    dealt = held.withColumn("shard", F.pmod(F.xxhash64("item_id"), F.lit(max(1, shards))))
    counts = dealt.select("shard", F.explode(F.array_distinct("terms")).alias("term"))
    frequency = counts.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards"))
    for shard in range(shards):
        rows = dealt.where(F.col("shard") == shard).select("item_id", "question", "answer").collect()
        known = frequency.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("term", "n").collect()
        weights = {r["term"]: float(np.log(1 + (total - r["n"] + 0.5) / (r["n"] + 0.5))) for r in known}
        yield ItemIndex([tuple(r) for r in rows], weights, mean_words)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents of ``docs`` that hold one of ``items`` (``item_id, question, answer``).

    Returns one row per document and item: ``doc_id``, ``item_id``, ``score`` (BM25 of the
    best passage), the shares of the question and the answer found in it, and
    ``first_word`` of the passage.  A missing question or answer need not be found; items
    without an id or without any word, and null or empty texts, never match.
    """
    types = {"doc_id": "long", "item_id": "long", "score": "double"}
    types |= {"question_share": "double", "answer_share": "double", "first_word": "long"}
    found = docs.sparkSession.createDataFrame([], ddl(types))
    for index in index_shards(items):
        found = found.union(_leaks_of(docs, docs.sparkSession.sparkContext.broadcast(index), types))
    return found


def _leaks_of(docs: DataFrame, shared, types: dict[str, str]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            rows = [(i, k, *of) for i, text in zip(ids, texts) for k, of in shared.value.leaks(text.as_py()).items()]
            if rows:
                yield record_batch(types, *map(list, zip(*rows)))

    return id_and_text(docs).mapInArrow(search, ddl(types))


def halved(benchmark: DataFrame) -> DataFrame:
    """Items with one ``text`` only: its first half stands for the question, the rest for the answer."""
    words = F.split(F.trim("text"), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")
    return benchmark.select(
        F.col("item_id").cast("long"),
        F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
        F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"),
    )


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item."""
    return without(docs, find_leaks(docs, items))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return find_leaks(load_table(spark, folder, "documents"), halved(load_table(spark, folder, "benchmark")))
