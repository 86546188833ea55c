"""Spelling variants of frequent words, by composing finite-state acceptors.

The vocabulary is all words that occur often enough.  Its minimised acceptor is composed
with a transducer that makes one edit and with the acceptor again; every accepted pair is
two words one edit apart.  One edit leaves the first or the second half of a word alone, so
the acceptor is cut by that half: each part starts in the state to which a shared half
leads and is composed on its own, in any task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, combinations, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.texts import ddl, id_and_text, record_batch
from quiver.session import cut_lineage

FEWEST_LETTERS = 6
FEWEST_TIMES = 5
TIMES_MORE = 5  # a word's form occurs so many times as often
HELD_WORDS = 400_000

#: Latin-1 bytes with A-Z lower-cased and a space for all but A-Z, a-z and 0xC0 to 0xFF.
LETTERS = bytes(c if chr(c).isascii() and chr(c).isalpha() or c >= 0xC0 else 32 for c in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    """The runs of letters up to U+00FF with A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and how often it occurs, ``n``, over all texts of ``docs``."""
    types = {"word": "string", "n": "long"}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield emitted(held)
        yield emitted(held)

    def emitted(held: Counter[bytes]) -> pa.RecordBatch:
        batch = record_batch(types, [w.decode("latin-1") for w in held], list(held.values()))
        held.clear()
        return batch

    return id_and_text(docs).mapInArrow(counted, ddl(types)).groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts ``words``, which must be sorted and distinct.

    ``arcs`` holds ``letter, target, skipped`` for each state; ``skipped`` counts the words
    that sort before those through the arc, so a path adds up to the place of its word.
    """

    def __init__(self, words: Iterable[str]):
        numbers: dict[tuple, int] = {}
        open_arcs: list[list] = [[]]
        ends, last = [False], ""

        def close(depth: int) -> int:
            while True:
                state = (ends.pop(), tuple(open_arcs.pop()))
                number = numbers.setdefault(state, len(numbers))
                if len(ends) == depth:
                    return number
                open_arcs[-1].append((last[len(ends) - 1], number))

        for word in words:
            shared = len(commonprefix([last, word]))
            if len(last) > shared:
                number = close(shared + 1)
                open_arcs[-1].append((last[shared], number))
            for _ in range(shared, len(word)):
                open_arcs.append([])
                ends.append(False)
            ends[-1], last = True, word
        self.start = close(0)
        self.ends = [end for end, _ in numbers]
        self.arcs, sizes = [], []
        for end, arcs in numbers:
            size, counted = int(end), []
            for letter, target in arcs:
                counted.append((letter, target, size))
                size += sizes[target]
            self.arcs.append(counted)
            sizes.append(size)
        self.shared: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def both(self, a: int, b: int) -> list[tuple[int, int]]:
        """The places, after ``a`` and after ``b``, of every ending that both states accept."""
        if (a, b) not in self.shared:
            found, front = [], [(a, b, 0, 0)]
            while front:
                p, q, i, j = front.pop()
                if self.ends[p] and self.ends[q]:
                    found.append((i, j))
                others = {letter: (target, skipped) for letter, target, skipped in self.arcs[q]}
                for letter, target, skipped in self.arcs[p]:
                    if letter in others:
                        front.append((target, others[letter][0], i + skipped, j + others[letter][1]))
            self.shared[a, b] = found
        return self.shared[a, b]

    def one_edit_pairs(self) -> Iterator[tuple[int, int]]:
        """The places of every two accepted words that one replaced or inserted letter sets apart, once."""
        front = [(self.start, 0)]
        while front:
            state, at = front.pop()
            arcs = self.arcs[state]
            front.extend((target, at + skipped) for _, target, skipped in arcs)
            for (_, a, before_a), (_, b, before_b) in combinations(arcs, 2):
                for i, j in self.both(a, b):
                    yield at + before_a + i, at + before_b + j
            for letter, longer, before in arcs:
                if self.ends[state] and self.ends[longer]:
                    yield at, at + before
                own = {x: (target, skipped) for x, target, skipped in arcs if x != letter}  # else the edit comes later
                for x, target, skipped in self.arcs[longer]:
                    if x in own:
                        for i, j in self.both(own[x][0], target):
                            yield at + own[x][1] + i, at + before + skipped + j


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` for words with others one edit away; ``best`` occurs most often.

    Two words meet by the half that their edit leaves alone, of a length that follows from
    the shorter one.  If both halves match, only the first one counts.
    """
    size, half = F.col("shorter"), F.floor(F.col("shorter") / 2).cast("int")
    keyed = (
        vocabulary.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("shorter"))
        .where(size >= FEWEST_LETTERS)
        .select("word", "n", "shorter", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
        .withColumn("part", F.when(F.col("first"), F.expr("left(word, shorter div 2)")).otherwise(F.right("word", size - half)))
    )
    keys = ["shorter", "first", "part"]
    types = {"word": "string", "n_near": "long", "near": "string", "near_n": "long"}

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(batch[c].to_pylist() for c in (*keys, "word", "n"))) for batch in batches)
        found: list[tuple] = []
        for (shorter, first, part), group in groupby(rows, itemgetter(0, 1, 2)):
            counts = {word: n for *_, word, n in group}
            if len(counts) > 1:
                found.extend(neighbours(counts, shorter, first, len(part)))
            if len(found) > 10_000:
                yield record_batch(types, *map(list, zip(*found)))
                found = []
        if found:
            yield record_batch(types, *map(list, zip(*found)))

    def neighbours(counts: dict[str, int], shorter: int, first: bool, cut: int) -> Iterator[tuple]:
        rests = {word[cut:] if first else word[:-cut][::-1]: word for word in counts}
        ordered = sorted(rests)
        near: dict[str, list] = {}
        for i, j in Acceptor(ordered).one_edit_pairs():
            a, b = rests[ordered[i]], rests[ordered[j]]
            if min(len(a), len(b)) == shorter and (first or a[: shorter // 2] != b[: shorter // 2]):
                near.setdefault(a, []).append((-counts[b], b))
                near.setdefault(b, []).append((-counts[a], a))
        for word, others in near.items():
            below, best = min(others)
            yield word, len(others), best, -below

    pairs = keyed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(composed, ddl(types))
    best = F.min(F.struct((-F.col("near_n")).alias("below"), "near"))
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root``: where following ``form`` ends, after ``steps`` steps at most; each join doubles them."""
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        found = cut_lineage(found)
        further = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        found = found.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return found


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Which frequent words of ``docs`` look like variants of a much more frequent one.

    One row for each word of at least ``FEWEST_LETTERS`` letters that occurs ``FEWEST_TIMES``
    or more: ``word``; ``form``, the most frequent word one edit away (ties: the first in
    code-point order), if it occurs ``TIMES_MORE`` times as often, else null; ``root``, where
    following forms ends, the word itself without a form; ``n``; ``n_near``, how many words
    are one edit away; ``form_n``.

    Null texts have no words and repeated rows count each time.  Only ``text`` is read.  An
    empty table gives no rows.
    """
    counts = word_counts(docs.select(F.lit(0).alias("doc_id"), "text"))
    vocabulary = cut_lineage(counts.where((F.length("word") >= FEWEST_LETTERS) & (F.col("n") >= FEWEST_TIMES)))
    known = F.when(-F.col("best.below") >= TIMES_MORE * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.below")).alias("form_n")))
    words = cut_lineage(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), known.alias("known")
        )
    ).select("word", "n", "n_near", "known.*")
    most = vocabulary.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    steps = int(math.log(max(1, most / FEWEST_TIMES), TIMES_MORE)) + 1  # as every form is so much more frequent
    ends = roots(words.where("form is not null"), steps)
    return words.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
