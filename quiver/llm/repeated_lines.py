"""Passages that repeat across documents, by hashes of their normalised text.

Three kinds of units are hashed: lines, sentences within them, and runs of ``RUN_WORDS``
words that begin wherever the words themselves say so.  Equal passages of ``PASSAGE_WORDS``
have such a run in common wherever they stand, and the runs of a longer one overlap.  So
a passage is found inside other text too; sentences and lines give it its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.texts import bound_batches, ddl, record_batch
from quiver.session import fresh_dir
from quiver.sources.tables import load_table

FEWEST_WORDS = 8  # shorter lines and sentences repeat by chance
PASSAGE_WORDS = 50  # what repeats at this length is found wherever it begins
RUN_WORDS = 26
HELD_WORDS = 1_000_000
SAMPLED = 64  # one document of so many is read first, to learn which units are very frequent
FREQUENT_TIMES, FREQUENT_UNITS = 100, 1000  # of those that occur so often there, so many are dealt over several tasks
SALTS = 64

SPACES = np.array([chr(c).isspace() for c in range(0x3002)])  # no white space comes later
STOPS = np.array([ord(c) for c in ".!?…。！？"], np.uint32)
CLOSERS = np.array([ord(c) for c in "\"')]}”’»"], np.uint32)


class WordNumbers(dict):
    """A 64-bit number for each word, the same in every task."""

    def __missing__(self, word: str) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word.encode())
        return number


def run_starts(numbers: np.ndarray) -> np.ndarray:
    """The first words of the runs to hash: of all that begin in a passage, the one of the smallest hash."""
    choices = PASSAGE_WORDS - RUN_WORDS + 1
    if len(numbers) < PASSAGE_WORDS:
        return np.zeros(0, np.int64)
    count = len(numbers) - RUN_WORDS + 1
    hashes = np.zeros(count, np.uint64)
    for k in range(RUN_WORDS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + count]
    hashes ^= hashes >> np.uint64(32)
    first = np.lib.stride_tricks.sliding_window_view(hashes, choices).argmin(1)
    return np.unique(first + np.arange(len(first)))


def units(text: str, fewest_words: int, numbers: WordNumbers) -> Iterator[tuple[int, int, int, bytes]]:
    """``start, end, words, digest`` of each unit; case and the kind of white space don't count.

    A sentence of fewer than ``fewest_words`` is hashed together with those after it in its line.
    """
    words = text.lower().split()
    if len(words) < fewest_words:
        return
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    edges = np.flatnonzero(np.diff(~SPACES[np.minimum(codes, len(SPACES) - 1)], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    last = codes[ends - 1]
    last = np.where(np.isin(last, CLOSERS), codes[np.maximum(ends - 2, 0)], last)
    line = np.searchsorted(np.flatnonzero(codes == 10), starts)
    lines = np.append(np.flatnonzero(np.diff(line, prepend=-1)), len(words))
    breaks = np.union1d(lines, np.flatnonzero(np.isin(last, STOPS)) + 1)
    line_ends = lines[np.searchsorted(lines, breaks[:-1], "right")]
    until = np.append(breaks, len(words) + 1)[np.searchsorted(breaks, breaks[:-1] + fewest_words)]
    whole = until <= line_ends
    runs = run_starts(np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words)))
    long = np.diff(lines) >= fewest_words
    first = np.concatenate([lines[:-1][long], breaks[:-1][whole], runs])
    after = np.concatenate([lines[1:][long], until[whole], runs + RUN_WORDS])
    spans = np.unique(first * (len(words) + 1) + after)
    first, after = np.divmod(spans, len(words) + 1)
    for a, b, start, end in zip(first.tolist(), after.tolist(), starts[first].tolist(), ends[after - 1].tolist()):
        yield start, end, b - a, xxhash.xxh3_128_digest(" ".join(words[a:b]).encode())


def text_key() -> Column:
    """What tells documents without an id apart: a hash of their text; null for all others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text"))


def unit_digests(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """One row for each unit of ``fewest_words`` or more: ``doc_id, text_key, start, end, words, digest``."""
    types = {"doc_id": "long", "text_key": "long", "start": "long", "end": "long", "words": "long", "digest": "binary"}

    def found_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            ids, keys, texts = batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]
            found = [(i, k, *unit) for i, k, text in zip(ids, keys, texts) for unit in units(text.as_py(), fewest_words, numbers)]
            if found:
                yield record_batch(types, *map(list, zip(*found)))

    bound_batches(docs.sparkSession)
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return texts.mapInArrow(found_units, ddl(types))


def frequent_digests(docs: DataFrame, fewest_words: int) -> list[bytes]:
    """Digests of very frequent units, by a sample.  They only decide which rows share a task."""
    sample = docs.where(F.pmod(F.xxhash64(F.lit("units"), "doc_id"), F.lit(SAMPLED)) == 0)
    counts = unit_digests(sample, fewest_words).groupBy("digest").count().where(F.col("count") >= FREQUENT_TIMES)
    return [bytes(r["digest"]) for r in counts.orderBy(F.desc("count"), "digest").limit(FREQUENT_UNITS).collect()]


def repeated_lines(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """The passages to remove from ``docs`` so that each stays once, in the smallest ``doc_id``.

    One row per removed line, sentence or run of words: ``doc_id``, ``start`` and ``end``
    (characters in the original text), ``words``, ``kept_doc_id`` and ``kept_start``,
    where its earliest occurrence is, and ``text_key``, which is null unless ``doc_id`` is.
    Rows of one passage may overlap.  A null id ranks after all others, and rows with null
    ids are documents of their own unless their texts are equal; null and empty texts have
    no passages.  Repeated rows of one id are one document and share what is removed.

    Every text is hashed once and every unit moves once.  A very frequent unit is dealt
    over ``SALTS`` groups, whose earliest occurrences are then compared.
    """
    spark, frequent = docs.sparkSession, frequent_digests(docs, fewest_words)
    is_frequent = F.col("digest").isin(frequent) if frequent else F.lit(False)
    salt = F.when(is_frequent, F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SALTS)) + 1).otherwise(0)
    rows = unit_digests(docs, fewest_words).withColumn("salt", salt.cast("int"))
    group = Window.partitionBy("digest", "salt").orderBy(F.asc_nulls_last("doc_id"), "text_key", "start")
    place = ["doc_id", "text_key", "start"]  # as single columns, or Spark would move them twice
    ranked = rows.select(
        "*", F.row_number().over(group).alias("number"),
        *[F.first(c).over(group).alias(f"kept_{c}") for c in place],
        *[F.lag(c).over(group).alias(f"before_{c}") for c in place],
    )
    repeated = reduce(and_, [F.col(c).eqNullSafe(F.col(f"before_{c}")) for c in place]) & (F.col("number") > 1)
    later = ranked.where(~repeated & ((F.col("number") > 1) | (F.col("salt") > 0))).drop("number", *[f"before_{c}" for c in place])
    if frequent:
        path = fresh_dir(spark, "repeated-units")
        later = later.withColumn("digest", F.when(F.col("salt") > 0, F.col("digest")))
        later.write.option("compression", "zstd").parquet(path)  # once, for the earliest places and the result
        later = spark.read.schema(later.schema).parquet(path)
        ranks = F.struct(F.col("kept_doc_id").isNull().alias("unnamed"), *[f"kept_{c}" for c in place])
        first = later.where("salt > 0").groupBy("digest").agg(F.min(ranks).alias("first"))  # a row for each frequent unit
        kept = [F.when(F.col("first").isNull(), F.col(f"kept_{c}")).otherwise(F.col(f"first.kept_{c}")).alias(f"kept_{c}") for c in place]
        later = later.join(F.broadcast(first), "digest", "left").select(*place, "end", "words", *kept)
        later = later.where(~reduce(and_, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in place]))
    return later.select("doc_id", "start", "end", "words", "kept_doc_id", "kept_start", "text_key")


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans``, which may overlap; a line that is left empty goes as a whole."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and (start <= joined[-1][1] or not text[joined[-1][1] : start].strip(" \t")):
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    kept, at = [], 0
    for start, end in joined:
        while text[end : end + 1] in (" ", "\t", "\r"):
            end += 1
        line = text.rfind("\n", 0, start) + 1
        if text[end : end + 1] in ("", "\n") and not text[line:start].strip():
            start, end = line, end + 1
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])


def with_spans(docs: DataFrame, removed: DataFrame, how: str) -> DataFrame:
    """``docs`` with the spans of ``removed`` cut out of ``text``, and these rows as ``_spans``."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = ((t.as_py(), s.as_py()) for t, s in zip(texts, spans))
        return pa.array([cut(t, [(x["start"], x["end"]) for x in s]) if t and s else t for t, s in pairs], pa.string())

    span = F.struct("start", "end", "words", "kept_doc_id", "kept_start")
    spans = removed.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_of")).agg(F.collect_list(span).alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_key").eqNullSafe(F.col("_of"))
    joined = docs.withColumn("_key", text_key()).join(spans, same, how)
    return joined.withColumn("text", rest("text", F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))))


def remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the spans of ``removed`` cut out of ``text``; the other columns stay."""
    return with_spans(docs, removed, "left").select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from the whole ``documents`` table, and what that leaves.

    The rows of ``repeated_lines`` with ``cleaned_length`` (characters) and ``cleaned_sha256``
    of their document's text without all of its repeated passages.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = with_spans(docs, repeated_lines(docs), "inner")
    return cleaned.select(
        "doc_id", F.inline("_spans"), F.length("text").alias("cleaned_length"), F.sha2("text", 256).alias("cleaned_sha256")
    )
