"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own bytes say so, each chunk is replaced by a verified
identifier (its SHA-256), and documents are equal when their ordered lists of
identifiers are.  Texts are read once, where they are stored; only identifiers
are shuffled, so a document of any length moves as 32 bytes per chunk.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import ascii_lower, join_spread, map_texts
from quiver.sources.tables import load_table

SMALLEST_CHUNK = 256
CUT_BITS = 9  # one position in 2**9 is a cut, so chunks average about 750 bytes
WINDOW = 32  # bytes that decide about a cut

#: A random number for each byte value, fixed so that every task cuts alike.
BYTE_NUMBERS = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """The ends of the chunks of ``data``, the last one being its length.

    A rolling hash over ``WINDOW`` bytes picks the cuts, so an insertion changes
    only the chunks around it.  Chunks shorter than ``SMALLEST_CHUNK`` are not cut off.
    """
    if len(data) <= SMALLEST_CHUNK:
        return [len(data)]
    rolling, width = BYTE_NUMBERS[np.frombuffer(data, np.uint8)], 1
    while width < WINDOW:
        wider = rolling.copy()
        wider[width:] += rolling[:-width] * np.uint32(pow(31, width, 2**32))
        rolling, width = wider, width * 2
    marks = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1
    ends, last = [], 0
    while (k := np.searchsorted(marks, last + SMALLEST_CHUNK)) < len(marks):
        last = int(marks[k])
        ends.append(last)
    return ends if last == len(data) else [*ends, len(data)]


def recipe(text: str) -> tuple[list[bytes], str]:
    """The chunk identifiers of ``text`` in order, and the SHA-256 of all of it, A-Z lower-cased."""
    data = text.encode().lower()  # bytes.lower() changes A-Z only
    whole, ends = hashlib.sha256(data), cut_points(data)
    if len(ends) == 1:
        return [whole.digest()], whole.hexdigest()
    return [hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends)], whole.hexdigest()


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``recipe`` (ordered chunk identifiers) and ``text_sha256`` of each row."""
    return map_texts(docs, recipe, {"recipe": "array<binary>", "text_sha256": "string"})


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the group of texts equal to its own.

    Texts are equal when identical after lower-casing A-Z.  Returns ``doc_id``,
    ``keep_id`` (the largest id of the group), ``group_size``, ``kept``,
    ``text_sha256`` and ``n_chunks``.  A null text counts as empty.  A null id
    counts as smaller than all others, and such a row is kept only where its group has
    no id at all.  Repeated rows count each time and share their decision.
    """
    recipes = chunk_recipes(docs)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    joined = join_spread(recipes, groups.where("group_size > 1"), "recipe", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, that of the largest ``doc_id``; columns stay as they are."""
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    digest = F.sha2(ascii_lower(F.coalesce(docs["text"], F.lit(""))), 256)
    return (
        docs.select(F.struct(*docs.columns).alias("row"), docs["doc_id"].alias("row_id"), digest.alias("digest"))
        .join(kept, F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
        .dropDuplicates(["row_id", "digest"])
        .select("row.*")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts in the whole ``documents`` table."""
    return duplicate_groups(load_table(spark, folder, "documents"))
