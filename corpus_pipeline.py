"""Prepares a corpus for training: from raw documents to token ids.

Each stage works on all that the one before kept.  ``run`` writes every stage to the
shared folder and reads it again, so a lost executor repeats a stage, not the whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quiver.llm import benchmark_leaks, byte_bpe, chunk_dedup, ngram_quality, simhash_dedup
from quiver.session import fresh_dir
from quiver.sources.tables import load_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is usual for their language."""
    return ngram_quality.keep_accepted(docs, load_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return chunk_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    return benchmark_leaks.drop_leaks(docs, benchmark_leaks.halved(load_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    path = fresh_dir(spark, "token-ids")
    byte_bpe.encode(docs, ranks).write.parquet(path)  # else each task would hold one Python process to encode and one to decode
    encoded = byte_bpe.decode(spark.read.parquet(path), ranks)
    return encoded.select("doc_id", "ids", encoded["decoded"].cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
