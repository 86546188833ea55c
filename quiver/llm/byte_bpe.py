"""Byte-level BPE encoding and decoding with a shuffle of distinct words.

The split pattern cuts texts into words, and BPE merges bytes only inside a word, so
each distinct word needs encoding once.  Documents are handled in blocks: the
distinct words of every block go to the task that owns their hash, which encodes
each word once and sends its ids back to the block, where they are put in the order
of the words in the text.  Texts move once, compressed; no task needs a whole
vocabulary of words.
"""

from __future__ import annotations

import base64
import os
import pickle
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import ARROW, ddl, id_and_text, record_batch
from quiver.sources.tables import load_table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of the characters in PLAIN, on which both modules' classes agree.
PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
PLAIN = r"[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]*"

BLOCK_CHARS = 8_000_000
CACHED_WORDS = 500_000

split_any, split_plain, is_plain = regex.compile(SPLIT).findall, re.compile(PLAIN_SPLIT).findall, re.compile(PLAIN).fullmatch


def words_of(text: str) -> list[str]:
    """The matches of the split pattern, which together are the whole text."""
    return split_plain(text) if is_plain(text) else split_any(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """What encodes one word; kept by each Python worker."""
    return tiktoken.Encoding("word", pat_str="(?s).+", mergeable_ranks=pickle.loads(ranks), special_tokens={}).encode_ordinary


def _pack(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value), 3)


def _unpack(data: bytes) -> object:
    return pickle.loads(zstandard.decompress(data))


def _blocks(rows: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[int, list[int | None], list[str]]]:
    """Documents in blocks of about ``chars`` characters, named by a hash of what they hold."""
    for batch in rows:
        ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        cuts = np.flatnonzero(np.diff(ends // chars)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            name = xxhash.xxh64()
            for i, text in zip(ids[a:b], texts[a:b]):
                name.update(f"{i} {len(text)} ")
                name.update(text.encode())
            yield name.intdigest() - (1 << 63), ids[a:b], texts[a:b]


def encode(docs: DataFrame, ranks: dict[bytes, int], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids in order) of each row.

    A null text counts as empty and has no ids.  Text that looks like a special token
    is ordinary text.  Repeated rows and null ids are encoded like any other.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pickle.dumps(ranks))
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = id_and_text(docs)
    word_type = {"share": "int", "block": "long", "data": "binary"}
    block_type = {"block": "long", "is_text": "int", "data": "binary"}

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in _blocks(batches, block_chars):
            found: set[str] = set()
            for text in texts:
                found.update(words_of(text))
            dealt: list[list[str]] = [[] for _ in range(shares)]
            for word in sorted(found):
                dealt[xxhash.xxh32_intdigest(word) % shares].append(word)
            full = [i for i, words in enumerate(dealt) if words]
            yield record_batch(word_type, full, [block] * len(full), [_pack(dealt[i]) for i in full])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _encoder(shared.value), {}
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"].to_pylist()):
                words = _unpack(data)
                if len(known) > CACHED_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoder(word), "<u4").tobytes()
                yield record_batch(block_type, [block], [0], [_pack((words, [known[w] for w in words]))])

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts in _blocks(batches, block_chars):
            yield record_batch(block_type, [block], [1], [_pack((ids, texts))])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, now = _encoder(shared.value), {}, None
        for batch in batches:
            for block, is_text, held in zip(batch["block"].to_pylist(), batch["is_text"].to_pylist(), batch["data"]):
                if block != now:
                    known, now = {}, block
                first, second = _unpack(held.as_py())
                if not is_text:
                    known.update(zip(first, second))
                    continue
                found = []
                for text in second:
                    words = words_of(text)
                    try:
                        joined = b"".join(map(known.__getitem__, words))
                    except KeyError:  # rows came in another order when a lost task ran again
                        joined = b"".join(known.get(w) or np.array(encoder(w), "<u4").tobytes() for w in words)
                    found.append(np.frombuffer(joined, "<i4"))
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                values = pa.array(np.concatenate(found), ARROW["int"])
                yield record_batch(output, first, pa.ListArray.from_arrays(offsets, values))

    output = {"doc_id": "long", "ids": "array<int>"}
    words = rows.mapInArrow(distinct_words, ddl(word_type)).repartition("share")
    ids = words.mapInArrow(encode_words, ddl(block_type))
    texts = rows.mapInArrow(whole_texts, ddl(block_type))
    blocks = ids.union(texts).repartition("block").sortWithinPartitions("block", "is_text")
    return blocks.mapInArrow(reassemble, ddl(output))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes of its ``ids`` as column ``decoded``, in place of any of that name.

    Each id is looked up in the table of token bytes; an id that is not in it fails
    the job.  Null ``ids`` give no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        table, values, ends = shared.value.__getitem__, ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([b"".join(map(table, values[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())

    return encoded.withColumn("decoded", bytes_of(F.coalesce("ids", F.array().cast("array<int>"))))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """For each row the number of its tokens and digests of its ids and of the bytes they decode to."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table.

    ``tokenizers`` is the folder with ``byte_bpe_50k.tiktoken``, by default the one that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return round_trip(load_table(spark, folder, "documents"), ranks)
