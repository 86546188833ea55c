"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``MAX_BITS`` bits agree in at least three of
``BLOCKS`` blocks.  Every choice of three blocks is a bucket key of about 32 bits,
so a bucket holds close fingerprints and few others even among billions.  Within a
bucket the distances are checked, and only enough links to connect its members are
kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import map_texts, without
from quiver.operators.components import connected_components
from quiver.session import cut_lineage
from quiver.sources.tables import load_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCKS = MAX_BITS + 3
CELL = 1000  # fingerprints of a bucket that one step compares with as many others


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text``; 0 without any word."""
    found = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    k = min(words, len(found))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(found) - k + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of each row; null text counts as empty."""


    def signed(text: str) -> tuple[int]:
        found = fingerprint(text, words)
        return (found - (1 << 64) if found >> 63 else found,)

    return map_texts(docs, signed, {"fingerprint": "long"})


def block_masks(max_bits: int) -> list[int]:
    """Bit masks, as signed longs, of which close fingerprints agree on at least one."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return np.array([sum(c) for c in combinations(blocks, 3)], np.uint64).view(np.int64).tolist()


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links between close ``prints`` that connect all that any links between them connect."""
    src, dst, rest, front = [], [], np.unique(prints), []
    while len(rest) or front:
        if not front:
            front, rest = [rest[0]], rest[1:]
            continue
        at = front.pop()
        near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
        front.extend(found := rest[near])
        src.extend([int(at)] * len(found))
        dst.extend(found.tolist())
        rest = rest[~near]
    return src, dst


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst`` links that connect distinct fingerprints ``max_bits`` or fewer bits apart.

    A bucket of more than ``CELL`` fingerprints is dealt into cells, and each pair of
    cells is compared on its own, so no task holds a whole bucket.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("block", "mask")).select(
        "fingerprint", "block", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part")
    )
    sizes = keyed.groupBy("block", "part").count().where("count > 1")
    cells = F.ceil(F.col("count") / CELL).cast("int")
    cell = F.pmod(F.xxhash64("fingerprint"), cells).cast("int")
    dealt = (
        keyed.join(sizes, ["block", "part"])
        .select("block", "part", "fingerprint", cell.alias("cell"), F.explode(F.sequence(F.lit(0), cells - 1)).alias("other"))
        .select("block", "part", F.least("cell", "other").alias("a"), F.greatest("cell", "other").alias("b"), "fingerprint")
    )
    keys = ["block", "part", "a", "b"]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            yield links(rows, starts)
            held = rows.iloc[starts[-1] :] if len(starts) else rows
        if len(held):
            yield links(held, np.array([0, len(held)]))

    def links(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        found, src, dst = rows["fingerprint"].to_numpy(np.int64), [], []
        for a, b in zip(starts, starts[1:]):
            s, d = spanning_links(found[a:b], max_bits)
            src += s
            dst += d
        return pd.DataFrame({"src": src, "dst": dst}, dtype=np.int64)

    sorted_cells = dealt.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_cells.mapInPandas(linked, "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` of each row.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    a component is all that links connect, named by its smallest ``doc_id``.
    Texts without words have fingerprint zero and are linked like any other.  A row
    with a null id belongs to a component but cannot name it.
    """
    prints = cut_lineage(fingerprints(docs, words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    parts = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = cut_lineage(named)
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size"))
    of_print = named.join(ids, "component").select("fingerprint", "component_id", "component_size")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component_size"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without those near to one of a smaller ``doc_id``; one of each group stays."""
    return without(docs, near_duplicate_groups(docs).where("doc_id <> component_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-duplicates in the whole ``documents`` table."""
    return near_duplicate_groups(load_table(spark, folder, "documents"))
