"""Near-duplicate documents by b-bit MinHash.

Of each minimum of the hashed shingles only ``BITS`` low bits are kept, which makes 32 bytes
a document.  Documents that share a band of whole minima are candidates.  Equal bits, less
those equal by chance, estimate how similar two of them are, and the estimate ties the
candidates into small families.  Within a family links are confirmed on the full sets of
shingles.  Both steps keep only enough links to connect what belongs together, never all
pairs, and deal a large bucket or family over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import ddl, id_and_text, record_batch
from quiver.operators.components import connected_components
from quiver.session import fresh_dir
from quiver.sources.tables import load_table

SHINGLE_WORDS = 4
LEAST_PERCENT = 80  # of the union that two linked sets share
BANDS, BAND_ROWS = 32, 4  # one pair in 20 million at the least similarity shares no band
BITS = 2
LEAST_ESTIMATE = 0.55  # six standard errors below the least similarity
CELL = 1000  # documents of a bucket or family that one step compares with as many others
MULTIPLIERS = np.random.default_rng(17).integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
HELD_WORDS = 1_000_000


class WordNumbers(dict):
    """A 64-bit number for each word, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word)
        return number


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * MIX
    return numbers ^ (numbers >> np.uint64(29))


def shingles(text: str, numbers: WordNumbers) -> np.ndarray:
    """The sorted hashes of the different shingles of ``text``; of all its words if there are fewer."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    of_words = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    found = np.full(count, size, np.uint64)
    for k in range(size):
        found = found * MIX + of_words[k : k + count]
    return np.unique(mixed(found))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 1024):
        np.minimum(least, np.multiply.outer(found[at : at + 1024], MULTIPLIERS).min(0), out=least)
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, side by side in 64-bit words."""
    bits = (mixed(least) & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return (bits << np.arange(0, 64, BITS, dtype=np.uint64)).sum(1, dtype=np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity of sets by their packed bits, corrected for bits that are equal by chance."""
    apart = a ^ b
    apart = (apart | (apart >> np.uint64(1))) & np.uint64(0x5555555555555555)  # one bit for each minimum that differs
    equal = 1 - np.bitwise_count(apart).sum(-1, dtype=np.int64) / len(MULTIPLIERS)
    by_chance = 0.5**BITS
    return (equal - by_chance) / (1 - by_chance)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest`` of the set of shingles, ``bands`` and ``bits`` of each row; null bands without words."""
    types = {"doc_id": "long", "n_shingles": "long", "digest": "binary", "bands": "array<long>", "bits": "binary"}
    weights = np.arange(3, 3 + 2 * BAND_ROWS, 2, dtype=np.uint64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text.as_py(), numbers)
                if not len(found):
                    rows.append((0, b"", None, None))
                    continue
                least = minima(found)
                bands = mixed((least.reshape(BANDS, BAND_ROWS) * weights).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                rows.append((len(found), xxhash.xxh3_128_digest(found), bands.view(np.int64), packed(least).tobytes()))
            if rows:
                columns = list(map(list, zip(*rows)))
                columns[2] = pa.array(columns[2], pa.list_(pa.int64()))
                yield record_batch(types, batch["doc_id"], *columns)

    return id_and_text(docs).mapInArrow(signed, ddl(types))


def dealt(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``a, b``: groups of more than ``CELL`` rows are cut into cells, and every two cells meet once."""
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "large-groups")
    large = rows.groupBy(group).count().where(F.col("count") > CELL)
    large.write.parquet(path)  # few rows, whose size Spark then knows
    cells = F.coalesce(F.ceil(F.col("count") / CELL), F.lit(1)).cast("int")
    cell, other = F.pmod(F.xxhash64("node"), cells).cast("int"), F.explode(F.sequence(F.lit(0), cells - 1))
    joined = rows.join(spark.read.schema(large.schema).parquet(path), group, "left")
    copies = joined.select(*rows.columns, cell.alias("_cell"), other.alias("_other"))
    return copies.select(*rows.columns, F.least("_cell", "_other").alias("a"), F.greatest("_cell", "_other").alias("b"))


def links(rows: DataFrame, group: str, connect: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``src, dst``: what ``connect`` finds in each cell; it gets whole cells and where each one starts and ends."""
    keys = [group, "a", "b"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            new = starts(batch)
            if len(new) > 1 or len(held) > 1 and not same(held[-2], batch):
                table = pa.Table.from_batches(held).combine_chunks()
                bounds = starts(table)
                yield linked(table, bounds)
                held = pa.Table.to_batches(table.slice(bounds[-1]))
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            yield linked(table, np.append(starts(table), len(table)))

    def starts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        values = np.stack([rows[k].to_numpy().astype(np.int64) for k in keys])
        return np.flatnonzero(np.append(True, (values[:, 1:] != values[:, :-1]).any(0))[: len(rows)])

    def same(before: pa.RecordBatch, after: pa.RecordBatch) -> bool:
        return all(before[k][len(before) - 1] == after[k][0] for k in keys)

    def linked(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        src, dst = connect(table, bounds)
        return record_batch({"src": "long", "dst": "long"}, pa.array(src, pa.int64()), pa.array(dst, pa.int64()))

    cells = dealt(rows, group).repartition(*keys).sortWithinPartitions(*keys)
    return cells.mapInArrow(found, "src long, dst long").distinct()


def spanning(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``count`` items that any links connect; ``near`` says which of the others are linked to one."""
    rest, front = np.arange(count), []
    while len(rest):
        if not front:
            front, rest = [rest[0]], rest[1:]
            continue
        at = front.pop()
        linked = near(at, rest)
        front.extend(rest[linked])
        yield from ((at, other) for other in rest[linked])
        rest = rest[~linked]


def alike_by_estimate(table: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets between documents whose bits are close enough."""
    nodes, bits = table["node"].to_numpy(), prints(table)
    inside = np.ones(len(table), bool)
    inside[bounds[bounds < len(table)]] = False
    inside[bounds[-1] :] = False
    second = np.flatnonzero(inside)
    close = estimate(bits[second - 1], bits[second]) >= LEAST_ESTIMATE
    src, dst = [nodes[second[close] - 1]], [nodes[second[close]]]
    for k in np.unique(np.searchsorted(bounds, second[~close], "right")):  # buckets that neighbours alone don't connect
        a, b = bounds[k - 1], bounds[k]
        if b - a > 2:
            own = bits[a:b]
            found = np.array(list(spanning(b - a, lambda at, rest: estimate(own[at], own[rest]) >= LEAST_ESTIMATE)), np.int64)
            if len(found):
                src.append(nodes[a + found[:, 0]])
                dst.append(nodes[a + found[:, 1]])
    return np.concatenate(src), np.concatenate(dst)


def alike_by_sets(table: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within families between documents that share enough shingles."""
    nodes, bits = table["node"].to_numpy(), prints(table)
    lists = table["shingles"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    ends, values = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy().view(np.uint64)
    sizes, src, dst = np.diff(ends), [], []

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        at, rest = at + first, rest + first
        own, others = sizes[at], sizes[rest]
        linked = (100 * np.minimum(own, others) >= LEAST_PERCENT * np.maximum(own, others)) & (estimate(bits[at], bits[rest]) >= LEAST_ESTIMATE)
        chosen = rest[linked]
        if len(chosen):
            mine, theirs = values[ends[at] : ends[at + 1]], np.concatenate([values[ends[i] : ends[i + 1]] for i in chosen])
            places = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
            shared = np.add.reduceat(mine[places] == theirs, np.cumsum(np.append(0, sizes[chosen[:-1]])), dtype=np.int64)
            linked[linked] = 100 * shared >= LEAST_PERCENT * (own + sizes[chosen] - shared)
        return linked

    for first, after in zip(bounds, bounds[1:]):
        for a, b in spanning(after - first, near):
            src.append(nodes[first + a])
            dst.append(nodes[first + b])
    return np.array(src, np.int64), np.array(dst, np.int64)


def prints(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(table), -1)


def with_shingles(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``members`` with the hashes of their shingles, made anew from the texts of ``docs``."""
    types = {"node": "long", "family": "long", "bits": "binary", "shingles": "array<long>"}

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            sets = [shingles(text.as_py(), numbers) for text in batch["text"]]
            own = pa.array([xxhash.xxh3_128_digest(s) == d for s, d in zip(sets, batch["digest"].to_pylist())], pa.bool_())  # not of another row with this id
            lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield record_batch(types, batch["node"], batch["family"], batch["bits"], lists).filter(own)

    texts = id_and_text(docs).withColumnRenamed("doc_id", "node")
    return members.join(texts, "node").select("node", "family", "bits", "digest", "text").mapInArrow(made, ddl(types))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Which rows of ``docs`` are linked, directly or through others, by sharing most of their shingles.

    Shingles are runs of ``SHINGLE_WORDS`` words with A-Z lower-cased, all words where there
    are fewer.  Two sets are linked when they share ``LEAST_PERCENT`` of their union.  One row
    per document: ``doc_id``, ``n_shingles`` (different ones), ``component_id`` (the smallest
    ``doc_id`` reached) and ``kept`` (whether that is its own).

    Null texts and texts without words have no shingles and are linked with nothing.  Rows
    with the same ``doc_id`` are one document for others that reach them.  A row with a null
    id joins a document with the same shingles, if there is one; otherwise it has no
    component and is kept.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "minhash-signatures")
    signed = signatures(docs)
    signed.write.parquet(path)  # once, for the candidates and the result
    signed = spark.read.schema(signed.schema).parquet(path)
    sets = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    buckets = sets.where("node is not null").select("node", "bits", F.explode("bands").alias("band"))
    families = connected_components(links(buckets, "band", alike_by_estimate)).withColumnRenamed("component", "family")
    members = sets.select("node", "digest", "bits").join(families, "node")
    confirmed = links(with_shingles(members, docs), "family", alike_by_sets)
    parts = connected_components(confirmed)
    named = sets.select("digest", "node").join(parts, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-duplicates in the whole ``documents`` table."""
    return near_duplicate_groups(load_table(spark, folder, "documents"))
