"""Hard negatives for contrastive training, by exact integer products of embedding vectors.

Anchors and candidates are cut into tiles.  Every anchor tile meets every candidate tile
once, and the scores of their pairs are one Strassen product of 64-bit integers.  A task
keeps only the best rows of each anchor, in heaps that merge, so the scores themselves are
never written.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.texts import ddl, record_batch
from quiver.session import fresh_dir

POSITIVES = 5
NEGATIVES = 10
LEAST, MOST = 30, 90  # the range of a negative's score, in percent of the positive's
SCALE = 256
LONGEST = 2.0**56  # squared length of an integer vector up to which every score, times 100, fits 64 bits
ANCHOR_TILE, CANDIDATE_TILE = 512, 4096
LEAF = 16  # matrices this thin are multiplied directly
HELD_HEAPS = 100_000
LOW = np.iinfo(np.int64).min

PAIR = {"anchor_id": "long", "positive_id": "long", "positive_score": "long"}


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers by Strassen's seven products of quarters, with zero padding."""
    rows, inner, cols = *a.shape, b.shape[1]
    if min(rows, inner, cols) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, cols % 2)))
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    whole = np.zeros((2 * r, 2 * c), np.int64)
    c11, c12, c21, c22 = whole[:r, :c], whole[:r, c:], whole[r:, :c], whole[r:, c:]
    for left, right, added, taken in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        part = product(left, right)
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return whole[:rows, :cols]


class Heaps(dict):
    """The first ``size`` entries of each key; entries are tuples of which smaller ones come first."""

    def __init__(self, size: int):
        self.size = size

    def merge(self, key: tuple, found: list[tuple]) -> None:
        self[key] = heapq.nsmallest(self.size, [*self.get(key, ()), *found])

    def rows(self) -> Iterator[tuple]:
        return ((*key, *entry) for key, entries in self.items() for entry in entries)


class Tile:
    """One tile of vectors, sorted by their ids; shorter vectors are padded with zeros."""

    def __init__(self, rows: pa.StructArray):
        ids = rows.field("vec_id").to_numpy(zero_copy_only=False)
        order = np.argsort(ids)
        self.ids, self.labels = ids[order], rows.field("label").to_numpy(zero_copy_only=False)[order]
        vectors = rows.field("vector")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        self.vectors = np.zeros((len(ids), lengths.max()), np.int64)
        self.vectors[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        self.vectors = self.vectors[order]
        self.wanted = [rows.field("positives")[i].as_py() for i in order.tolist()]

    def scores(self, other: Tile) -> np.ndarray:
        width = max(self.vectors.shape[1], other.vectors.shape[1])
        a, b = (np.pad(t.vectors, ((0, 0), (0, width - t.vectors.shape[1]))) for t in (self, other))
        return product(a, b.T)


def nearest_alike(anchors: Tile, candidates: Tile, scores: np.ndarray, heaps: Heaps) -> None:
    """Adds the best candidates that share their anchor's label."""
    for i, (anchor, label) in enumerate(zip(anchors.ids.tolist(), anchors.labels.tolist())):
        alike = np.flatnonzero((candidates.labels == label) & (candidates.ids != anchor))
        best = alike[np.argsort(-scores[i, alike], kind="stable")[:POSITIVES]]
        heaps.merge((anchor,), list(zip((-scores[i, best]).tolist(), candidates.ids[best].tolist())))


def first_in_window(anchors: Tile, candidates: Tile, scores: np.ndarray, heaps: Heaps) -> None:
    """Adds, for each positive of an anchor, the best other candidates within its range of scores."""
    scores = np.where(anchors.labels[:, None] == candidates.labels, LOW, scores)
    order = np.argsort(-np.maximum(scores, LOW + 1), axis=1, kind="stable")
    for i, (anchor, positives) in enumerate(zip(anchors.ids.tolist(), anchors.wanted)):
        row = scores[i, order[i]]
        for score, positive in ((p["score"], p["vec_id"]) for p in positives):
            start = int(np.searchsorted(-np.maximum(row, LOW + 1), -(MOST * score // 100)))
            found = row[start : start + NEGATIVES]
            found = found[(found != LOW) & (100 * found >= LEAST * score)]
            ids = candidates.ids[order[i, start : start + len(found)]]
            if len(found):
                heaps.merge((anchor, positive, score), list(zip((-found).tolist(), ids.tolist())))


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector``: the rows that can be scored, each component as ``floor(scale * x)``."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    short = F.aggregate(x, F.lit(0.0), lambda total, c: total + (scale * F.abs(c) + 1) * (scale * F.abs(c) + 1)) < LONGEST
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable & short)
    vector = F.transform(x, lambda c: F.floor(scale * c).cast("long"))
    row = F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))
    return kept.select(F.col("vec_id").cast("long"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def tiled(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``rows`` in tiles of about ``size``, written once, and the number of tiles."""
    count = -(-max(1, rows.count()) // size)
    path = fresh_dir(rows.sparkSession, "vector-tiles")
    tiles = rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("tile"))
    tiles = tiles.agg(F.collect_list(F.struct("vec_id", "label", "vector", "positives")).alias("rows"))
    tiles.write.parquet(path)
    return rows.sparkSession.read.schema(tiles.schema).parquet(path), count


def over_tiles(
    anchors: tuple[DataFrame, int],
    candidates: tuple[DataFrame, int],
    keep: Callable[[Tile, Tile, np.ndarray, Heaps], None],
    size: int,
    keys: dict[str, str],
) -> DataFrame:
    """What ``keep`` takes from each pair of tiles: ``keys``, the negated ``score`` and ``vec_id``."""
    types = keys | {"below": "long", "vec_id": "long"}

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(size)
        for batch in batches:
            for ours, theirs in zip(batch["ours"], batch["theirs"]):
                first, second = Tile(ours.values), Tile(theirs.values)
                keep(first, second, first.scores(second), heaps)
                if len(heaps) > HELD_HEAPS:
                    yield from emitted(heaps)
        yield from emitted(heaps)

    def emitted(heaps: Heaps) -> Iterator[pa.RecordBatch]:
        rows = list(heaps.rows())
        if rows:
            yield record_batch(types, *map(list, zip(*rows)))
        heaps.clear()

    def copied(tiles: DataFrame, own: str, other: str, copies: int, name: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return tiles.select(F.col("tile").alias(own), F.col("rows").alias(name), every).repartition(tasks, "a", "b")

    spark = anchors[0].sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    pairs = copied(anchors[0], "a", "b", candidates[1], "ours").join(copied(candidates[0], "b", "a", anchors[1], "theirs"), ["a", "b"])
    return pairs.select("ours", "theirs").mapInArrow(kept, ddl(types))


def first_rows(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The first ``size`` rows of each key over all tasks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy("below", "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest negatives for each anchor of ``vectors`` and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id``.  A score is the inner product of two vectors whose components were scaled and
    rounded down to integers; higher scores come first, then smaller ids.  An anchor's
    positives are its first ``POSITIVES`` other rows of the same label.  For each of them the
    first ``NEGATIVES`` rows of other labels are returned that score between ``LEAST`` and
    ``MOST`` percent of it: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null id, label or vector, or a component that is null or not finite, take no
    part; nor do vectors so long that a score may not fit 64 bits.  Shorter vectors count as
    padded with zeros.  Of rows that share an id the one of the smallest label and vector
    counts.  An empty table has no anchors.
    """
    rows = integer_vectors(vectors).withColumn("positives", F.array().cast("array<struct<score: long, vec_id: long>>"))
    candidates = tiled(rows, CANDIDATE_TILE)
    anchors = candidates[0].select(F.inline("rows")).where(is_anchor)
    alike = over_tiles(tiled(anchors, ANCHOR_TILE), candidates, nearest_alike, POSITIVES, {"anchor_id": "long"})
    positives = (
        first_rows(alike, ["anchor_id"], POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct((-F.col("below")).alias("score"), "vec_id")).alias("positives"))
    )
    paired = tiled(anchors.drop("positives").join(positives, "vec_id"), ANCHOR_TILE)
    found = over_tiles(paired, candidates, first_in_window, NEGATIVES, PAIR)
    return first_rows(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", (-F.col("below")).alias("negative_score")
    )
