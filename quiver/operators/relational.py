"""Sampling and grid-partitioned theta joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.functions.sampling import keyed_fraction_hit
from quiver.operators.skew import balanced_join

GRID_SEED = 42


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose ``key`` hashes into a ``fraction`` of the key space.

    The choice depends on the key alone (an MD5 threshold), so the sample is the
    same under any partitioning, on any rerun and after any executor loss.
    """
    return df.filter(keyed_fraction_hit(F.col(key), fraction, seed))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Row-level Bernoulli sampling inside each task; with ``seed=None`` every run
    draws afresh.  The chosen rows depend on the partitioning, so use
    :func:`keyed_sample` when the sample must be reproducible by key.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def _grid_place(df: DataFrame, n: int, seed: int) -> Column:
    """A deterministic grid band for each row: a hash of all its columns.

    Deterministic placement matters: a recomputed task must send every row to
    the same cells, or pairs would be lost or doubled.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(n)).cast("int")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    rows: int = 15,
    cols: int = 15,
    seed: int = GRID_SEED,
) -> DataFrame:
    """1-Bucket theta join (Okcan and Riedewald, SIGMOD 2011).

    The output space is a ``rows x cols`` grid.  Each left row picks one grid
    row by hash and is copied to all ``cols`` cells of it; each right row picks
    one grid column and is copied to all ``rows`` cells of it.  Every left/right
    pair therefore meets in exactly one cell, where ``condition`` is tested.
    Even a single hot key is spread over ``rows * cols`` tasks.

    Column names of the two sides must be distinct; ``condition`` refers to them
    by name.  Where it implies an equality, ``balanced_join`` copies far less.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"grid_join needs distinct column names; both sides have {sorted(clash)}")
    lrow = _grid_place(left, rows, seed)
    rcol = _grid_place(right, cols, seed + 1)
    lrep = (
        left.withColumn("_gl_r", lrow)
        .withColumn("_gl_c", F.explode(F.sequence(F.lit(0), F.lit(cols - 1))))
    )
    rrep = (
        right.withColumn("_gr_c", rcol)
        .withColumn("_gr_r", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    )
    keys = (F.col("_gl_r") == F.col("_gr_r")) & (F.col("_gl_c") == F.col("_gr_c"))
    joined = lrep.join(rrep, keys & condition, "inner")
    return joined.select(*left.columns, *right.columns)


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_value: str,
    right_value: str,
    width: float,
) -> DataFrame:
    """Pairs with ``|left_value - right_value| < width`` (strict).

    Values are cut into bands of ``width``; a matching pair lies in the same or
    an adjacent band, so each right row is offered to three bands and the join
    is an equality on the band followed by the exact test.  Crowded bands are split
    over tasks.  Null values match nothing.
    """
    lband = F.floor(F.col(left_value) / F.lit(width)).cast("bigint")
    rband = F.floor(F.col(right_value) / F.lit(width)).cast("bigint")
    lb = left.withColumn("_band", lband)
    rb = right.withColumn("_band", F.explode(F.array(rband - 1, rband, rband + 1)))
    close = F.abs(F.col(left_value) - F.col(right_value)) < F.lit(width)
    return balanced_join(lb, rb, "_band").where(close).select(*left.columns, *right.columns)
