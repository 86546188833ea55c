"""Equi-join that splits hot keys of either side across tasks.

An equi-join sends every row of a key to one task, so a key that carries a large share
of the pairs (a followed account with a tenth of all follows, a dense matrix column)
makes one task do that share alone.  Adaptive execution does not help: it goes by the
bytes a task reads, not by the pairs it makes.  So the pairs of each key are counted
first; their sum gives the number of tasks.  Where no key has more than ``BLOCK_PAIRS``
each row is shuffled by its key, as in a plain join.  Otherwise the
pairs of a hot key form a rectangle of left rows by right rows, which is cut into blocks;
each row is copied once for every block of the other side, and every pair meets once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.session import fresh_dir

BLOCK_PAIRS = 1 << 20  # about a second of one task
MOST_TASKS = 100_000  # more would only burden the scheduler


def key_sizes(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """``on, _l, _r``: how many rows each side has of the keys that both have."""
    lefts, rights = (rows.groupBy(on).agg(F.count("*").cast("double").alias(name)) for rows, name in ((left, "_l"), (right, "_r")))
    return lefts.join(rights, on)


def block_counts(
    left: DataFrame, right: DataFrame, on: str, grid: tuple[int, int] | None = None, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """``on, _lefts, _rights``: into how many blocks each side of a hot key is cut.

    The shape follows from the rows of both sides: enough blocks for the key's pairs, and
    more of them along the longer side, which copies the fewest rows.  ``grid`` gives the
    fewest blocks of the left and of the right side.
    """
    needed = F.col("_l") * F.col("_r") / block_pairs

    def blocks(own: str, fewest: int) -> Column:
        side = F.col(own) / block_pairs**0.5  # squares, unless the other side is too short to be cut
        return F.least(F.greatest(F.ceil(F.least(needed, side)), F.lit(fewest)), F.col(own)).cast("int")

    rows, cols = grid or (1, 1)
    return key_sizes(left, right, on).where(needed > 1).select(on, blocks("_l", rows).alias("_lefts"), blocks("_r", cols).alias("_rights"))


def balanced_join(
    left: DataFrame, right: DataFrame, on: str, grid: tuple[int, int] | None = None, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """``left.join(right, on)`` with the pairs of hot keys dealt over blocks.

    A row's block follows from a hash of its values, so a task that runs again deals it
    alike; equal rows share a block.  Other columns of the two sides need distinct names.
    """
    spark = left.sparkSession
    pairs = F.col("_l") * F.col("_r")
    total, most = key_sizes(left, right, on).agg(F.coalesce(F.sum(pairs), F.lit(0.0)), F.coalesce(F.max(pairs), F.lit(0.0))).first()
    if total <= block_pairs:
        return left.join(right, on)
    # A stated number keeps adaptive execution from merging tasks that read little and make much.
    tasks = min(MOST_TASKS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total / block_pairs) + 1))
    if most <= block_pairs:
        return left.repartition(tasks, on).join(right.repartition(tasks, on), on)
    hot = block_counts(left, right, on, grid, block_pairs)
    path = fresh_dir(spark, "hot-keys")
    hot.write.parquet(path)  # few rows, whose size Spark then knows
    blocks = spark.read.schema(hot.schema).parquet(path)

    def dealt(rows: DataFrame, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        def count(name: str) -> Column:
            return F.coalesce(name, F.lit(1))

        block = F.pmod(F.xxhash64(*rows.columns), count(own[0])).cast("int")
        copies = F.explode(F.sequence(F.lit(0), count(other[0]) - 1))
        return rows.join(blocks, on, "left").select(*rows.columns, block.alias(own[1]), copies.alias(other[1]))

    lefts, rights, keys = ("_lefts", "_left"), ("_rights", "_right"), [on, "_left", "_right"]
    sides = [dealt(left, lefts, rights), dealt(right, rights, lefts)]
    first, second = (rows.repartition(tasks, *keys) for rows in sides)
    return first.join(second, keys).drop("_left", "_right")
