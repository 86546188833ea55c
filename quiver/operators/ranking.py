"""Exact global positions without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no ``PARTITION BY`` moves every row to
one task.  Here the rows are range-partitioned and sorted in parallel, each row
gets its index within its partition, and the driver turns one count per
partition into offsets.  Only ``#partitions`` numbers ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: the 1-based place of each row in ``order``.

    Give ``order`` a unique tie-break (for example an id) so that a value shared
    by many rows still spreads over many range partitions.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    # The ids depend on how the sort laid rows out; freeze them before the two
    # passes below (counts, then positions) read them.
    tagged = cut_lineage(tagged)
    part = F.shiftright("_row", _ROW_BITS)
    counts = sorted(
        (r["_part"], r["n"]) for r in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row per partition: a bounded broadcast.
    return (
        tagged.join(F.broadcast(offset_df), part == F.col("_part"))
        .select(*[F.col(c) for c in df.columns], (F.col("_offset") + local + 1).alias(name))
    )
