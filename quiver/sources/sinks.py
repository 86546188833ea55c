"""Writers for the headerless text formats and for rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.sources.lines import quarantine


def delimited_line(columns: list[str | Column], sep: str = ",") -> Column:
    """One text line from ``columns``: decimal numbers, ``sep`` between them."""
    return F.concat_ws(sep, *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns])


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    single_file: bool = False,
    order_by: list[Column] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write every column of ``df`` as headerless ``sep``-separated lines.

    With ``order_by`` the lines are in that order.  With ``single_file`` they go to one
    part file, which one task sorts (spilling to disk) and writes.
    """
    if single_file:
        df = df.repartition(1)
        df = df.sortWithinPartitions(*order_by) if order_by else df
    elif order_by:
        df = df.orderBy(*order_by)
    lines = df.select(delimited_line(df.columns, sep).alias("value"))
    lines.write.mode(mode).text(path)


def matrix_cell_line(sep: str = ",") -> Column:
    """``row:col<sep>value`` for a DataFrame with ``i, j, v``."""
    return F.concat(
        F.col("i").cast("string"), F.lit(":"), F.col("j").cast("string"), F.lit(sep), F.col("v").cast("string")
    )


def write_matrix(m: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write matrix cells as ``row:col<sep>value`` lines."""
    m.select(matrix_cell_line(sep).alias("value")).write.mode(mode).text(path)


def set_aside(parsed: DataFrame, path: str) -> DataFrame:
    """Write the lines of ``parsed`` that gave no record, with the reason; returns ``parsed``.

    Nothing is cached: later stages read the source again, with only the columns they need.
    """
    quarantine(parsed).write.mode("overwrite").parquet(path)
    return parsed
