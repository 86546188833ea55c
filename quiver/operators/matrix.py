"""Sparse integer matrices in coordinate form ``(i, j, v)``.

There is no declared shape: a matrix is the bag of its entries, and repeated
coordinates add.  Products are exact 64-bit integers; with ANSI mode on, an
overflowing product or sum fails the query instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.skew import balanced_join


def crop_matrix(m: DataFrame, max_index: int = 115_000) -> DataFrame:
    """Entries with both indices at or below ``max_index``."""
    return m.filter((F.col("i") <= max_index) & (F.col("j") <= max_index))


def sum_cells(m: DataFrame) -> DataFrame:
    """One row per distinct ``(i, j)`` with the sum of its values; zero sums stay."""
    return m.groupBy("i", "j").agg(F.sum("v").cast("bigint").alias("v"))


def partial_products(a: DataFrame, b: DataFrame | None = None) -> DataFrame:
    """Every product of an entry of ``a`` and an entry of ``b`` that meet on the
    inner index: ``(i, k, j, v = a.v * b.v)``, unsummed.  ``b`` defaults to ``a``.
    An inner index with many entries on both sides is split over tasks.
    """
    b = a if b is None else b
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("x"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("y"))
    return balanced_join(left, right, "k").select("i", "k", "j", (F.col("x") * F.col("y")).alias("v"))


def _summands(a: DataFrame, b: DataFrame, grid: tuple[int, int] | None) -> DataFrame:
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("x"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("y"))
    return balanced_join(left, right, "k", grid).select("i", "j", (F.col("x") * F.col("y")).alias("v"))


def products(a: DataFrame, b: DataFrame, strategy: str = "outer", rows: int = 15, cols: int = 15) -> DataFrame:
    """Unsummed products ``(i, j, v)`` of every entry pair meeting on the inner
    index.  The pairs of a hot index are cut into a grid whose shape follows from its
    measured work (``outer``), of at least ``rows`` by ``cols`` blocks (``grid``)."""
    if strategy == "outer":
        return _summands(a, b, None)
    if strategy == "grid":
        return _summands(a, b, (rows, cols))
    raise ValueError(f"unknown strategy {strategy!r}; use 'outer' or 'grid'")


def matmul(
    a: DataFrame,
    b: DataFrame | None = None,
    strategy: str = "outer",
    max_index: int | None = None,
    rows: int = 15,
    cols: int = 15,
) -> DataFrame:
    """Sparse product ``A x B`` (``A x A`` when ``b`` is omitted).

    ``outer`` (column-by-row) joins ``A`` columns with ``B`` rows on the inner
    index; ``grid`` (row-by-column) runs the same pairing with a hot inner index
    spread over a grid of at least ``rows * cols`` cells.  Both
    first collapse repeated coordinates (their values add, so the product is
    unchanged), then sum the products per cell with partial aggregation.
    ``max_index`` crops both operands first.  Cells whose products cancel keep
    a 0; cells with no matching pair are absent.
    """
    b = a if b is None else b
    if max_index is not None:
        a, b = crop_matrix(a, max_index), crop_matrix(b, max_index)
    return sum_cells(products(sum_cells(a), sum_cells(b), strategy, rows, cols))
