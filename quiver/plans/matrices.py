"""Sparse matrix queries over ``matrix_entries`` and the account band join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import matrix, relational
from quiver.sources import load_matrix, load_table
from quiver.sources.sinks import matrix_cell_line
from quiver.session import fresh_dir

OUTER_CAP = 115_000

MATRIX_SQUARE_OUTER_SQL = """
WITH a AS (SELECT i, j, v FROM matrix_entries WHERE i <= 115000 AND j <= 115000)
SELECT x.i, y.j, CAST(sum(x.v * y.v) AS BIGINT) AS v FROM a x JOIN a y ON x.j = y.i GROUP BY x.i, y.j
"""


def matrix_square_outer(spark: SparkSession, folder: str) -> DataFrame:
    """``A x A`` after dropping entries with an index above 115,000,
    column-by-row: one equi-join on the inner index, then per-cell sums."""
    return matrix.matmul(load_matrix(spark, folder), strategy="outer", max_index=OUTER_CAP)


MATRIX_SQUARE_GRID_SQL = """
SELECT x.i, y.j, CAST(sum(x.v * y.v) AS BIGINT) AS v
FROM matrix_entries x JOIN matrix_entries y ON x.j = y.i GROUP BY x.i, y.j
"""


def matrix_square_grid(spark: SparkSession, folder: str) -> DataFrame:
    """``A x A`` over all entries, row-by-column through a 15 x 15 grid."""
    return matrix.matmul(load_matrix(spark, folder), strategy="grid")


def matrix_square_skewed_grid(spark: SparkSession, folder: str) -> DataFrame:
    """``A x A`` over all entries, each hot inner index on a grid whose shape follows
    from its measured work."""
    return matrix.matmul(load_matrix(spark, folder), strategy="outer")


CROP_MATRIX_SQL = """
SELECT i, j, v FROM matrix_entries WHERE i <= 115000 AND j <= 115000
"""


def crop_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with both indices at most 115,000."""
    return matrix.crop_matrix(load_matrix(spark, folder), OUTER_CAP)


PARTIAL_PRODUCTS_SQL = """
SELECT x.i, x.j AS k, y.j, x.v * y.v AS v FROM matrix_entries x JOIN matrix_entries y ON x.j = y.i
"""


def partial_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every unsummed product of two entries meeting on the inner index."""
    return matrix.partial_products(load_matrix(spark, folder))


SUM_CELLS_SQL = """
SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM matrix_entries GROUP BY i, j
"""


def sum_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One value per cell, repeated coordinates summed."""
    return matrix.sum_cells(load_matrix(spark, folder))


WRITE_MATRIX_CELLS_SQL = """
SELECT CAST(i AS VARCHAR) || ':' || CAST(j AS VARCHAR) || ',' || CAST(CAST(sum(v) AS BIGINT) AS VARCHAR) AS line
FROM matrix_entries GROUP BY i, j
"""


def export_matrix_cells(m: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write ``row:col<sep>value`` lines for the summed cells; returns them."""
    lines = matrix.sum_cells(m).select(matrix_cell_line(sep).alias("value"))
    lines.write.mode("overwrite").text(path)
    return m.sparkSession.read.text(path).withColumnRenamed("value", "line")


def write_matrix_cells(spark: SparkSession, folder: str, output: str | None = None, sep: str = ",") -> DataFrame:
    """Summed cells written as text under ``output`` (by default a new folder in
    the shared checkpoint folder); returns the written lines."""
    return export_matrix_cells(load_matrix(spark, folder), output or fresh_dir(spark, "matrix-cells"), sep)


BAND_JOIN_ACCOUNTS_SQL = """
SELECT s_suppkey, c_custkey FROM supplier, customer WHERE abs(s_acctbal - c_acctbal) < 10
"""


def band_join_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier/customer pairs whose balances differ by less than 10."""
    supplier = load_table(spark, folder, "supplier").select("s_suppkey", "s_acctbal")
    customer = load_table(spark, folder, "customer").select("c_custkey", "c_acctbal")
    pairs = relational.band_join(supplier, customer, "s_acctbal", "c_acctbal", 10)
    return pairs.select(F.col("s_suppkey").cast("bigint"), F.col("c_custkey").cast("bigint"))
