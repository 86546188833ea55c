"""Headerless text files with a number for every line.

Spark cuts large text files into blocks and reads those in any order, so it knows no line
numbers.  Here each row is written once with the block it came from and its place among
the rows of its task.  The lines of the blocks before, summed within each file, then turn
places into numbers, which are the same however the files were cut.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.session import fresh_dir

BLOCK = ["file", "block"]


def _name_within(folder: str) -> Column:
    """The path of the file that is being read, from ``folder`` on; whole if it lies elsewhere."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = f"{urlparse(folder).path.rstrip('/')}/"
    at = F.instr(path, F.lit(root))
    return F.when(at > 0, F.substr(path, at + len(root))).otherwise(path)


def numbered_lines(spark: SparkSession, folder: str, file_prefix: str = "", line_end: str = "\n") -> DataFrame:
    """``line_id, file, line_no, line`` of every line of the text files in ``folder`` and below.

    ``file`` is the path within ``folder``; only files that start with ``file_prefix`` are
    read.  ``line_no`` counts from 1, and ``line_id`` follows from both, so a rerun gives
    the same ids.  The lines are copied once to the shared folder.
    """
    path = fresh_dir(spark, "text-lines")
    text = spark.read.option("lineSep", line_end).option("recursiveFileLookup", True).text(folder)
    rows = text.select(
        _name_within(folder).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).where(F.col("file").startswith(file_prefix))
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    blocks = rows.groupBy(*BLOCK).agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*BLOCK, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    numbered = rows.join(offsets, BLOCK).select("file", (F.col("place") + F.col("offset")).alias("line_no"), "line")
    return numbered.select(F.xxhash64("file", "line_no").alias("line_id"), "file", "line_no", "line")
