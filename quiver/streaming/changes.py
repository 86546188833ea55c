"""Result tables that streams update: each batch adds its changed rows.

The rows of a batch lie in a folder of their own (``batch_id=<n>``), which a batch that
runs again after a failure replaces.  The current table is the newest row of each key.  So
a batch writes only what it changes, and readers always find every key, while a batch is
being written too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add ``rows`` to the table at ``path`` as those of batch ``batch_id``."""
    writer = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def all_changes(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Every row that was written to ``path``, with its ``batch_id``; none if no batch has run yet."""
    schema = f"{columns}, batch_id long"
    # Creates the folder where there is none, and changes nothing where there is one.
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    return spark.read.schema(schema).parquet(path)


def current_rows(spark: SparkSession, path: str, columns: str, *keys: str) -> DataFrame:
    """The rows of the newest batch of each key."""
    rows = all_changes(spark, path, columns)
    newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")
