"""Exactly-once streaming ingest of raw edge lines.

Lines arrive as Parquet files of ``line_id, file, line_no, line``.  Each
micro-batch is parsed with the strict edge rule; valid edges go to an edge
table and the other lines, with their reason, to a quarantine table.  Both are
partitioned by batch id and written with dynamic partition overwrite, and the
checkpoint records which input files each batch covered, so a batch replayed
after a failure rewrites exactly its own partitions: every ``line_id`` lands
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quiver.sources import parse_edges, quarantine, valid_rows
from quiver.streaming.changes import all_changes, write_changes

EDGES = "line_id long, follower_id long, followed_id long"


def start_edge_ingest(
    spark: SparkSession,
    source: str,
    edges_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; see the module docstring."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_edges(reader.parquet(source).select("line_id", "file", "line_no", "line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        write_changes(valid_rows(staged, "follower_id", "followed_id"), edges_dir, batch_id)
        write_changes(quarantine(staged), quarantine_dir, batch_id)
        staged.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_edges(spark: SparkSession, edges_dir: str) -> DataFrame:
    """The edge table as ``line_id, follower_id, followed_id``."""
    return all_changes(spark, edges_dir, EDGES).drop("batch_id")
