"""Follower counts and the degree histogram, kept current over a stream of follows.

The stream is a Structured Streaming aggregation ``groupBy(followed_id).count()``, whose
state store holds one count per user.  Each micro-batch adds the new counts of the users it
changed to the results table; see :mod:`quiver.streaming.changes`.  The histogram is then
made from the current counts.  A batch that runs again after a crash leaves the same tables.

Nothing is dropped for lateness: counting has no event-time window, so there
is no watermark and late or undated rows count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quiver.operators import degrees
from quiver.streaming.changes import current_rows, write_changes

COUNTS = "followed_id long, followers long"
HISTOGRAM = "bucket int, label string, users long"


def start_follower_count_stream(
    spark: SparkSession,
    source: str,
    results_dir: str,
    checkpoint_dir: str,
    histogram_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the follow rows under ``source`` (Parquet files) into the table
    ``results_dir`` and, with ``histogram_dir``, keep the histogram of its counts there;
    :func:`current_counts` and :func:`current_histogram` read them.  ``checkpoint_dir`` holds the
    offsets and the aggregation state; restarting with the same folders resumes where the
    last run stopped."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = degrees.follower_count(reader.parquet(source))

    def update(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, results_dir, batch_id)
        if histogram_dir is not None:
            write_changes(degrees.degree_histogram(current_counts(batch.sparkSession, results_dir)), histogram_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, results_dir: str) -> DataFrame:
    """``followed_id, followers`` of every followed user."""
    return current_rows(spark, results_dir, COUNTS, "followed_id")


def current_histogram(spark: SparkSession, histogram_dir: str) -> DataFrame:
    """``bucket, label, users`` of the current counts."""
    return current_rows(spark, histogram_dir, HISTOGRAM, "bucket")
