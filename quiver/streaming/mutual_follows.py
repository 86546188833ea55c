"""Users who follow each other, kept current over a stream of follows.

The state store holds one row for each two users: when either first followed the other.
It keeps that however much later the other direction arrives, so there is no watermark.
Each batch adds the pairs it completed or corrected to the results table; see
:mod:`quiver.streaming.changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quiver.streaming.changes import current_rows, write_changes

FRIENDS = "user_id long, friend_id long, user_followed_at timestamp, friend_followed_at timestamp"


def follow_times(follows: DataFrame) -> DataFrame:
    """One row for each two users of whom one follows the other, the smaller id first.

    Besides the columns of ``FRIENDS`` it has ``mutual``: whether both directions occur.  A
    direction takes its earliest ``followed_at``, or null if none of its rows has one.
    """
    by_user = F.col("follower_id") < F.col("followed_id")
    at = F.col("followed_at")
    return (
        follows.where("follower_id <> followed_id")
        .groupBy(F.least("follower_id", "followed_id").alias("user_id"), F.greatest("follower_id", "followed_id").alias("friend_id"))
        .agg(
            F.min(F.when(by_user, at)).alias("user_followed_at"),
            F.min(F.when(~by_user, at)).alias("friend_followed_at"),
            (F.max(by_user) & F.max(~by_user)).alias("mutual"),
        )
    )


def start_mutual_follows_stream(
    spark: SparkSession,
    source: str,
    results_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the follow rows under ``source`` (Parquet files) into the table ``results_dir``.

    :func:`mutual_follows` reads it.  Restarting with the same folders resumes where the last run stopped.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.where("mutual").drop("mutual"), results_dir, batch_id)

    changed = follow_times(reader.parquet(source)).writeStream.outputMode("update")
    writer = changed.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def mutual_follows(spark: SparkSession, results_dir: str) -> DataFrame:
    """The users who follow each other so far, and since when."""
    return current_rows(spark, results_dir, FRIENDS, "user_id", "friend_id")
