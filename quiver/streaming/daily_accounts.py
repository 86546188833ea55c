"""The accounts that gain most followers each day, kept current over a stream of follows.

The state store holds every follower that an account gained on a day, so copies and
re-deliveries pass once, however late they come; there is no watermark.  Each batch writes
how many new followers it brought to each account and day.  For the days it touched the
gains of all batches are then summed and their lists written anew, which corrects past days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quiver.functions.dates import utc_day
from quiver.streaming.changes import all_changes, current_rows, write_changes

MOST = 10
GAINS = "day date, followed_id long, gained long"
LISTS = "day date, position int, followed_id long, new_followers long"


def top_accounts(gains: DataFrame, most: int = MOST) -> DataFrame:
    """The first accounts of each day by the sum of ``gained``; ties go to the smaller id."""
    totals = gains.groupBy("day", "followed_id").agg(F.sum("gained").alias("new_followers"))
    order = Window.partitionBy("day").orderBy(F.desc("new_followers"), "followed_id")
    ranked = totals.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return ranked.select("day", "position", "followed_id", "new_followers")


def start_daily_accounts_stream(
    spark: SparkSession,
    source: str,
    results_dir: str,
    checkpoint_dir: str,
    most: int = MOST,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the follow rows under ``source`` (Parquet files) into daily lists below ``results_dir``.

    Rows without ``followed_at`` are left out.  :func:`daily_lists` reads the lists.
    Restarting with the same folders resumes where the last run stopped.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    follows = reader.parquet(source).where("followed_at is not null")
    gained = follows.select(utc_day(F.col("followed_at")).alias("day"), "followed_id", "follower_id").dropDuplicates()

    def correct(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.groupBy("day", "followed_id").agg(F.count("*").alias("gained")), f"{results_dir}/gains", batch_id)
        gains = all_changes(batch.sparkSession, f"{results_dir}/gains", GAINS).where(F.col("batch_id") <= batch_id)
        touched = gains.where(F.col("batch_id") == batch_id).select("day").distinct()
        lists = top_accounts(gains.join(touched, "day", "left_semi"), most)
        write_changes(lists.repartition("day"), f"{results_dir}/lists", batch_id)  # a day's list in one file

    writer = gained.writeStream.foreachBatch(correct).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_lists(spark: SparkSession, results_dir: str) -> DataFrame:
    """The current list of each day: ``day, position, followed_id, new_followers``."""
    return current_rows(spark, f"{results_dir}/lists", LISTS, "day")
