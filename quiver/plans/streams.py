"""Streaming queries run to completion over the tables in a folder.

Each starts its stream with an available-now trigger (every file present is
processed, in as many micro-batches as needed, then the query stops), waits
for it, and returns the resulting table.  Checkpoints and tables live in a
fresh folder inside the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiver.session import fresh_dir
from quiver.streaming.daily_accounts import daily_lists, start_daily_accounts_stream
from quiver.streaming.follower_counts import current_counts, current_histogram, start_follower_count_stream
from quiver.streaming.ingest import ingested_edges, start_edge_ingest
from quiver.streaming.mutual_follows import mutual_follows, start_mutual_follows_stream


def _table_files(folder: str, name: str) -> str:
    """A pattern for the table ``name``, which may be one Parquet file or a folder of them.

    Streams take a single file only by a pattern.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def follower_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user follower counts kept current over the stream of follow rows."""
    work = fresh_dir(spark, "follower-stream")
    query = start_follower_count_stream(
        spark, _table_files(folder, "follows"), f"{work}/results", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return current_counts(spark, f"{work}/results")


def degree_histogram_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The four-bin follower histogram kept current over the stream."""
    work = fresh_dir(spark, "histogram-stream")
    query = start_follower_count_stream(
        spark, _table_files(folder, "follows"), f"{work}/results", f"{work}/checkpoint", f"{work}/histogram"
    )
    query.awaitTermination()
    return current_histogram(spark, f"{work}/histogram")


DAILY_TOP_ACCOUNTS_STREAM_SQL = """
SELECT CAST(followed_at AS DATE) AS day,
       row_number() OVER (PARTITION BY CAST(followed_at AS DATE) ORDER BY count(DISTINCT follower_id) DESC, followed_id) AS position,
       followed_id, count(DISTINCT follower_id) AS new_followers
FROM follows WHERE followed_at IS NOT NULL GROUP BY CAST(followed_at AS DATE), followed_id
QUALIFY position <= 10
"""


def daily_top_accounts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts that gained most followers on each day, late rows included."""
    work = fresh_dir(spark, "daily-accounts")
    query = start_daily_accounts_stream(spark, _table_files(folder, "follows"), f"{work}/results", f"{work}/checkpoint")
    query.awaitTermination()
    return daily_lists(spark, f"{work}/results")


FOLLOW_BACK_STREAM_SQL = """
WITH directions AS (SELECT follower_id, followed_id, min(followed_at AT TIME ZONE 'UTC') AS at FROM follows GROUP BY follower_id, followed_id)
SELECT a.follower_id AS user_id, a.followed_id AS friend_id, a.at AS user_followed_at, b.at AS friend_followed_at
FROM directions a JOIN directions b ON a.follower_id = b.followed_id AND a.followed_id = b.follower_id
WHERE a.follower_id < a.followed_id
"""


def follow_back_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The users who follow each other, with the time each first followed the other."""
    work = fresh_dir(spark, "mutual-follows")
    query = start_mutual_follows_stream(spark, _table_files(folder, "follows"), f"{work}/results", f"{work}/checkpoint")
    query.awaitTermination()
    return mutual_follows(spark, f"{work}/results")


def edge_lines_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges of the raw edge lines, ingested exactly once by a stream."""
    work = fresh_dir(spark, "edge-ingest")
    query = start_edge_ingest(
        spark, _table_files(folder, "follow_lines"), f"{work}/edges", f"{work}/quarantine", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return ingested_edges(spark, f"{work}/edges")
