"""Follower statistics over the ``follows`` table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over the tables (registered as views under their names); the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import degrees, relational
from quiver.sources import load_edges, load_follows, load_lines, parse_edges_text_ids, set_aside, valid_rows
from quiver.sources.sinks import delimited_line
from quiver.session import fresh_dir


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.follower_count(load_edges(spark, folder))


FOLLOWER_COUNTS_SQL = """
SELECT followed_id, count(*) AS followers FROM follows GROUP BY followed_id
"""


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Followers per followed user over the whole graph; repeats and
    self-follows count, users nobody follows are absent."""
    return _counts(spark, folder)


SORTED_FOLLOWER_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY followers DESC) AS position, followers
FROM (SELECT followed_id, count(*) AS followers FROM follows GROUP BY followed_id)
"""


def sorted_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's follower count with its place in descending order, ids dropped."""
    return degrees.sorted_counts(_counts(spark, folder))


RANKED_FOLLOWER_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY followers DESC, followed_id ASC) AS position, followed_id, followers
FROM (SELECT followed_id, count(*) AS followers FROM follows GROUP BY followed_id)
"""


def ranked_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users ranked by follower count, ties broken by the smaller id."""
    return degrees.ranked_counts(_counts(spark, folder))


FOLLOWER_COUNT_FREQUENCY_SQL = """
SELECT followers, count(*) AS users
FROM (SELECT followed_id, count(*) AS followers FROM follows GROUP BY followed_id)
GROUP BY followers
"""


def follower_count_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Degree distribution: how many users have each follower count."""
    return degrees.count_frequency(_counts(spark, folder))


FOLLOWER_DEGREE_HISTOGRAM_SQL = """
WITH c AS (SELECT followed_id, count(*) AS n FROM follows GROUP BY followed_id),
bins AS (SELECT * FROM (VALUES (0, '1'), (1, '2-5'), (2, '6-25'), (3, '26-I')) AS t(bucket, label))
SELECT bins.bucket, bins.label, CAST(count(c.n) AS BIGINT) AS users
FROM bins LEFT JOIN c ON bins.bucket = CASE WHEN c.n <= 1 THEN 0 WHEN c.n <= 5 THEN 1 WHEN c.n <= 25 THEN 2 ELSE 3 END
GROUP BY bins.bucket, bins.label
"""


def follower_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Users binned by follower count into 1, 2-5, 6-25 and 26 and up."""
    return degrees.degree_histogram(_counts(spark, folder))


DEGREE_DISTRIBUTION_HEAD_SQL = """
SELECT followers, count(*) AS users
FROM (SELECT followed_id, count(*) AS followers FROM follows GROUP BY followed_id)
WHERE followers BETWEEN 1 AND 10
GROUP BY followers
"""


def degree_distribution_head(spark: SparkSession, folder: str) -> DataFrame:
    """User counts for follower counts up to 10, the low end of the curve."""
    freq = degrees.count_frequency(_counts(spark, folder))
    return degrees.distribution_head(freq.filter(F.col("followers") >= 1), "followers", 10)


FOLLOWER_COUNT_BY_DAY_SQL = """
SELECT CAST(followed_at AS DATE) AS day, followed_id, count(*) AS followers FROM follows GROUP BY ALL
"""


def follower_count_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Followers that each user gained per day, undated follows apart."""
    return degrees.daily_followers(load_follows(spark, folder))


FOLLOWER_MILESTONES_SQL = """
WITH f AS (SELECT followed_id, follower_id, min(followed_at AT TIME ZONE 'UTC') AS reached_at FROM follows GROUP BY ALL)
SELECT followed_id, row_number() OVER (PARTITION BY followed_id ORDER BY reached_at NULLS FIRST) AS milestone, reached_at
FROM f QUALIFY regexp_full_match(CAST(milestone AS VARCHAR), '10*')
"""


def follower_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """When each account reached 1, 10, 100 and more followers."""
    return degrees.follower_milestones(load_follows(spark, folder))


FOLLOWER_COUNT_TEXT_IDS_SQL = """
WITH t AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS tok FROM follow_lines)
SELECT tok[2] AS followed, count(*) AS followers FROM t WHERE len(tok) >= 2 GROUP BY tok[2]
"""


def follower_count_text_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Followers per followed id taken verbatim as text (``007`` and ``7`` differ)."""
    lines = load_lines(spark, f"{folder}/follow_lines.parquet")
    parsed = set_aside(parse_edges_text_ids(lines), fresh_dir(spark, "rejected-edges"))
    return degrees.follower_count(valid_rows(parsed, "followed"), key="followed")


SAMPLED_FOLLOWER_COUNTS_SQL = """
SELECT followed_id, count(*) AS followers FROM follows
WHERE CAST('0x' || substr(md5('42:' || CAST(followed_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.25 * 4294967296
GROUP BY followed_id
"""


def sampled_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 25% sample of users, chosen by a hash of the user id.

    The sample is taken on the edges before counting: the choice depends only
    on ``followed_id``, so each kept user keeps all its rows and the filter
    runs in the scan, before the shuffle."""
    edges = relational.keyed_sample(load_edges(spark, folder), "followed_id", 0.25, seed=42)
    return degrees.follower_count(edges)


def approx_follower_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles 50, 90, 99 and 99.9 of follower counts, each an actual count
    within a rank error of about 0.01% of the users."""
    return degrees.approx_quantiles(_counts(spark, folder))


def bernoulli_edge_sample(spark: SparkSession, folder: str) -> DataFrame:
    """About 1% of follow rows, each kept independently (seed 42)."""
    return relational.bernoulli_sample(load_follows(spark, folder), 0.01, seed=42)


WRITE_EDGE_TEXT_SQL = """
SELECT CAST(follower_id AS VARCHAR) || ',' || CAST(followed_id AS VARCHAR) AS line FROM follows
"""


def export_edge_text(edges: DataFrame, path: str) -> DataFrame:
    """Write edges as headerless ``follower,followed`` lines; returns them."""
    lines = edges.select(delimited_line(["follower_id", "followed_id"], ",").alias("value"))
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).withColumnRenamed("value", "line")


def write_edge_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the follow graph as text lines under ``output`` (by default a new
    folder in the shared checkpoint folder) and return the written lines."""
    return export_edge_text(load_edges(spark, folder), output or fresh_dir(spark, "edge-text"))
