"""Subgraphs, two-hop paths and directed 3-cycle counts over ``follows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import graph
from quiver.sources import load_edges, load_lines, parse_edges, valid_rows
from quiver.session import fresh_dir

SHUFFLE_CAP = 20_000
BROADCAST_CAP = 50_000

SIMPLE_EDGES_SQL = """
SELECT DISTINCT follower_id, followed_id FROM follows WHERE follower_id <> followed_id
"""


def simple_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct follow edges without self-follows."""
    return graph.simple_edges(load_edges(spark, folder))


INDUCED_SUBGRAPH_SQL = """
SELECT follower_id, followed_id FROM follows WHERE follower_id < 20000 AND followed_id < 20000
"""


def induced_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Follow rows among ids below 20,000, repeats and self-follows kept."""
    return graph.induced_subgraph(load_edges(spark, folder), SHUFFLE_CAP)


TWO_HOP_PATHS_SQL = """
SELECT a.follower_id AS src, a.followed_id AS mid, b.followed_id AS dst
FROM follows a JOIN follows b ON a.followed_id = b.follower_id
"""


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-step path ``a->b->c`` over the whole graph, as a bag."""
    return graph.two_hop_paths(load_edges(spark, folder))


CAPPED_TWO_HOP_PATHS_SQL = """
WITH e AS (SELECT follower_id, followed_id FROM follows WHERE follower_id < 20000 AND followed_id < 20000)
SELECT a.follower_id AS src, a.followed_id AS mid, b.followed_id AS dst
FROM e a JOIN e b ON a.followed_id = b.follower_id
"""


def capped_paths(edges: DataFrame, paths_dir: str, max_id: int = SHUFFLE_CAP) -> DataFrame:
    """Write the two-hop paths of the capped graph to ``paths_dir`` (Parquet)
    and return them as read back."""
    paths = graph.two_hop_paths(graph.induced_subgraph(edges, max_id))
    paths.write.mode("overwrite").parquet(paths_dir)
    return edges.sparkSession.read.parquet(paths_dir)


def capped_two_hop_paths(spark: SparkSession, folder: str, paths_dir: str | None = None) -> DataFrame:
    """The intermediate paths of the shuffle triangle job, written to
    ``paths_dir`` (by default a new folder in the shared checkpoint folder)."""
    return capped_paths(load_edges(spark, folder), paths_dir or fresh_dir(spark, "paths"))


CLOSED_PATHS_SQL = """
WITH e AS (SELECT follower_id, followed_id FROM follows WHERE follower_id < 20000 AND followed_id < 20000)
SELECT a.follower_id AS src, a.followed_id AS mid, b.followed_id AS dst
FROM e a JOIN e b ON a.followed_id = b.follower_id
WHERE EXISTS (SELECT 1 FROM e c WHERE c.follower_id = b.followed_id AND c.followed_id = a.follower_id)
"""


def closed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Capped two-hop paths that an edge back to the start closes."""
    return graph.closed_paths(graph.induced_subgraph(load_edges(spark, folder), SHUFFLE_CAP))


CLOSED_PATHS_BROADCAST_SQL = """
WITH e AS (SELECT follower_id, followed_id FROM follows WHERE follower_id < 50000 AND followed_id < 50000),
s AS (SELECT DISTINCT follower_id, followed_id FROM e)
SELECT e.follower_id AS src, e.followed_id AS mid, s1.followed_id AS dst
FROM e JOIN s s1 ON s1.follower_id = e.followed_id
JOIN s s2 ON s2.follower_id = s1.followed_id AND s2.followed_id = e.follower_id
"""


def closed_paths_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """For each capped edge row, every distinct node closing it into a cycle."""
    return graph.closed_paths_broadcast(graph.induced_subgraph(load_edges(spark, folder), BROADCAST_CAP))


def _shuffle_count_sql(cap: int, table: str = "follows") -> str:
    return f"""
WITH e AS (SELECT follower_id, followed_id FROM {table} WHERE follower_id < {cap} AND followed_id < {cap}),
p AS (SELECT a.follower_id AS src, b.followed_id AS dst FROM e a JOIN e b ON a.followed_id = b.follower_id
      WHERE EXISTS (SELECT 1 FROM e c WHERE c.follower_id = b.followed_id AND c.followed_id = a.follower_id))
SELECT CAST(count(*) AS BIGINT) AS closed_paths, CAST(count(*) // 3 AS BIGINT) AS triangles FROM p
"""


def _broadcast_count_sql(cap: int, table: str = "follows") -> str:
    return f"""
WITH e AS (SELECT follower_id, followed_id FROM {table} WHERE follower_id < {cap} AND followed_id < {cap}),
s AS (SELECT DISTINCT follower_id, followed_id FROM e),
p AS (SELECT e.follower_id FROM e JOIN s s1 ON s1.follower_id = e.followed_id
      JOIN s s2 ON s2.follower_id = s1.followed_id AND s2.followed_id = e.follower_id)
SELECT CAST(count(*) AS BIGINT) AS closed_paths, CAST(count(*) // 3 AS BIGINT) AS triangles FROM p
"""


def _simple_count_sql(cap: int | None) -> str:
    where = f"AND follower_id < {cap} AND followed_id < {cap}" if cap is not None else ""
    return f"""
WITH s AS (SELECT DISTINCT follower_id AS a, followed_id AS b FROM follows WHERE follower_id <> followed_id {where}),
t AS (SELECT x.a FROM s x JOIN s y ON x.b = y.a JOIN s z ON z.a = y.b AND z.b = x.a)
SELECT CAST(count(*) AS BIGINT) AS closed_paths, CAST(count(*) // 3 AS BIGINT) AS triangles FROM t
"""


TRIANGLE_COUNT_SHUFFLE_SQL = _shuffle_count_sql(SHUFFLE_CAP)
TRIANGLE_COUNT_BROADCAST_SQL = _broadcast_count_sql(BROADCAST_CAP)
TRIANGLE_COUNT_SIMPLE_SQL = _simple_count_sql(SHUFFLE_CAP)
TRIANGLE_COUNT_FULL_GRAPH_SQL = _simple_count_sql(None)
TRIANGLE_COUNT_COMPARISON_SQL = f"""
SELECT (SELECT triangles FROM ({_shuffle_count_sql(SHUFFLE_CAP)})) AS shuffle_triangles,
       (SELECT triangles FROM ({_broadcast_count_sql(SHUFFLE_CAP)})) AS broadcast_triangles,
       (SELECT triangles FROM ({_simple_count_sql(SHUFFLE_CAP)})) AS simple_triangles
"""


def triangle_count_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Directed 3-cycles below id 20,000 where repeated path edges multiply."""
    return graph.triangle_count_shuffle(load_edges(spark, folder), SHUFFLE_CAP)


def triangle_count_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Directed 3-cycles below id 50,000, each closing node once per edge row."""
    return graph.triangle_count_broadcast(load_edges(spark, folder), BROADCAST_CAP)


def triangle_count_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Directed 3-cycles below id 20,000 on distinct edges without self-follows."""
    return graph.triangle_count_simple(load_edges(spark, folder), SHUFFLE_CAP)


def triangle_count_full_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Directed 3-cycles of the whole simple follow graph, hubs included."""
    return graph.triangle_count_simple(load_edges(spark, folder), None)


def triangle_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The three cycle counts side by side at the cap 20,000."""
    return graph.triangle_count_comparison(load_edges(spark, folder), SHUFFLE_CAP)


TAGGED_EDGE_UNION_SQL = """
SELECT follower_id, followed_id, 'table' AS origin FROM follows
UNION ALL
SELECT CAST(f[1] AS BIGINT), CAST(f[2] AS BIGINT), 'text'
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM follow_lines)
WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def tagged_edge_union(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded edges and edges parsed from raw text, each tagged with its origin."""
    text = valid_rows(parse_edges(load_lines(spark, f"{folder}/follow_lines.parquet")), "follower_id", "followed_id")
    return graph.tagged_union(
        {"table": load_edges(spark, folder), "text": text.select("follower_id", "followed_id")}
    ).select("follower_id", "followed_id", F.col("origin"))
