"""Directed-graph operators: subgraphs, two-hop paths and directed 3-cycles.

Edges are DataFrames with a source and a target id column (by default
``follower_id -> followed_id``).  Internally paths use ``src, mid, dst``.

Three 3-cycle counts are offered because repeated edges count differently:

* ``triangle_count_shuffle``   - every pair of edge rows ``a->b, b->c`` closed by
  at least one edge ``c->a``; repeated path edges multiply.
* ``triangle_count_broadcast`` - every edge row ``a->b`` times the number of
  distinct ``c`` with ``b->c`` and ``c->a``.
* ``triangle_count_simple``    - ordered triples on the simple graph (distinct
  edges, no self-follows); exactly three per directed cycle.

The counting versions never materialise the bag of paths: edges are first
collapsed to distinct pairs with a multiplicity, and the simple count
enumerates each cycle once from its lowest-degree node, which bounds the work
by ``O(E^1.5)`` even with accounts followed by a large share of all users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.skew import balanced_join

SRC, DST = "follower_id", "followed_id"


def induced_subgraph(edges: DataFrame, max_id: int = 20_000, src: str = SRC, dst: str = DST) -> DataFrame:
    """Edges whose two ids are both strictly below ``max_id`` (negatives pass).

    A plain filter: Catalyst pushes it into the Parquet scan."""
    return edges.filter((F.col(src) < max_id) & (F.col(dst) < max_id))


def simple_edges(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Distinct edges without self-follows: the simple directed graph."""
    return edges.select(src, dst).filter(F.col(src) != F.col(dst)).distinct()


def _pairs(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))


def two_hop_paths(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """One row per pair of edge rows ``a->b, b->c``: ``(src=a, mid=b, dst=c)``.

    A bag: repeated edges multiply and round trips ``a->b->a`` stay.  The
    equi-join shuffles on the middle node; a middle node that carries a large
    share of the paths (a heavily followed account) is split over tasks.
    """
    first = edges.select(F.col(src).alias("src"), F.col(dst).alias("mid"))
    second = edges.select(F.col(src).alias("mid"), F.col(dst).alias("dst"))
    return balanced_join(first, second, "mid").select("src", "mid", "dst")


def _closing(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Edge ``c->a`` keyed as the path endpoints ``(src=a, dst=c)`` it closes."""
    return edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"))


def closed_paths(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Two-hop paths ``a->b->c`` for which some edge ``c->a`` exists.

    A left semi join on both endpoints: a repeated closing edge does not
    multiply a path, and keying on two ids spreads paths of hub accounts.
    """
    paths = two_hop_paths(edges, src, dst)
    return paths.join(_closing(edges, src, dst), ["src", "dst"], "left_semi").select("src", "mid", "dst")


def closed_paths_broadcast(
    edges: DataFrame, src: str = SRC, dst: str = DST
) -> DataFrame:
    """For each edge row ``a->b``, one row per distinct ``c`` with ``b->c`` and
    ``c->a``: ``(src=a, mid=b, dst=c)``.

    Spark broadcasts the distinct edge set to both joins when its measured size is
    below the session's broadcast threshold.
    """
    distinct = _pairs(edges, src, dst).distinct()
    index = distinct
    rows = edges.select(F.col(src).alias("src"), F.col(dst).alias("mid"))
    step = balanced_join(rows, index.select(F.col("src").alias("mid"), "dst"), "mid")
    closing = index.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return step.join(closing, ["src", "dst"], "left_semi").select("src", "mid", "dst")


def _weighted(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct edges with their multiplicity ``w``: collapses repeats before
    any join, with map-side partial aggregation."""
    return _pairs(edges, src, dst).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def _counts_row(closed: DataFrame) -> DataFrame:
    c = F.coalesce(F.col("closed_paths"), F.lit(0)).cast("bigint")
    return closed.select(c.alias("closed_paths"), F.expr("coalesce(closed_paths, 0) div 3").alias("triangles"))


def closed_path_weight_shuffle(edges: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """One row ``closed_paths``: the number of rows ``closed_paths`` returns,
    computed over distinct edges weighted by multiplicity."""
    w = _weighted(edges, src, dst)
    first = w.select(F.col("src"), F.col("dst").alias("mid"), F.col("w").alias("w1"))
    second = w.select(F.col("src").alias("mid"), F.col("dst"), F.col("w").alias("w2"))
    paths = balanced_join(first, second, "mid")
    closed = paths.join(_closing(w, "src", "dst"), ["src", "dst"], "left_semi")
    return closed.agg(F.sum(F.col("w1") * F.col("w2")).alias("closed_paths"))


def triangle_count_shuffle(edges: DataFrame, max_id: int | None = 20_000, src: str = SRC, dst: str = DST) -> DataFrame:
    """``closed_paths`` and ``triangles = closed_paths div 3`` where repeated
    path edges multiply (edges capped below ``max_id`` first)."""
    e = edges if max_id is None else induced_subgraph(edges, max_id, src, dst)
    return _counts_row(closed_path_weight_shuffle(e, src, dst))


def closed_path_weight_broadcast(
    edges: DataFrame, src: str = SRC, dst: str = DST
) -> DataFrame:
    """One row ``closed_paths``: the number of rows ``closed_paths_broadcast``
    returns, computed over distinct edges weighted by multiplicity."""
    w = _weighted(edges, src, dst)
    index = w.select("src", "dst")
    step = balanced_join(
        w.select("src", F.col("dst").alias("mid"), "w"), index.select(F.col("src").alias("mid"), "dst"), "mid"
    )
    closing = index.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    closed = step.join(closing, ["src", "dst"], "left_semi")
    return closed.agg(F.sum("w").alias("closed_paths"))


def triangle_count_broadcast(
    edges: DataFrame,
    max_id: int | None = 50_000,
    src: str = SRC,
    dst: str = DST,
) -> DataFrame:
    """``closed_paths`` and ``triangles`` where each distinct closing node counts
    once per edge row."""
    e = edges if max_id is None else induced_subgraph(edges, max_id, src, dst)
    return _counts_row(closed_path_weight_broadcast(e, src, dst))


def directed_cycle_triples(simple: DataFrame, src: str = SRC, dst: str = DST) -> DataFrame:
    """Each directed 3-cycle of a simple graph once, as ``(a, b, c)`` with ``a``
    its lowest-ranked node (rank = total degree, then id).

    Wedges are only opened at a node towards higher-ranked neighbours, so a
    heavily followed account is almost never the opening node and the number of
    wedges stays within ``O(E^1.5)``.
    """
    e = _pairs(simple, src, dst)
    degree = (
        e.select(F.col("src").alias("node"))
        .unionAll(e.select(F.col("dst").alias("node")))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    ranked = e.join(degree.select(F.col("node").alias("src"), F.col("deg").alias("ds")), "src").join(
        degree.select(F.col("node").alias("dst"), F.col("deg").alias("dd")), "dst"
    )
    upward = (F.col("dd") > F.col("ds")) | ((F.col("dd") == F.col("ds")) & (F.col("dst") > F.col("src")))
    # a -> b with b above a, and c -> a with c above a
    out_up = ranked.filter(upward).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    in_up = ranked.filter(~upward).select(F.col("src").alias("c"), F.col("dst").alias("a"))
    wedges = out_up.join(in_up, "a")
    closing = e.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return wedges.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def triangle_count_simple(edges: DataFrame, max_id: int | None = 20_000, src: str = SRC, dst: str = DST) -> DataFrame:
    """Ordered 3-cycles of the simple graph (distinct edges, no self-follows):
    ``closed_paths`` = 3 per cycle, ``triangles`` = cycles."""
    e = edges if max_id is None else induced_subgraph(edges, max_id, src, dst)
    cycles = directed_cycle_triples(simple_edges(e, src, dst), src, dst)
    closed = cycles.agg((F.count(F.lit(1)) * 3).alias("closed_paths"))
    return _counts_row(closed)


def triangle_count_comparison(edges: DataFrame, max_id: int = 20_000, src: str = SRC, dst: str = DST) -> DataFrame:
    """The three cycle counts side by side at one cap."""
    capped = induced_subgraph(edges, max_id, src, dst)
    counts = {
        "shuffle_triangles": triangle_count_shuffle(capped, None, src, dst),
        "broadcast_triangles": triangle_count_broadcast(capped, None, src, dst),
        "simple_triangles": triangle_count_simple(capped, None, src, dst),
    }
    # Stack the three one-row results and fold them into columns with one
    # global aggregate.
    stacked = tagged_union({k: v.select("triangles") for k, v in counts.items()}, tag="kind")
    return stacked.agg(*[F.max(F.when(F.col("kind") == k, F.col("triangles"))).alias(k) for k in counts])


def tagged_union(parts: dict[str, DataFrame], tag: str = "origin") -> DataFrame:
    """Bag union of DataFrames with the same columns, each row tagged with the
    key of the DataFrame it came from."""
    frames = [df.withColumn(tag, F.lit(name)) for name, df in parts.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
