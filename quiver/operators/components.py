"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.session import cut_lineage


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is its smallest node.

    Alternates two star steps until nothing moves: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour.  The number of
    links never grows and a long chain halves at each step, so the rounds follow the
    logarithm of the longest path.  Each round is checkpointed to the shared folder;
    only a count and a checksum reach the driver.  Links with a null end and links
    of a node to itself say nothing about other nodes: the former are ignored, the
    latter make the node a component of its own.
    """
    links = links.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null")
    nodes = links.select("u").union(links.select("v")).distinct()
    stars, before = cut_lineage(_towards_larger(links.where("u <> v").distinct())), None
    while (state := _checksum(stars)) != before:
        stars, before = cut_lineage(_star(_star(stars, larger=True), larger=False)), state
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (
        nodes.withColumnRenamed("u", "node")
        .join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def _towards_larger(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``u`` to its smaller end ``v``."""
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the not larger) neighbours of each node to its smallest one."""
    sides = links.union(links.select("v", "u")).toDF("u", "v") if larger else links
    smallest = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = sides.join(smallest, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", "m"))
    return _towards_larger(moved.where("u <> v"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
