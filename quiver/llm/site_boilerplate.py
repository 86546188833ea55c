"""Boilerplate lines: those found on many distinct sites.

How far a line spreads is estimated by one small HyperLogLog sketch per line, which
aggregation merges.  Only lines whose estimate is near the threshold are
counted exactly.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.texts import join_spread
from quiver.sources.tables import load_table

FEWEST_SITES = 5
SKETCH_BITS = 8  # 256 registers: a standard error of 6.5 %
NEAR = 0.3  # part of the threshold within which an estimate may mislead


def line_key(line: Column) -> Column:
    """128 bits that stand for a line, whatever its case and outer white space."""
    normal = F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.struct(F.xxhash64(normal).alias("a"), F.xxhash64(F.lit("line"), normal).alias("b"))


def spread_lines(docs: DataFrame, fewest_sites: int = FEWEST_SITES) -> DataFrame:
    """``line`` (a key) of each line that at least ``fewest_sites`` sites have."""
    lines = docs.select("doc_id", "site", F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''")
    keyed = lines.select("doc_id", "site", line_key(F.col("line")).alias("line"))
    sketches = keyed.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
    estimates = sketches.select("line", F.hll_sketch_estimate("sites").alias("sites"))
    sure = estimates.where(F.col("sites") > fewest_sites * (1 + NEAR)).select("line")
    near = estimates.where(F.col("sites").between(fewest_sites * (1 - NEAR), fewest_sites * (1 + NEAR))).select("line")
    exact = join_spread(keyed, near, "line").select("site", "line").distinct().groupBy("line").count()
    return sure.union(exact.where(F.col("count") >= fewest_sites).select("line"))


def remove_boilerplate(docs: DataFrame, site: str, fewest_sites: int = FEWEST_SITES) -> DataFrame:
    """``docs`` without the lines that at least ``fewest_sites`` values of column ``site`` share.

    Adds ``removed_lines`` in place of any column so named.  Blank lines stay.  A null site
    counts as no site, a null text stays null, and rows of one ``doc_id`` are cleaned alike.
    """
    rows = docs.select("doc_id", F.col(site).alias("site"), "text").where("text is not null")
    spread = spread_lines(rows.where("site is not null"), fewest_sites)
    owned = rows.select("doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where("trim(line) <> ''")
    found = join_spread(owned.withColumn("key", line_key(F.col("line"))), spread.withColumnRenamed("line", "key"), "key")
    found = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_lines", line))
    cut = F.col("_lines").isNotNull() & F.col("text").isNotNull()
    joined = docs.drop("removed_lines").join(found, docs["doc_id"].eqNullSafe(F.col("_id")), "left")
    return joined.select(
        *[F.when(cut, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "removed_lines"],
        F.when(cut, F.size(lines) - F.size(kept)).otherwise(0).alias("removed_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without lines that many sources share."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, "source")
