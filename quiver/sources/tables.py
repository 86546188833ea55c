"""Loaders for the typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def load_follows(spark: SparkSession, folder: str) -> DataFrame:
    """The follow graph: ``follower_id -> followed_id`` with its timestamps."""
    return load_table(spark, folder, "follows")


def load_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The follow graph as a bag of edges ``(follower_id, followed_id)``."""
    return load_follows(spark, folder).select("follower_id", "followed_id")


def load_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The sparse matrix in coordinate form ``(i, j, v)``."""
    return load_table(spark, folder, "matrix_entries").select("i", "j", "v")
