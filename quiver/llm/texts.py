"""What the text operators share: reading documents and dropping rejected ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: The Arrow types of the columns that Python code returns, by their SQL names.
ARROW = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<binary>": pa.list_(pa.binary()),
}


def record_batch(types: dict[str, str], *columns: list) -> pa.RecordBatch:
    """A batch of ``columns`` with the names and SQL types of ``types``."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, ARROW[t]) for c, t in zip(columns, types.values())]
    return pa.RecordBatch.from_arrays(arrays, names=list(types))


def ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


def map_texts(docs: DataFrame, of: Callable[[str], tuple], types: dict[str, str]) -> DataFrame:
    """``doc_id`` and what ``of`` makes of each text, as columns ``types``; a null text counts as empty."""
    types = {"doc_id": "long"} | types

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [of(text.as_py()) for text in batch["text"]]
            yield record_batch(types, batch["doc_id"], *([f[i] for f in found] for i in range(len(types) - 1)))

    return id_and_text(docs).mapInArrow(batches, ddl(types))


def bound_batches(spark: SparkSession, most: int = 16 << 20) -> None:
    """Have Spark hand Python at most ``most`` bytes at a time, as texts may be long.

    A smaller limit of the session stays as it is.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).rstrip("bB")) > most:
        spark.conf.set(key, most)


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as an empty one."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``rejected``; a null id never is."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def sampled(docs: DataFrame, total: int, wanted: int) -> DataFrame:
    """About ``wanted`` of the ``total`` rows of ``docs``, always the same ones, chosen by their ``doc_id``."""
    parts = 1 << 30
    return docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(parts)) < int(parts * min(1, wanted / max(1, total))))


def join_spread(rows: DataFrame, groups: DataFrame, on: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row for each value of ``on`` that repeats.

    A value that many rows share is dealt over ``salts`` keys by ``doc_id``, and adaptive
    execution can split those further, so no single task gets all its rows.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(copies, [on, "_salt"], how).drop("_salt")
