"""Parsers for the raw text formats.

Input is a *lines* DataFrame: one row per raw line with ``line_id`` (unique),
``file``, ``line_no`` and ``line`` (the text without its terminator).  Each
parser adds typed fields and a ``status`` column:

* ``valid``   - the line yields a record;
* ``skipped`` - the format ignores the line (blank, wrong shape);
* ``invalid`` - the line has the right shape but a field does not parse.

``valid_rows`` keeps the records, ``quarantine`` keeps everything else with the
reason, so every line lands in exactly one of the two.  All rules are built-in
column expressions: no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions.parse import (
    field,
    finite_double,
    nonempty_tokens,
    split_fields,
    strict_long,
    trim_blanks,
)
from quiver.sources.folders import numbered_lines

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

VALID, SKIPPED, INVALID = "valid", "skipped", "invalid"


def load_lines(spark: SparkSession, path: str, file_prefix: str | None = None) -> DataFrame:
    """Read raw lines from a lines table (``*.parquet``) or from a folder of headerless text files.

    A lines table has ``line_id, file, line_no, line``; ``file_prefix`` keeps only the
    lines of files under that folder, e.g. ``counts/``, which is pushed into the scan.
    Text files are numbered by :func:`~quiver.sources.folders.numbered_lines`.
    """
    if not path.rstrip("/").endswith(".parquet"):
        return numbered_lines(spark, path, file_prefix or "")
    df = spark.read.parquet(path).select("line_id", "file", "line_no", "line")
    if file_prefix is not None:
        df = df.filter(F.col("file").startswith(file_prefix))
    return df


def _status(skip: Column, valid: Column) -> Column:
    return F.when(skip, F.lit(SKIPPED)).when(valid, F.lit(VALID)).otherwise(F.lit(INVALID))


def parse_edges(lines: DataFrame) -> DataFrame:
    """Strict edge rule: ``follower,followed``.

    Split on ``,`` and drop trailing empty fields; a line without exactly two
    fields is skipped; both fields must be integers within 64 bits.  So ``1,2,``
    is the edge 1->2, ``1,2,3`` and ``1,,2`` are skipped and ``a,b`` is invalid.
    """
    parts = split_fields(F.col("line"), ",", ",")
    src, dst = strict_long(field(parts, 0)), strict_long(field(parts, 1))
    return lines.select(
        "*",
        src.alias("follower_id"),
        dst.alias("followed_id"),
        _status(F.size(parts) != 2, src.isNotNull() & dst.isNotNull()).alias("status"),
    )


def parse_edges_lenient(lines: DataFrame) -> DataFrame:
    """Lenient edge rule: the first two non-empty comma-separated tokens.

    A line without tokens is skipped, one token is invalid, later tokens are
    ignored.  So ``1,,2`` and ``1,2,3`` are both 1->2.
    """
    tokens = nonempty_tokens(F.col("line"), ",")
    src, dst = strict_long(field(tokens, 0)), strict_long(field(tokens, 1))
    n = F.size(tokens)
    return lines.select(
        "*",
        src.alias("follower_id"),
        dst.alias("followed_id"),
        _status(n == 0, (n >= 2) & src.isNotNull() & dst.isNotNull()).alias("status"),
    )


def parse_edges_text_ids(lines: DataFrame) -> DataFrame:
    """Lenient tokens, keeping the followed id verbatim as text (``007`` != ``7``)."""
    tokens = nonempty_tokens(F.col("line"), ",")
    n = F.size(tokens)
    return lines.select(
        "*",
        field(tokens, 0).alias("follower"),
        field(tokens, 1).alias("followed"),
        _status(n == 0, n >= 2).alias("status"),
    )


def parse_count_pairs(lines: DataFrame) -> DataFrame:
    """``user,count`` lines: empty lines skipped, split on ``,`` dropping trailing
    empty fields, the first two fields integers, later fields ignored."""
    parts = split_fields(F.col("line"), ",", ",")
    user, count = strict_long(field(parts, 0)), strict_long(field(parts, 1))
    return lines.select(
        "*",
        user.alias("user_id"),
        count.alias("followers"),
        _status(F.col("line") == "", user.isNotNull() & count.isNotNull()).alias("status"),
    )


def parse_frequency_pairs(lines: DataFrame) -> DataFrame:
    """``count,users`` lines separated by a comma or a run of spaces and tabs."""
    parts = split_fields(F.col("line"), r",|[ \t]+", r"[, \t]")
    value, n = strict_long(field(parts, 0)), strict_long(field(parts, 1))
    return lines.select(
        "*",
        value.alias("followers"),
        n.alias("users"),
        _status(F.col("line") == "", value.isNotNull() & n.isNotNull()).alias("status"),
    )


def parse_values(lines: DataFrame) -> DataFrame:
    """One finite decimal number per line, spaces and tabs around it allowed."""
    text = trim_blanks(F.col("line"))
    value = finite_double(text)
    return lines.select(
        "*",
        value.alias("value"),
        _status(text == "", value.isNotNull()).alias("status"),
    )


def parse_matrix_entries(lines: DataFrame) -> DataFrame:
    """``row col value`` lines; fields are runs of characters other than space
    and tab, the first three must be integers, extra fields are ignored."""
    text = trim_blanks(F.col("line"))
    parts = F.split(text, r"[ \t]+", -1)
    i, j, v = (strict_long(field(parts, k)) for k in range(3))
    return lines.select(
        "*",
        i.alias("i"),
        j.alias("j"),
        v.alias("v"),
        _status(text == "", i.isNotNull() & j.isNotNull() & v.isNotNull()).alias("status"),
    )


def parse_product_cells(lines: DataFrame) -> DataFrame:
    """``row:col<sep>value`` lines; ``:``, ``,`` or a run of spaces and tabs
    separate fields, the first three must be integers."""
    text = trim_blanks(F.col("line"))
    parts = split_fields(text, r":|,|[ \t]+", r"[:, \t]")
    i, j, v = (strict_long(field(parts, k)) for k in range(3))
    return lines.select(
        "*",
        i.alias("i"),
        j.alias("j"),
        v.alias("v"),
        _status(text == "", i.isNotNull() & j.isNotNull() & v.isNotNull()).alias("status"),
    )


def valid_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """The records of the valid lines, as ``line_id`` plus ``columns``."""
    return parsed.filter(F.col("status") == VALID).select("line_id", *columns)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that gave no record, with ``reason`` = ``skipped`` or ``invalid``."""
    return parsed.filter(F.col("status") != VALID).select(
        "line_id", "file", "line_no", "line", F.col("status").alias("reason")
    )

