"""Batch jobs over raw text lines.

Every job reads text files or a lines table (``line_id, file, line_no, line``),
splits the lines into records and a quarantine of those that gave none (with the
reason), and writes its stages as headerless text.  Parsing is pure column
expressions, cheap enough to repeat for the quarantine and the results; the input
is never cached.  Each job returns its final result as a DataFrame.

The functions named after a query (``follower_count_job`` and so on) run the
job on the tables in a folder and write under a fresh folder inside the
shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import degrees, graph, matrix
from quiver.operators.ranking import with_positions
from quiver.sources import (
    load_edges,
    load_lines,
    parse_count_pairs,
    parse_edges,
    parse_edges_lenient,
    parse_frequency_pairs,
    parse_matrix_entries,
    parse_product_cells,
    parse_values,
    quarantine,
    set_aside,
    valid_rows,
    write_delimited,
    write_matrix,
)
from quiver.sources.sinks import matrix_cell_line
from quiver.session import cut_lineage, fresh_dir

# -- parse-only queries --------------------------------------------------------


def _lines(spark: SparkSession, folder: str, table: str, prefix: str | None = None) -> DataFrame:
    return load_lines(spark, f"{folder}/{table}.parquet", prefix)


_INT = "'[+-]?[0-9]+'"

READ_EDGES_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS follower_id, CAST(f[2] AS BIGINT) AS followed_id
FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM follow_lines)
WHERE len(f) = 2 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges of the raw edge lines under the strict two-field rule."""
    parsed = set_aside(parse_edges(_lines(spark, folder, "follow_lines")), fresh_dir(spark, "rejected-edges"))
    return valid_rows(parsed, "follower_id", "followed_id")


READ_EDGES_LENIENT_SQL = f"""
SELECT line_id, CAST(t[1] AS BIGINT) AS follower_id, CAST(t[2] AS BIGINT) AS followed_id
FROM (SELECT line_id, list_filter(string_split(line, ','), lambda x: x <> '') AS t FROM follow_lines)
WHERE len(t) >= 2 AND regexp_full_match(t[1], {_INT}) AND regexp_full_match(t[2], {_INT})
  AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL
"""


def read_edges_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges from the first two non-empty comma-separated tokens."""
    parsed = set_aside(parse_edges_lenient(_lines(spark, folder, "follow_lines")), fresh_dir(spark, "rejected-edges"))
    return valid_rows(parsed, "follower_id", "followed_id")


EDGE_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file, line_no,
       CASE WHEN len(f) <> 2 THEN 'skipped' ELSE 'invalid' END AS reason
FROM (SELECT line_id, file, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM follow_lines)
WHERE NOT (len(f) = 2 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
"""


def edge_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw edge lines the strict rule skips or rejects, with the reason."""
    return quarantine(parse_edges(_lines(spark, folder, "follow_lines"))).select("line_id", "file", "line_no", "reason")


READ_COUNT_PAIRS_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS followers
FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f
      FROM count_lines WHERE starts_with(file, 'counts/') AND line <> '')
WHERE len(f) >= 2 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def read_count_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``user,count`` pairs from the files under ``counts/``."""
    parsed = set_aside(parse_count_pairs(_lines(spark, folder, "count_lines", "counts/")), fresh_dir(spark, "rejected-counts"))
    return valid_rows(parsed, "user_id", "followers")


READ_FREQUENCY_PAIRS_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS followers, CAST(f[2] AS BIGINT) AS users
FROM (SELECT line_id, regexp_split_to_array(regexp_replace(line, '[, \\t]+$', ''), ',|[ \\t]+') AS f
      FROM count_lines WHERE starts_with(file, 'grouped/') AND line <> '')
WHERE len(f) >= 2 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def read_frequency_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``count,users`` pairs from the files under ``grouped/``."""
    parsed = set_aside(parse_frequency_pairs(_lines(spark, folder, "count_lines", "grouped/")), fresh_dir(spark, "rejected-frequencies"))
    return valid_rows(parsed, "followers", "users")


_DEC = "'[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?'"

_VALUES_CTE = f"""
v AS (SELECT line_id, line, TRY_CAST(t AS DOUBLE) AS value
      FROM (SELECT line_id, line, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM value_lines)
      WHERE t <> '' AND regexp_full_match(t, {_DEC}))
"""

READ_VALUES_SQL = f"""
WITH {_VALUES_CTE}
SELECT line_id, value FROM v WHERE isfinite(value)
"""


def read_values(spark: SparkSession, folder: str) -> DataFrame:
    """Finite decimal values, one per valid line of ``value_lines``."""
    return valid_rows(set_aside(parse_values(_lines(spark, folder, "value_lines")), fresh_dir(spark, "rejected-values")), "value")


POINT_VALUE_FREQUENCY_SQL = f"""
WITH {_VALUES_CTE}
SELECT value, count(*) AS n FROM v WHERE isfinite(value) GROUP BY value
"""


def point_value_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each numeric point value occurs (``7``, ``+7`` and ``7.0`` are one)."""
    return degrees.value_frequency(read_values(spark, folder), "value")


LINE_FREQUENCY_SQL = """
SELECT line, count(*) AS n FROM value_lines GROUP BY line
"""


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact raw point line occurs, invalid lines included."""
    return degrees.value_frequency(_lines(spark, folder, "value_lines"), "line")


_ENTRY_CTE = f"""
e AS (SELECT line_id, CAST(f[1] AS BIGINT) AS i, CAST(f[2] AS BIGINT) AS j, CAST(f[3] AS BIGINT) AS v
      FROM (SELECT line_id, regexp_split_to_array(t, '[ \\t]+') AS f
            FROM (SELECT line_id, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS t
                  FROM matrix_lines WHERE starts_with(file, 'entries/'))
            WHERE t <> '')
      WHERE len(f) >= 3 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
        AND regexp_full_match(f[3], {_INT}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
"""

READ_MATRIX_ENTRIES_SQL = f"""
WITH {_ENTRY_CTE}
SELECT line_id, i, j, v FROM e
"""


def read_matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``row col value`` entries from the files under ``entries/``."""
    parsed = set_aside(parse_matrix_entries(_lines(spark, folder, "matrix_lines", "entries/")), fresh_dir(spark, "rejected-entries"))
    return valid_rows(parsed, "i", "j", "v")


_CELL_CTE = f"""
c AS (SELECT line_id, CAST(f[1] AS BIGINT) AS i, CAST(f[2] AS BIGINT) AS j, CAST(f[3] AS BIGINT) AS v
      FROM (SELECT line_id, regexp_split_to_array(regexp_replace(t, '[:, \\t]+$', ''), ':|,|[ \\t]+') AS f
            FROM (SELECT line_id, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS t
                  FROM matrix_lines WHERE starts_with(file, 'cells/'))
            WHERE t <> '')
      WHERE len(f) >= 3 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
        AND regexp_full_match(f[3], {_INT}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
"""

READ_PRODUCT_CELLS_SQL = f"""
WITH {_CELL_CTE}
SELECT line_id, i, j, v FROM c
"""


def read_product_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``row:col,value`` cells from the files under ``cells/``."""
    parsed = set_aside(parse_product_cells(_lines(spark, folder, "matrix_lines", "cells/")), fresh_dir(spark, "rejected-cells"))
    return valid_rows(parsed, "i", "j", "v")


# -- jobs ------------------------------------------------------------------------


def _read_pairs(spark: SparkSession, path: str, a: str, b: str, sep: str = ",") -> DataFrame:
    return spark.read.schema(f"{a} bigint, {b} bigint").option("sep", sep).csv(path)


def count_followers_job(spark: SparkSession, lines_path: str, output: str, quarantine_dir: str | None = None) -> DataFrame:
    """Raw edge lines (lenient rule) to ``user,count`` lines in ``output``."""
    staged = set_aside(parse_edges_lenient(load_lines(spark, lines_path)), quarantine_dir or f"{output}-quarantine")
    counts = degrees.follower_count(valid_rows(staged, "followed_id"))
    write_delimited(counts.select("followed_id", "followers"), output)
    return _read_pairs(spark, output, "followed_id", "followers")


def follower_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Follower counts of the raw edge lines of ``follow_lines``."""
    return count_followers_job(spark, f"{folder}/follow_lines.parquet", fresh_dir(spark, "follower-counts"))


def _write_sorted_counts(values: DataFrame, tiebreak: str, output: str) -> DataFrame:
    """Positions of ``followers`` descending, written one count per line as a
    single ordered file; returns ``position, followers``."""
    positioned = degrees.sorted_values(values, "followers", tiebreak)
    write_delimited(positioned.select("followers"), output, single_file=True, order_by=[F.col("position")])
    return positioned


def sort_counts_job(spark: SparkSession, lines_path: str, output: str, quarantine_dir: str | None = None) -> DataFrame:
    """``user,count`` lines to every count in descending order, ids dropped."""
    lines = load_lines(spark, lines_path, "counts/")
    staged = set_aside(parse_count_pairs(lines), quarantine_dir or f"{output}-quarantine")
    result = _write_sorted_counts(valid_rows(staged, "followers"), "line_id", output)
    return result


def follower_count_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted counts of the ``counts/`` files of ``count_lines``."""
    return sort_counts_job(spark, f"{folder}/count_lines.parquet", fresh_dir(spark, "sorted-counts"))


def frequency_job(spark: SparkSession, lines_path: str, output: str, quarantine_dir: str | None = None) -> DataFrame:
    """``user,count`` lines to ``count,users`` lines in one file."""
    lines = load_lines(spark, lines_path, "counts/")
    staged = set_aside(parse_count_pairs(lines), quarantine_dir or f"{output}-quarantine")
    freq = degrees.count_frequency(valid_rows(staged, "followers"))
    write_delimited(freq.select("followers", "users"), output, single_file=True)
    return _read_pairs(spark, output, "followers", "users")


def follower_count_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count frequencies of the ``counts/`` files of ``count_lines``."""
    return frequency_job(spark, f"{folder}/count_lines.parquet", fresh_dir(spark, "count-frequency"))


def histogram_job(spark: SparkSession, lines_path: str, quarantine_dir: str) -> DataFrame:
    """``count,users`` lines summed into the four follower bins."""
    staged = set_aside(parse_frequency_pairs(load_lines(spark, lines_path, "grouped/")), quarantine_dir)
    return degrees.degree_histogram(valid_rows(staged, "followers", "users"), "followers", "users")


def follower_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Four-bin histogram of the ``grouped/`` files of ``count_lines``."""
    return histogram_job(spark, f"{folder}/count_lines.parquet", fresh_dir(spark, "histogram-quarantine"))


def distribution_head_job(
    spark: SparkSession, lines_path: str, quarantine_dir: str, output: str, max_value: int = 10
) -> DataFrame:
    """``count,users`` lines with a count of at most ``max_value``, unsummed, written to ``output``."""
    staged = set_aside(parse_frequency_pairs(load_lines(spark, lines_path, "grouped/")), quarantine_dir)
    head = degrees.distribution_head(valid_rows(staged, "followers", "users"), "followers", max_value)
    head.select("followers", "users").write.parquet(output)
    return spark.read.schema("followers long, users long").parquet(output)


def follower_distribution_head_job(spark: SparkSession, folder: str) -> DataFrame:
    """Low end of the distribution from the ``grouped/`` files of ``count_lines``."""
    quarantine_dir, output = fresh_dir(spark, "head-quarantine"), fresh_dir(spark, "distribution-head")
    return distribution_head_job(spark, f"{folder}/count_lines.parquet", quarantine_dir, output)


def statistics_chain_job(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Raw edge lines to counts, sorted counts, frequencies and the histogram,
    each stage written under ``output``; returns the histogram."""
    staged = set_aside(parse_edges_lenient(load_lines(spark, lines_path)), f"{output}/quarantine")
    counts = degrees.follower_count(valid_rows(staged, "followed_id"))
    write_delimited(counts.select("followed_id", "followers"), f"{output}/counts")
    counts = _read_pairs(spark, f"{output}/counts", "followed_id", "followers")
    _write_sorted_counts(counts, "followed_id", f"{output}/sorted")
    freq = degrees.count_frequency(counts)
    write_delimited(freq.select("followers", "users"), f"{output}/frequency", single_file=True)
    hist = degrees.degree_histogram(_read_pairs(spark, f"{output}/frequency", "followers", "users"), "followers", "users")
    write_delimited(hist, f"{output}/histogram", single_file=True)
    return spark.read.schema("bucket int, label string, users bigint").csv(f"{output}/histogram")


def follower_statistics_chain_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole follower-statistics chain over ``follow_lines``."""
    return statistics_chain_job(spark, f"{folder}/follow_lines.parquet", fresh_dir(spark, "follower-chain"))


def count_lines_chain_job(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """``user,count`` lines to sorted counts, frequencies and the histogram,
    each written under ``output``; returns the histogram."""
    staged = set_aside(parse_count_pairs(load_lines(spark, lines_path, "counts/")), f"{output}/quarantine")
    values = valid_rows(staged, "followers")
    _write_sorted_counts(values, "line_id", f"{output}/sorted")
    freq = degrees.count_frequency(values)
    write_delimited(freq.select("followers", "users"), f"{output}/frequency", single_file=True)
    hist = degrees.degree_histogram(_read_pairs(spark, f"{output}/frequency", "followers", "users"), "followers", "users")
    write_delimited(hist, f"{output}/histogram", single_file=True)
    return spark.read.schema("bucket int, label string, users bigint").csv(f"{output}/histogram")


def count_lines_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The follow-on chain over the ``counts/`` files of ``count_lines``."""
    return count_lines_chain_job(spark, f"{folder}/count_lines.parquet", fresh_dir(spark, "count-chain"))


def triangle_job(spark: SparkSession, lines_path: str, output: str, variant: str = "shuffle") -> DataFrame:
    """Directed 3-cycle counts of raw edge lines (strict rule), written as one
    ``closed_paths,triangles`` line and returned as one row."""
    staged = set_aside(parse_edges(load_lines(spark, lines_path)), f"{output}/quarantine")
    edges = valid_rows(staged, "follower_id", "followed_id")
    if variant == "shuffle":
        counts = graph.triangle_count_shuffle(edges, 20_000)
    elif variant == "broadcast":
        counts = graph.triangle_count_broadcast(edges, 50_000)
    else:
        raise ValueError(f"unknown variant {variant!r}")
    write_delimited(counts, f"{output}/counts", single_file=True)
    return spark.read.schema("closed_paths bigint, triangles bigint").csv(f"{output}/counts")


def triangle_count_shuffle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle count below id 20,000 of ``follow_lines``, path edges multiplying."""
    return triangle_job(spark, f"{folder}/follow_lines.parquet", fresh_dir(spark, "triangles-shuffle"), "shuffle")


def triangle_count_broadcast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle count below id 50,000 of ``follow_lines``, closing nodes once each."""
    return triangle_job(spark, f"{folder}/follow_lines.parquet", fresh_dir(spark, "triangles-broadcast"), "broadcast")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cells ``i, j, v`` that a job wrote as text under ``path``."""
    return valid_rows(parse_product_cells(load_lines(spark, path)), "i", "j", "v").drop("line_id")


def matrix_square_job(
    spark: SparkSession,
    lines_path: str,
    partials: str,
    output: str,
    strategy: str = "outer",
    max_index: int | None = None,
    sep: str = ",",
) -> DataFrame:
    """Square the matrix of raw ``row col value`` lines in two stages.

    Stage one writes every unsummed partial product as a ``row:col value``
    line to ``partials``; stage two reads those lines back, sums them per cell
    and writes ``row:col<sep>value`` lines to ``output``.
    """
    staged = set_aside(parse_matrix_entries(load_lines(spark, lines_path, "entries/")), f"{output}-quarantine")
    a = valid_rows(staged, "i", "j", "v")
    if max_index is not None:
        a = matrix.crop_matrix(a, max_index)
    products = matrix.products(a, a, strategy)
    products.select(matrix_cell_line(" ").alias("value")).write.mode("overwrite").text(partials)
    cells = matrix.sum_cells(read_cells(spark, partials))
    write_matrix(cells, output, sep)
    return read_cells(spark, output)


def matrix_square_outer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Square of the ``entries/`` lines of ``matrix_lines``, indices up to
    115,000, column-by-row, written as ``row:col<tab>value``."""
    work = fresh_dir(spark, "matrix-outer")
    return matrix_square_job(
        spark, f"{folder}/matrix_lines.parquet", f"{work}/partials", f"{work}/product", "outer", 115_000, "\t"
    )


def matrix_square_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Square of the ``entries/`` lines of ``matrix_lines``, no cap, through a
    15 x 15 grid, written as ``row:col,value``."""
    work = fresh_dir(spark, "matrix-grid")
    return matrix_square_job(spark, f"{folder}/matrix_lines.parquet", f"{work}/partials", f"{work}/product", "grid")


CELL_LINES_SUM_JOB_SQL = f"""
WITH {_CELL_CTE}
SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM c GROUP BY i, j
"""


def cell_sum_job(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Sum ``row:col,value`` cell lines per cell; quarantine bad lines."""
    staged = set_aside(parse_product_cells(load_lines(spark, lines_path, "cells/")), f"{output}-quarantine")
    cells = matrix.sum_cells(valid_rows(staged, "i", "j", "v"))
    write_matrix(cells, output, ",")
    return read_cells(spark, output)


def cell_lines_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cell sums of the ``cells/`` files of ``matrix_lines``."""
    return cell_sum_job(spark, f"{folder}/matrix_lines.parquet", fresh_dir(spark, "cell-sums"))


MATRIX_PRODUCT_JOB_SQL = f"""
WITH {_ENTRY_CTE}, {_CELL_CTE}
SELECT e.i, c.j, CAST(sum(e.v * c.v) AS BIGINT) AS v FROM e JOIN c ON e.j = c.i GROUP BY e.i, c.j
"""


def multiply_saved_job(spark: SparkSession, entries_path: str, cells_path: str, output: str) -> DataFrame:
    """Multiply the matrix of ``row col value`` lines by the saved product of an earlier run.

    The result is written as ``row:col,value`` lines to ``<output>/product``, which a further
    run can take as its ``cells_path``; rejected lines go to ``<output>/quarantine``.
    """
    entries = set_aside(parse_matrix_entries(load_lines(spark, entries_path, "entries/")), f"{output}/quarantine/entries")
    cells = set_aside(parse_product_cells(load_lines(spark, cells_path, "cells/")), f"{output}/quarantine/cells")
    write_matrix(matrix.matmul(valid_rows(entries, "i", "j", "v"), valid_rows(cells, "i", "j", "v")), f"{output}/product")
    return read_cells(spark, f"{output}/product")


def matrix_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``entries/`` matrix of ``matrix_lines`` times the cells of its ``cells/`` files."""
    lines = f"{folder}/matrix_lines.parquet"
    return multiply_saved_job(spark, lines, lines, fresh_dir(spark, "matrix-product"))


FOLLOW_GRAPH_MATRIX_JOB_SQL = """
WITH u AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS n
           FROM (SELECT follower_id AS id FROM follows UNION SELECT followed_id FROM follows))
SELECT a.n AS i, b.n AS j, count(*) AS v
FROM follows JOIN u a ON a.id = follower_id JOIN u b ON b.id = followed_id GROUP BY ALL
"""


def graph_matrix_job(edges: DataFrame, output: str) -> DataFrame:
    """Write the follow graph as a matrix that the matrix jobs can read.

    Users are numbered from 0 in the order of their ids; ``<output>/users`` holds
    ``user_id, number``.  ``<output>/entries`` gets ``row col value`` lines: follower, followed
    user and how often that edge occurs.  Returns these as ``i, j, v``.
    """
    spark = edges.sparkSession
    ids = edges.select(F.col("follower_id").alias("user_id")).union(edges.select("followed_id")).distinct()
    placed = with_positions(ids, [F.col("user_id")], "place")
    placed.select("user_id", (F.col("place") - 1).alias("number")).write.mode("overwrite").parquet(f"{output}/users")
    users = spark.read.schema("user_id long, number long").parquet(f"{output}/users")
    counts = edges.groupBy("follower_id", "followed_id").agg(F.count("*").alias("v"))
    numbered = counts.join(users.toDF("follower_id", "i"), "follower_id").join(users.toDF("followed_id", "j"), "followed_id")
    write_delimited(numbered.select("i", "j", "v"), f"{output}/entries", " ")
    return spark.read.schema("i long, j long, v long").option("sep", " ").csv(f"{output}/entries")


def follow_graph_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """``follows`` as a sparse matrix of consecutively numbered users."""
    return graph_matrix_job(load_edges(spark, folder), fresh_dir(spark, "graph-matrix"))


def load_edge_text(spark: SparkSession, lines_path: str, table: str, quarantine_dir: str) -> DataFrame:
    """Load raw edge lines into a typed edge table that reruns keep correct.

    The edge table and the quarantine are partitioned by source file and written with
    dynamic partition overwrite, so a rerun replaces what it wrote for a file and never
    appends a second copy.  Both get one row without a record for each file read: a
    file whose lines all became valid, or all invalid, thus replaces its old rows too.
    """
    lines = load_lines(spark, lines_path)
    parsed, files = parse_edges(lines), lines.select("file").distinct()
    edges = valid_rows(parsed, "file", "line_no", "follower_id", "followed_id")
    for rows, path in ((edges, table), (quarantine(parsed), quarantine_dir)):
        marked = rows.unionByName(files, allowMissingColumns=True).hint("rebalance", "file")  # few files a source, several for a large one
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path)
    columns = edges.schema
    loaded = spark.read.schema(columns).parquet(table).where("follower_id is not null")
    return loaded.select("line_id", "file", "line_no", "follower_id", "followed_id")


def edge_text_load(spark: SparkSession, folder: str) -> DataFrame:
    """The typed edge table of ``follow_lines``."""
    work = fresh_dir(spark, "edge-load")
    return load_edge_text(spark, f"{folder}/follow_lines.parquet", f"{work}/edges", f"{work}/quarantine")


#: How the files under each folder are parsed, and the columns of their table.
FOLDERS = {
    "edges": (parse_edges, ["follower_id", "followed_id"]),
    "counts": (parse_count_pairs, ["user_id", "followers"]),
    "grouped": (parse_frequency_pairs, ["followers", "users"]),
    "points": (parse_values, ["value"]),
    "entries": (parse_matrix_entries, ["i", "j", "v"]),
    "cells": (parse_product_cells, ["i", "j", "v"]),
}


def load_text_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of raw text files of all kinds and count the lines of each file.

    The folder that a file lies in says how it is parsed; other files are left out.  The
    records of each kind go to the table ``<output>/<kind>`` and the other lines, with
    their file, number and reason, to ``<output>/quarantine/<kind>``; a rerun replaces
    both.  Returns ``file, lines, valid, skipped, invalid``.
    """
    lines, statuses = load_lines(spark, folder), []
    for kind, (parse, columns) in FOLDERS.items():
        parsed = set_aside(parse(lines.where(F.col("file").startswith(f"{kind}/"))), f"{output}/quarantine/{kind}")
        valid_rows(parsed, "file", "line_no", *columns).write.mode("overwrite").parquet(f"{output}/{kind}")
        statuses.append(parsed.select("file", "status"))
    counts = [F.count_if(F.col("status") == status).alias(status) for status in ("valid", "skipped", "invalid")]
    return reduce(DataFrame.union, statuses).groupBy("file").agg(F.count("*").alias("lines"), *counts)


EXPORTED_COUNTS_AUDIT_JOB_SQL = f"""
WITH exported AS (SELECT user_id, min(followers) AS low, max(followers) AS high FROM ({READ_COUNT_PAIRS_SQL}) GROUP BY user_id),
     actual AS (SELECT followed_id AS user_id, count(*) AS actual FROM follows GROUP BY followed_id)
SELECT user_id, CASE WHEN low = high THEN low END AS exported, coalesce(actual, 0) AS actual,
       CASE WHEN low IS NULL THEN 'missing' WHEN low <> high THEN 'conflict'
            WHEN low = coalesce(actual, 0) THEN 'match' ELSE 'differs' END AS status
FROM exported FULL JOIN actual USING (user_id)
"""


def audit_counts_job(spark: SparkSession, lines_path: str, edges: DataFrame, quarantine_dir: str) -> DataFrame:
    """Compare exported ``user,count`` lines with the follower counts of ``edges``."""
    staged = set_aside(parse_count_pairs(load_lines(spark, lines_path, "counts/")), quarantine_dir)
    return degrees.audited_counts(valid_rows(staged, "user_id", "followers"), edges)


def exported_counts_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``counts/`` files of ``count_lines`` against ``follows``."""
    return audit_counts_job(spark, f"{folder}/count_lines.parquet", load_edges(spark, folder), fresh_dir(spark, "rejected-counts"))


OVERTAKEN_ACCOUNTS_SQL = f"""
WITH accounts AS (SELECT user_id, exported, actual FROM ({EXPORTED_COUNTS_AUDIT_JOB_SQL}) WHERE exported IS NOT NULL)
SELECT a.user_id, a.exported, a.actual,
       count(*) FILTER (b.exported < a.exported AND b.actual > a.actual) AS overtaken_by,
       count(*) FILTER (b.exported > a.exported AND b.actual < a.actual) AS overtook
FROM accounts a CROSS JOIN accounts b GROUP BY a.user_id, a.exported, a.actual
"""


def overtaken_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts lost or won places since their follower counts were exported to ``count_lines``."""
    audited = exported_counts_audit_job(spark, folder).where("exported is not null")
    return degrees.overtakings(cut_lineage(audited.select("user_id", "exported", "actual")))
