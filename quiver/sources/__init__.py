"""Readers and writers: Parquet tables, raw text lines and text sinks."""

from quiver.sources.folders import numbered_lines
from quiver.sources.lines import (
    INVALID,
    SKIPPED,
    VALID,
    load_lines,
    parse_count_pairs,
    parse_edges,
    parse_edges_lenient,
    parse_edges_text_ids,
    parse_frequency_pairs,
    parse_matrix_entries,
    parse_product_cells,
    parse_values,
    quarantine,
    valid_rows,
)
from quiver.sources.sinks import (
    delimited_line,
    matrix_cell_line,
    set_aside,
    write_delimited,
    write_matrix,
)
from quiver.sources.tables import load_edges, load_follows, load_matrix, load_table, table_path

__all__ = [
    "INVALID",
    "SKIPPED",
    "VALID",
    "delimited_line",
    "load_edges",
    "load_follows",
    "load_lines",
    "load_matrix",
    "load_table",
    "matrix_cell_line",
    "numbered_lines",
    "parse_count_pairs",
    "parse_edges",
    "parse_edges_lenient",
    "parse_edges_text_ids",
    "parse_frequency_pairs",
    "parse_matrix_entries",
    "parse_product_cells",
    "parse_values",
    "quarantine",
    "set_aside",
    "table_path",
    "valid_rows",
    "write_delimited",
    "write_matrix",
]
