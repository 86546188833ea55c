"""quiver: follower statistics, directed 3-cycles, 1-D k-means and sparse matrix
products as Spark DataFrame jobs.

The library is a set of plain functions from DataFrames to DataFrames:

* ``quiver.sources``   - parsers for raw text lines (edges, counts, points, matrix
  entries and cells) that split every line into valid rows and a quarantine, plus
  writers for the headerless text formats.
* ``quiver.functions`` - column expressions shared by the parsers and operators
  (strict integer parsing, keyed hash sampling).
* ``quiver.operators`` - the relational building blocks: degree statistics,
  two-hop paths and triangle counts, grid (theta) joins, matrix products, k-means.
* ``quiver.plans``     - complete batch jobs that read a lines table, quarantine bad
  lines and write every intermediate stage.
* ``quiver.streaming`` - Structured Streaming versions of the follower counts, the
  degree histogram and the edge-line ingest.

Operators never create a session and never pick paths; callers pass DataFrames
in and get lazy DataFrames back, so Catalyst plans each query as a whole.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
