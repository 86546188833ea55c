"""Relational building blocks, each a function from DataFrames to a DataFrame."""

from quiver.operators import clustering, degrees, graph, matrix, ranking, relational

__all__ = ["clustering", "degrees", "graph", "matrix", "ranking", "relational"]
