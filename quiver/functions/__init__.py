"""Column expressions shared by the parsers and the operators."""

from quiver.functions.parse import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    field,
    finite_double,
    nonempty_tokens,
    split_fields,
    strict_long,
    trim_blanks,
)
from quiver.functions.sampling import keyed_fraction_hit

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "field",
    "finite_double",
    "keyed_fraction_hit",
    "nonempty_tokens",
    "split_fields",
    "strict_long",
    "trim_blanks",
]
