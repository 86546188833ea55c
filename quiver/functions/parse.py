"""Column expressions for parsing raw text fields.

Every expression here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, ASCII digits only.  Spark's own cast would also
# trim white space and accept other forms, so the text is checked first.  \z is the
# very end; $ would also match before a trailing line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent.  Words such as NaN or Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def strict_long(field: Column) -> Column:
    """``field`` as a bigint when it is an integer within 64 bits, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def finite_double(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number, else null."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs (and nothing else)."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def split_fields(text: Column, separator: str, trailing: str) -> Column:
    """Split on the regex ``separator`` and drop trailing empty fields.

    ``trailing`` is a character class matching every separator character, so
    stripping a trailing run of it first reproduces the usual "split drops
    trailing empty strings" rule of line-oriented tools.
    """
    return F.split(F.regexp_replace(text, f"{trailing}+\\z", ""), separator, -1)


def nonempty_tokens(text: Column, separator: str) -> Column:
    """The non-empty pieces between separators."""
    return F.array_remove(F.split(text, separator, -1), "")


def field(parts: Column, index: int) -> Column:
    """0-based array element, null when the array is shorter."""
    return F.get(parts, index)
