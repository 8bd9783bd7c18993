"""Numeric parsing of text cells, so that numbers can be sorted by value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_extract, when

# Accepted number formats. They are ASCII-only and stricter than Spark's casts, which also accept "1d" and "0x1p3".
INTEGER = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INFINITY_PATTERN = r"[+-]?(?i:inf|infinity)"
NAN_PATTERN = r"[+-]?(?i:nan)"


def _full_match_pattern(number_pattern: str) -> str:
    return rf"\A\s*+({number_pattern})\s*+\z"


def _cast_if_matches(cell: Column, number_pattern: str, data_type: str) -> Column:
    anchored_pattern = _full_match_pattern(number_pattern)
    return when(
        cell.rlike(anchored_pattern),
        regexp_extract(cell, anchored_pattern, 1).try_cast(data_type),
    )


def as_long(cell: Column) -> Column:
    """Parse a cell as an exact 64-bit integer. Returns null if it is not an integer or is out of range."""
    return _cast_if_matches(cell, INTEGER, "bigint")


def as_double(cell: Column) -> Column:
    """Parse a cell as a double, accepting infinities and NaN and normalizing -0 to 0. Returns null if not numeric."""
    number = (
        _cast_if_matches(cell, f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}", "double") + 0.0
    )
    return coalesce(
        number, when(cell.rlike(_full_match_pattern(NAN_PATTERN)), float("nan"))
    )


def as_finite_double(cell: Column) -> Column:
    """Parse a cell as a finite double. Returns null if it is not a decimal number or is out of range."""
    number = _cast_if_matches(cell, DECIMAL_PATTERN, "double")
    return when(F.abs(number) < float("inf"), number)
