"""Exact integer arithmetic. Cycle counters exceed 2^53, so casting them to double would lose precision."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def floor_to_multiple(value: str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return expr(f"({value}) - pmod({value}, {step:d})")


def floor_to_power_of_two(value: str) -> Column:
    """Round a non-negative ``value`` down to a power of two. Returns 0 for 0."""
    return expr(f"if({value} > 0, shiftleft(1L, length(bin({value})) - 1), 0L)")


def difference_as_double(minuend: str, subtrahend: str) -> Column:
    """Subtract two 64-bit integers exactly, then cast the result to double."""
    overflow_fallback = f"CAST({minuend} AS DECIMAL(20, 0)) - ({subtrahend})"
    return expr(
        f"coalesce(double(try_subtract({minuend}, {subtrahend})), double({overflow_fallback}))"
    )
