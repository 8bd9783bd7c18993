"""Infer cell types in text tables, and sort text columns with numbers ordered by value.

The *natural order* is numbers by nearest double, then NaN, then text. Among equal doubles, 64-bit integers come
first, ordered by exact value. Remaining ties are broken by the cell text, in code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, isnull

from spanlens.functions.cells import as_double, as_long
from spanlens.functions.sql import columns, quoted
from spanlens.operators.ordered import rank, rank_table
from spanlens.operators.skew import SkewProfile

_SORT_KEYS = ("_as_double", "_as_long")


def infer_cell_types(
    table: DataFrame, keys: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``text_columns`` to one row per cell, with its ``kind`` (int, float or text) and numeric value."""
    cells = table.unpivot(
        list(map(quoted, keys)), list(map(quoted, text_columns)), "column_name", "cell"
    )
    kind_expr = """
        CASE WHEN as_long IS NOT NULL THEN 'int' WHEN as_double IS NOT NULL THEN 'float'
             WHEN cell IS NOT NULL THEN 'text' END
    """
    parsed = cells.withColumns(
        {"as_long": as_long(col("cell")), "as_double": as_double(col("cell"))}
    )
    return parsed.select(
        *map(quoted, cells.columns), *columns(kind=kind_expr), "as_long", "as_double"
    )


def natural_sort(
    table: DataFrame,
    column: str,
    descending: bool = False,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Sort by ``column`` in natural order. Nulls always come last and ``tie_breakers`` always sort ascending."""
    return (
        _with_sort_keys(table, column)
        .orderBy(*_natural_order(column, descending), *tie_breakers)
        .drop(*_SORT_KEYS)
    )


def with_natural_position(
    table: DataFrame,
    column: str,
    descending: bool,
    tie_breakers: Sequence[str],
    name: str,
) -> DataFrame:
    """Add each row's 1-based position in ``natural_sort`` order as column ``name``."""
    order = [*_natural_order(column, descending), *tie_breakers]
    return rank_table(_with_sort_keys(table, column), order, name).drop(*_SORT_KEYS)


def rank_within_sheets(
    df: DataFrame,
    skew: SkewProfile,
    column: str,
    descending: bool,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Add each row's ``position`` within its sheet. ``skew`` provides the sheet keys and identifies large sheets."""
    order = [*_natural_order(column, descending), *tie_breakers]
    return rank(_with_sort_keys(df, column), skew.keys, order, skew).drop(
        "n", *_SORT_KEYS
    )


def _with_sort_keys(table: DataFrame, column: str) -> DataFrame:
    cell = col(quoted(column))
    return table.withColumns(dict(zip(_SORT_KEYS, (as_double(cell), as_long(cell)))))


def _natural_order(column: str, descending: bool) -> list[Column]:
    direction = desc_nulls_first if descending else asc_nulls_last
    return [isnull(quoted(column)), *map(direction, (*_SORT_KEYS, quoted(column)))]
