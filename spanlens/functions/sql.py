"""Helpers for building aliased columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns with one JVM call each: ``columns(total="sum(x)")`` returns ``[sum(x) AS total]``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def sums(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return columns(**{name: f"sum({name})" for name in names})


def quoted(name: str) -> str:
    """Quote a column name so that it can be selected even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
