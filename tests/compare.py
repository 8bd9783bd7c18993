"""Assertion helpers that compare results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spanlens import schemas
from spanlens.plans import statements

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def collect_rows(result: DataFrame | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Doubles are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_cells_equal, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the named query's reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        for table in schemas.SCHEMAS_BY_NAME:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        relation = connection.sql(statements.build_statement(name))
        assert result.dtypes == [
            (c, SPARK_TYPES[str(t)]) for c, t in zip(relation.columns, relation.types)
        ]
        assert_same_rows(result, relation.fetchall())


def _cells_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(cell, float) else (cell,) for cell in row])
    return non_float_key, [
        math.inf if math.isnan(cell) else cell
        for cell in row
        if isinstance(cell, float)
    ]
