"""Reference implementations of the queries in plain DuckDB SQL, written for clarity rather than speed.

The statements read the tables of a data directory through views of the same names. They can reference the subqueries
in ``sql/shared`` by file name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(_read_sql_files(_SQL_DIR))


def build_statement(name: str) -> str:
    """Build a query's SQL statement, prepending the shared subqueries it depends on as CTEs."""
    shared_queries = _read_sql_files(_SQL_DIR / "shared")
    ctes = {}

    def resolve_dependencies(sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in shared_queries and table not in ctes:
                resolve_dependencies(shared_queries[table])
                ctes[table] = f"{table} AS (\n{shared_queries[table]})"

    body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    resolve_dependencies(body)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{body})" if ctes else body
    )


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = [entry for entry in folder.iterdir() if entry.name.endswith(".sql")]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }
