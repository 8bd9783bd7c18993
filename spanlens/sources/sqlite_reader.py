"""Executor-side reader that converts SQLite files into Arrow batches.

Rows are streamed, so memory use does not grow with table size. An error can therefore occur after some rows have been
emitted, so each read ends with a status row, and Spark discards the rows of tables whose read failed.
"""

import os
import sqlite3
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from pathlib import Path
from typing import Any

import pyarrow as pa

BATCH_ROWS = 10_000

# Maps Python cell types to SQLite storage class names.
STORAGE_CLASSES = {
    type(None): "null",
    int: "integer",
    float: "real",
    str: "text",
    bytes: "blob",
}

# Header bytes that distinguish write-ahead log (WAL) mode from rollback journal mode.
_JOURNAL_MODE_BYTES = slice(18, 20)
_WRITE_AHEAD_LOG = b"\x02\x02"
_ROLLBACK = b"\x01\x01"

_CATALOG_QUERY = "SELECT name, type FROM sqlite_master WHERE typeof(name) = 'text'"

# An output part name and a columnar batch of its rows. All chunks of a part have the same columns.
Chunk = tuple[str, Mapping[str, Sequence[Any]]]


class TableSchemaError(Exception):
    """A table is missing or does not have the expected columns and types."""


def get_part_name(table: str, layouts: Iterable[str]) -> str:
    """Return the output part name for a loaded table. Parts and their columns are numbered to avoid name collisions."""
    return f"table{list(layouts).index(table)}"


def get_output_columns(part: str, n_columns: int) -> list[str]:
    """Return the output column names for a loaded table."""
    return [f"{part}_{index}" for index in range(n_columns)]


def read_batches(
    batches: Iterable[pa.RecordBatch],
    layouts: Mapping[str, pa.Schema],
    output: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Read every file in ``batches``, buffering rows from small files into full batches with the ``output`` schema."""
    buffers: dict[str, dict[str, list]] = defaultdict(lambda: defaultdict(list))

    def flush(part: str) -> pa.RecordBatch:
        values = buffers.pop(part)
        n_rows = len(values["part"])
        arrays = [
            (
                pa.array(values[f.name], f.type)
                if f.name in values
                else pa.nulls(n_rows, f.type)
            )
            for f in output
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=output)

    for batch in batches:
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            for part, chunk in _read_file(file, layouts):
                n_rows = len(next(iter(chunk.values())))
                lineage = {
                    name: [file[name]] * n_rows
                    for name in ("file_id", "capture_id", "slice_no")
                }
                for name, values in {
                    "part": [part] * n_rows,
                    **lineage,
                    **chunk,
                }.items():
                    buffers[part][name].extend(values)
                if len(buffers[part]["part"]) >= BATCH_ROWS:
                    yield flush(part)
    yield from map(flush, list(buffers))


def _make_single_row_chunk(part: str, **values: Any) -> Chunk:
    return part, {name: [value] for name, value in values.items()}


def _read_file(file: dict, layouts: Mapping[str, pa.Schema]) -> Iterator[Chunk]:
    def emit_status(
        status: str, error_message: str | None = None, tables: list[str] | None = None
    ) -> Iterator[Chunk]:
        if file["slice_no"] == 0:
            metadata = {name: file[name] for name in ("file_path", "uploaded_at")}
            yield _make_single_row_chunk(
                "files", **metadata, status=status, fault=error_message, tables=tables
            )
        if error_message:
            yield _make_single_row_chunk(
                "reads",
                purpose="open",
                table_name=None,
                n_rows=0,
                fault=f"{status}: {error_message}",
            )

    if file["content"] is None and file["location"] is None and file.get("size"):
        yield from emit_status(
            "unreadable",
            f"{file['size']} bytes are too many to fetch; mount the folder instead",
        )
        return
    if file["content"] is None and not os.path.isfile(file["location"] or ""):
        yield from emit_status("missing", "the file does not exist")
        return
    try:
        database = _DatabaseSlice(file)
    except (sqlite3.Error, UnicodeDecodeError) as error:
        yield from emit_status("unreadable", _describe_file_error(error))
        return
    with closing(database):
        yield from emit_status("ok", tables=database.tables)
        inventory_tables = (
            database.tables if file["inventory"] is None else file["inventory"]
        )
        reads = [
            ("load", name, database.load(name, layouts, file["strict"]))
            for name in file["load"]
        ]
        reads += [("dump", name, database.dump(name)) for name in file["dump"]]
        reads += [
            ("inventory", name, database.inventory(name)) for name in inventory_tables
        ]
        for purpose, name, chunks in reads:
            error_message = None
            try:
                yield from chunks
            except (sqlite3.Error, UnicodeDecodeError, TableSchemaError) as error:
                error_message = f"{name}: {_describe_file_error(error)}"
            yield _make_single_row_chunk(
                "reads",
                purpose=purpose,
                table_name=name,
                n_rows=database.rows_read,
                fault=error_message,
            )


def _describe_file_error(error: Exception) -> str:
    """Return the error message. I/O and disk-full errors are not caused by the file, so they fail the task instead."""
    if getattr(error, "sqlite_errorcode", 0) & 0xFF in (
        sqlite3.SQLITE_IOERR,
        sqlite3.SQLITE_FULL,
    ):
        raise error
    return str(error) or type(error).__name__


def _normalize_identifier(name: str) -> bytes:
    """Lowercase ASCII characters only, matching SQLite's case-insensitive identifier comparison."""
    return name.encode().lower()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _cell_to_text(cell: Any) -> str:
    if cell is None:
        return ""
    return cell.hex() if isinstance(cell, bytes) else str(cell)


def _connect(file: dict) -> sqlite3.Connection:
    """Open an in-memory copy of the file's content or, if it was not loaded, the file itself in read-only mode."""
    content = file["content"]
    if content is None:
        return sqlite3.connect(
            f"{Path(file['location']).absolute().as_uri()}?mode=ro&immutable=1",
            uri=True,
        )
    connection = sqlite3.connect(":memory:")
    if content[_JOURNAL_MODE_BYTES] == _WRITE_AHEAD_LOG:
        # In-memory databases do not support WAL mode, and a fully written file does not need it.
        content = bytearray(content)
        content[_JOURNAL_MODE_BYTES] = _ROLLBACK
    if content:
        connection.deserialize(content)
    return connection


class _DatabaseSlice:
    """Reader for one slice of a SQLite file. Each table's rowid range is split evenly across the slices."""

    def __init__(self, file: dict) -> None:
        self._slice_no = file["slice_no"]
        self._n_slices = file["n_slices"]
        self._connection = _connect(file)
        self._connection.text_factory = lambda raw: raw.decode(errors="replace")
        try:
            self._connection.execute("PRAGMA trusted_schema = OFF")
            catalog = self._connection.execute(_CATALOG_QUERY).fetchall()
        except Exception:
            self.close()
            raise
        self.tables = [name for name, kind in catalog if kind == "table"]
        self._stored_names = {
            _normalize_identifier(name): name
            for name, kind in catalog
            if kind in ("table", "view")
        }
        self.rows_read = 0

    def close(self) -> None:
        self._connection.close()

    def load(
        self, table: str, layouts: Mapping[str, pa.Schema], strict: bool
    ) -> Iterator[Chunk]:
        """Yield the columns in the table's expected schema, matched by name.

        If ``strict``, a missing column or a type mismatch raises ``TableSchemaError``. Otherwise missing columns are
        null, and values in text and real columns are cast to the expected type.
        """
        schema = layouts[table]
        part = get_part_name(table, layouts)
        column_names, batches = self._scan(table)
        normalized_names = list(map(_normalize_identifier, column_names))
        if strict and (
            missing := [
                name
                for name in schema.names
                if _normalize_identifier(name) not in normalized_names
            ]
        ):
            raise TableSchemaError(f"no column {', '.join(missing)}")
        for rows in batches:
            cells_by_column, nulls = dict(zip(normalized_names, zip(*rows))), (
                None,
            ) * len(rows)
            coerced = [
                _coerce_cells(
                    field,
                    cells_by_column.get(_normalize_identifier(field.name), nulls),
                    strict,
                )
                for field in schema
            ]
            yield part, dict(zip(get_output_columns(part, len(schema)), coerced))

    def dump(self, table: str) -> Iterator[Chunk]:
        """Yield every cell as text, with the column names as row 0."""
        column_names, batches = self._scan(table)
        if self._slice_no == 0:
            yield _make_single_row_chunk(
                "dumps", table_name=table, row_no=0, cells=column_names
            )
        for rows in batches:
            row_numbers = range(self.rows_read - len(rows) + 1, self.rows_read + 1)
            cells = [list(map(_cell_to_text, row)) for row in rows]
            yield "dumps", {
                "table_name": [table] * len(rows),
                "row_no": row_numbers,
                "cells": cells,
            }

    def inventory(self, table: str) -> Iterator[Chunk]:
        """Yield each column's declared type and its cell counts by storage class."""
        column_names, batches = self._scan(table)
        type_counters = [Counter() for _ in column_names]
        for rows in batches:
            for counter, cells in zip(type_counters, zip(*rows)):
                counter.update(map(type, cells))
        declared_types = {
            row[1]: row[2]
            for row in self._connection.execute(
                f"PRAGMA table_xinfo({_quote_identifier(table)})"
            )
        }
        for index, (name, counter) in enumerate(zip(column_names, type_counters)):
            column_info = {
                "column_no": index,
                "column_name": name,
                "declared_type": declared_types.get(name, ""),
            }
            storage_counts = {
                f"n_{label}": counter[cell_type]
                for cell_type, label in STORAGE_CLASSES.items()
            }
            yield _make_single_row_chunk(
                "columns", table_name=table, **column_info, **storage_counts
            )

    def _scan(self, table: str) -> tuple[list[str], Iterator[list[tuple]]]:
        """Return the column names and row batches in rowid order. Only catalog names are interpolated into SQL."""
        self.rows_read = 0
        name = self._stored_names.get(_normalize_identifier(table))
        if name is None:
            raise TableSchemaError("no such table")
        cursor = self._connection.execute(
            f"SELECT * FROM {_quote_identifier(name)} NOT INDEXED {self._share(name)}"
        )

        def fetch_batches() -> Iterator[list[tuple]]:
            while rows := cursor.fetchmany(BATCH_ROWS):
                self.rows_read += len(rows)
                yield rows

        return [column[0] for column in cursor.description], fetch_batches()

    def _share(self, name: str) -> str:
        """Return the SQL clause that selects this slice. The first slice reads views and rowid-less tables in full."""
        min_rowid = max_rowid = None
        if self._n_slices > 1 and name in self.tables:
            bounds_query = f"SELECT (SELECT min(_rowid_) FROM {_quote_identifier(name)}), (SELECT max(_rowid_) FROM {_quote_identifier(name)})"
            try:
                min_rowid, max_rowid = self._connection.execute(bounds_query).fetchone()
            except sqlite3.OperationalError as error:
                if error.sqlite_errorcode != sqlite3.SQLITE_ERROR:
                    raise
        if min_rowid is None:
            return "" if self._slice_no == 0 else "LIMIT 0"
        start, end = (
            min_rowid + (max_rowid - min_rowid + 1) * k // self._n_slices
            for k in (self._slice_no, self._slice_no + 1)
        )
        return f"WHERE _rowid_ BETWEEN {start} AND {end - 1}"


def _coerce_cells(field: pa.Field, cells: Sequence, strict: bool) -> Sequence:
    expected_type = {pa.string(): str, pa.float64(): float, pa.binary(): bytes}.get(
        field.type, int
    )
    if not strict and expected_type in (str, float):
        convert = _cell_to_text if expected_type is str else float
        return [None if cell is None else convert(cell) for cell in cells]
    if unexpected_types := set(map(type, cells)) - {expected_type, type(None)}:
        type_names = ", ".join(
            sorted(STORAGE_CLASSES[cell_type] for cell_type in unexpected_types)
        )
        raise TableSchemaError(
            f"column {field.name} holds {type_names} instead of {STORAGE_CLASSES[expected_type]}"
        )
    if field.type == pa.int32() and not all(
        -(2**31) <= cell < 2**31 for cell in set(cells) - {None}
    ):
        raise TableSchemaError(f"column {field.name} holds an integer beyond 32 bits")
    return cells
