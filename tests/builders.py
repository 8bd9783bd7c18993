"""Builders for small test tables and capture files. All data is synthetic."""

import sqlite3
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanlens import schemas

ZONE_COLUMNS = schemas.ZONES.names[1:]


def make_zone(
    name_id: int | None,
    depth: int | None,
    start: int | None,
    end: int | None,
    **overrides: int | None,
) -> dict:
    """Build a zone row, defaulting to capture 1 and thread 1."""
    fields = {
        "fullname_id": name_id,
        "depth": depth,
        "start_tsc": start,
        "end_tsc": end,
    }
    return (
        dict.fromkeys(schemas.ZONES.names)
        | {"capture_id": 1, "thread_id": 1}
        | fields
        | overrides
    )


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def dictionary(
    spark: SparkSession, names: Sequence[str | None], capture_ids: Iterable[int] = (1,)
) -> DataFrame:
    """Build a text lookup table that assigns ids starting at 1 to ``names`` in each capture."""
    entries = [
        (capture_id, text_id, name)
        for capture_id in capture_ids
        for text_id, name in enumerate(names, start=1)
    ]
    return make_df(spark, schemas.EXPANDED_TEXTS, entries)


def make_sqlite_bytes(script: str, **rows_by_table: Iterable[Sequence]) -> bytes:
    """Create an SQLite database with 512-byte pages from ``script``, insert each table's rows and return its bytes."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"PRAGMA page_size = 512; {script}")
        for table, rows in rows_by_table.items():
            for row in rows:
                connection.execute(
                    f"INSERT INTO {table} VALUES ({', '.join('?' * len(row))})", row
                )
        connection.commit()
        return connection.serialize()


def apply_sql_script(content: bytes, script: str) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(content)
        connection.executescript(script)
        return connection.serialize()


def make_capture_bytes(
    zones: Iterable[Mapping] = (),
    names: Sequence[str | None] = (),
    ticks: Iterable[Sequence] = (
        (10, 0),
        (20, 900),
        (30, 2000),
        (40, 3000),
        (50, 4200),
    ),
    tick_rates: Iterable[int | None] = (1000,),
) -> bytes:
    """Build a capture file. Zones are written last, so they occupy the final pages."""
    script = f"""
        CREATE TABLE tmexpandedtext (id INTEGER, content TEXT);
        CREATE TABLE tmticks (tick INTEGER, tsc INTEGER);
        CREATE TABLE tmsessioninfo (ticks_per_second INTEGER);
        CREATE TABLE tmzones ({", ".join(f"{column} INTEGER" for column in ZONE_COLUMNS)});
    """
    return make_sqlite_bytes(
        script,
        tmexpandedtext=enumerate(names, start=1),
        tmticks=ticks,
        tmsessioninfo=[(rate,) for rate in tick_rates],
        tmzones=[[row[column] for column in ZONE_COLUMNS] for row in zones],
    )


def corrupt_last_page(content: bytes) -> bytes:
    """Simulate corruption by overwriting the last page. The catalog stays readable, but that page's table does not."""
    return content[:-512] + b"\xff" * 512


def make_upload(
    file_id: int, content: bytes | None, capture_id: int | None = None, hour: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "capture_id": file_id if capture_id is None else capture_id,
        "file_path": f"inbox/{file_id}.db",
        "uploaded_at": datetime(2025, 3, 1) + timedelta(hours=hour),
        "content": content,
    }
