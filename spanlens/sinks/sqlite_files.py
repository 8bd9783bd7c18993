"""Export captures as SQLite capture files for use with single-file tools."""

import sqlite3
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StringType

from spanlens.cluster import get_shuffle_partitions
from spanlens.filesystem import HadoopFolder
from spanlens.operators.joins import union_all
from spanlens.shipping import distribute_library
from spanlens.sources.capture_files import CAPTURE_TABLE_SCHEMAS


def write_capture_files(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write one ``<capture_id>.db`` per capture to the new directory ``path``. ``tables`` maps table names to rows.

    Each file contains all four capture tables, even if some are empty. Rows are streamed to a temporary file that is
    renamed on completion. SQLite requires random access, so the directory must be mounted on the executors.
    """
    combined_df = union_all(
        *[
            table_df.select(
                "capture_id",
                lit(name).alias("table"),
                struct(*CAPTURE_TABLE_SCHEMAS[name].names).alias(name),
            )
            for name, table_df in tables.items()
        ]
    )
    folder = HadoopFolder(combined_df.sparkSession, path)
    if not folder.is_mounted():
        raise ValueError(
            f"SQLite files can be written only to a mounted folder, which {path} is not"
        )
    Path(folder.absolute_path()).mkdir(parents=True)
    distribute_library(combined_df.sparkSession)
    partitioned_df = combined_df.repartition(
        get_shuffle_partitions(combined_df.sparkSession), "capture_id"
    )
    write_partition = partial(_write_files, folder=Path(folder.absolute_path()))
    partitioned_df.sortWithinPartitions("capture_id", "table").mapInArrow(
        write_partition, "capture_id bigint"
    ).count()


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: Path
) -> Iterator[pa.RecordBatch]:
    for capture_id, table_batches in groupby(
        _iter_table_batches(batches), itemgetter(0)
    ):
        temp_path = folder / f".draft-{uuid.uuid4().hex}"
        try:
            with closing(sqlite3.connect(temp_path)) as conn:
                conn.executescript(
                    f"PRAGMA journal_mode = OFF; BEGIN; {''.join(map(_build_create_table_sql, CAPTURE_TABLE_SCHEMAS))}"
                )
                for _, table, records in table_batches:
                    column_values = [column.to_pylist() for column in records.flatten()]
                    conn.executemany(
                        f"INSERT INTO {table} VALUES ({', '.join('?' * len(column_values))})",
                        zip(*column_values),
                    )
                conn.commit()
            temp_path.replace(folder / f"{capture_id}.db")
        finally:
            temp_path.unlink(missing_ok=True)
        yield pa.record_batch({"capture_id": [capture_id]})


def _iter_table_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, str, pa.StructArray]]:
    """Split each batch into slices of consecutive records with the same capture and table."""
    for batch in batches:
        offset = 0
        for (capture_id, table), rows in groupby(
            zip(batch["capture_id"].to_pylist(), batch["table"].to_pylist())
        ):
            n_rows = sum(1 for _ in rows)
            yield capture_id, table, batch[table].slice(offset, n_rows)
            offset += n_rows


def _build_create_table_sql(name: str) -> str:
    column_defs = [
        f"{field.name} {'TEXT' if field.dataType == StringType() else 'INTEGER'}"
        for field in CAPTURE_TABLE_SCHEMAS[name]
    ]
    return f"CREATE TABLE {name} ({', '.join(column_defs)});"
