"""Load capture files into the four capture tables of a ``Store``, upserting whole captures.

A file is *usable* if all four of its tables are intact. A capture's *current* file is the usable file with the latest
``uploaded_at``, with ties broken by the highest ``file_id``, so a newer corrupt file never replaces an older valid one.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from spanlens.functions.cycles import DURATION
from spanlens.functions.sql import columns, sums
from spanlens.operators.joins import lookup_join, union_all
from spanlens.schemas import CAPTURE_KEYS
from spanlens.sinks.store import Append, Change, Replace, Store
from spanlens.sources.capture_files import (
    CAPTURE_TABLES,
    Source,
    ParsedFiles,
    resolve_files,
    parse_files,
)
from spanlens.workspace import materialise, temporary_stages

# Maps each stored table to its row count column.
ROW_COUNT_COLUMNS = {
    "zones": "n_zones",
    "expanded_texts": "n_texts",
    "clock_ticks": "n_ticks",
    "session_info": "n_sessions",
}

_LOG_COLUMNS = ("file_id", "capture_id", "status", *ROW_COUNT_COLUMNS.values())


@dataclass(frozen=True)
class IngestBatch:
    """A batch of new files: their parsed contents, the files that became ``current``, and the log changes to commit."""

    unpacked: ParsedFiles
    current: DataFrame
    changes: dict[str, Change]

    def rows(self, table: str) -> DataFrame:
        """Return the rows of ``table`` from the files that became current."""
        return self.unpacked.rows(table, self.current).drop("file_id")

    def n_rows(self, table: str) -> int:
        """Return the row count of ``table`` across the files that became current."""
        return (
            self.current.agg(F.sum(ROW_COUNT_COLUMNS[CAPTURE_TABLES[table]])).first()[0]
            or 0
        )


def prepare_ingest_batch(files: DataFrame, store: Store) -> IngestBatch:
    """Parse new files and select each capture's current file from this batch and the files already loaded."""
    parsed = parse_files(files, load=list(CAPTURE_TABLES))
    count_aggs = {
        ROW_COUNT_COLUMNS[
            target_table
        ]: f"sum(if(table_name = '{source_table}', n_rows, 0))"
        for source_table, target_table in CAPTURE_TABLES.items()
    }
    file_stats = parsed.reads.groupBy("file_id").agg(
        *columns(is_usable="count(fault) = 0", **count_aggs)
    )
    new_files = parsed.files.selectExpr(
        "file_id", "capture_id", "file_path", "uploaded_at", "true AS is_new"
    )
    candidates = new_files.join(file_stats, "file_id")
    if "load_log" in store:
        existing_log = store.read(
            "load_log", partitions=store.layout.buckets(new_files)
        )
        loaded_files = existing_log.filter("status = 'loaded'").join(
            new_files, "capture_id", "left_semi"
        )
        candidates = union_all(
            candidates, loaded_files.drop("status").withColumn("is_usable", lit(True))
        )

    latest_file_agg = columns(current_id="max(struct(uploaded_at, file_id)).file_id")
    current_file_ids = (
        candidates.filter("is_usable").groupBy("capture_id").agg(*latest_file_agg)
    )
    status_expr = "CASE WHEN file_id = current_id THEN 'loaded' WHEN is_usable THEN 'superseded' ELSE 'quarantined' END"
    log_updates = materialise(
        lookup_join(candidates, current_file_ids, CAPTURE_KEYS, "left")
        .filter("is_new OR file_id != current_id")
        .select(
            "file_id",
            "capture_id",
            "file_path",
            "uploaded_at",
            *columns(
                status=status_expr,
                **{
                    count_col: f"if(file_id = current_id, {count_col}, NULL)"
                    for count_col in count_aggs
                },
            ),
        )
    )
    changes = {
        "load_log": store.upsert(
            "load_log", log_updates, log_updates.select("capture_id", "file_id")
        ),
        "quarantine": Append(parsed.rejected()),
    }
    return IngestBatch(
        parsed,
        log_updates.filter("status = 'loaded'").select(
            "capture_id", "file_id", *count_aggs
        ),
        changes,
    )


def seed(spark: SparkSession, tables: Mapping[str, DataFrame], output: str) -> Store:
    """Initialize a store from existing capture tables. A store that already has commits is left unchanged."""
    store = Store(spark, output)
    if store.version == 0:
        store.fit_layout(tables["zones"])
        partition_expr = store.layout.by_capture
        store.commit(
            {
                name: Replace(tables[name], partition_expr, n_rows=tables[name].count())
                for name in ROW_COUNT_COLUMNS
            }
        )
    return store


@temporary_stages()
def ingest(spark: SparkSession, source: Source, output: str) -> Store:
    """Incrementally load files not yet in the load log. Each current file inserts its capture or replaces all its rows.

    The four tables, ``load_log`` and ``quarantine`` are updated in one atomic commit, so a capture never mixes old and
    new rows. A run with no new files is a no-op.
    """
    store = Store(spark, output)
    new_files = store.unrecorded(resolve_files(spark, source), "load_log", "file_id")
    if "load_log" in store and new_files.isEmpty():
        return store
    batch = prepare_ingest_batch(new_files, store)
    upsert_keys = batch.current.select(*CAPTURE_KEYS)
    upserts = {
        target_table: store.upsert(
            target_table,
            batch.rows(source_table),
            upsert_keys,
            n_rows=batch.n_rows(source_table),
        )
        for source_table, target_table in CAPTURE_TABLES.items()
    }
    store.commit(batch.changes | upserts)
    return store


def load_log(store: Store) -> DataFrame:
    """Return every processed file with its status: loaded (with row counts), superseded or quarantined."""
    return store.read("load_log").select(*_LOG_COLUMNS)


def summarise_merge(before: Store, after: Store) -> DataFrame:
    """Return each capture's row counts and total cycles, and whether it was kept, replaced or inserted since ``before``."""
    row_counts = [
        after.read(table)
        .groupBy("capture_id")
        .agg(
            *columns(
                **{count_col: "count(*)"},
                total_tsc=f"sum({DURATION})" if table == "zones" else "NULL",
            )
        )
        for table, count_col in ROW_COUNT_COLUMNS.items()
    ]
    existing_captures = union_all(
        *[
            before.read(table).selectExpr("capture_id", "true AS had_rows")
            for table in ROW_COUNT_COLUMNS
        ]
    )
    current_files = (
        load_log(after).filter("status = 'loaded'").select("capture_id", "file_id")
    )
    new_files = before.unrecorded(current_files, "load_log", "file_id")
    action_expr = "CASE WHEN max(file_id) IS NULL THEN 'kept' WHEN max(had_rows) THEN 'replaced' ELSE 'inserted' END"
    count_aggs = columns(
        **{
            count_col: f"coalesce(sum({count_col}), 0)"
            for count_col in ROW_COUNT_COLUMNS.values()
        }
    )
    return (
        union_all(*row_counts, existing_captures, new_files)
        .groupBy("capture_id")
        .agg(
            *columns(file_id="max(file_id)", action=action_expr),
            *count_aggs,
            *sums("total_tsc"),
        )
        .filter(greatest(*ROW_COUNT_COLUMNS.values()) > 0)
    )
