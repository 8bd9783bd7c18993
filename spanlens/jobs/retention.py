"""Expire old captures from a store, archiving their profiles so that builds can still be compared."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spanlens.analysis.profile import profile
from spanlens.functions.sql import columns, sums
from spanlens.jobs.ingest import ROW_COUNT_COLUMNS
from spanlens.operators.joins import union_all
from spanlens.operators.pruning import CaptureFilter
from spanlens.sinks.store import Store
from spanlens.workspace import materialise, temporary_stages

log = logging.getLogger(__name__)

RETENTION_DAYS = 30


def find_expired_captures(
    captures: DataFrame, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the ids of captures uploaded more than ``keep_days`` 24-hour periods before the latest upload."""
    cutoff = captures.selectExpr(
        f"max(uploaded_at) - INTERVAL {24 * keep_days:d} HOURS"
    ).scalar()
    return captures.filter(col("uploaded_at") < cutoff).select("capture_id")


@temporary_stages()
def expire_captures(
    store: Store, captures: DataFrame, keep_days: int = RETENTION_DAYS
) -> list[str]:
    """Save the profiles of expired captures to the ``archive`` table, and delete their rows from the capture tables.

    Both happen in one atomic commit, so an interrupted run never leaves a capture partly deleted or without its
    profile. A run with nothing to expire changes nothing. Only partitions that contain expired rows are rewritten.

    Superseded directories are deleted if this ``store`` instance wrote them. The library never deletes files from other
    runs, so those directories are returned instead, and expiry is incomplete until the caller has deleted them.
    """
    expired_ids = materialise(find_expired_captures(captures, keep_days))
    filter_expired = CaptureFilter.of(expired_ids)
    expired_rows = {
        table: filter_expired(store.holding(table, expired_ids))
        for table in ROW_COUNT_COLUMNS
    }
    ids_to_delete = materialise(
        union_all(
            *[rows.select("capture_id") for rows in expired_rows.values()]
        ).distinct()
    )
    if "archive" not in store or not ids_to_delete.isEmpty():
        archive_upsert = store.upsert(
            "archive",
            profile(expired_rows["zones"], expired_rows["expanded_texts"]),
            ids_to_delete,
        )
        deletions = {
            table: store.upsert(table, rows.limit(0), ids_to_delete)
            for table, rows in expired_rows.items()
        }
        store.commit({"archive": archive_upsert, **deletions})
    store.remove_own_superseded()
    if stale_dirs := store.superseded():
        log.warning(
            "expiry is incomplete: %d folders of earlier runs may still hold expired rows",
            len(stale_dirs),
        )
    return stale_dirs


def summarise_retention(
    store: Store, captures: DataFrame, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the retention action, remaining row counts and archive totals for each stored or listed capture."""
    count_columns = [*ROW_COUNT_COLUMNS.values(), "n_archived"]
    stored = [
        store.read(table).selectExpr("capture_id", f"1L AS {column}")
        for table, column in ROW_COUNT_COLUMNS.items()
    ]
    archived = store.read("archive").selectExpr(
        "capture_id", "1L AS n_archived", "excl AS archived_excl"
    )
    expired = find_expired_captures(captures, keep_days).withColumn(
        "is_expired", lit(True)
    )
    return (
        union_all(*stored, archived, captures.select("capture_id"), expired)
        .groupBy("capture_id")
        .agg(
            *columns(action="if(max(is_expired), 'expired', 'kept')"),
            *sums(*count_columns, "archived_excl"),
        )
        .fillna(0, count_columns)
    )
