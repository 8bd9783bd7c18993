"""Incrementally update zone totals from a stream of capture files or from a watched folder."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanlens.analysis.profile import totals
from spanlens.jobs.ingest import prepare_ingest_batch
from spanlens.operators.joins import lookup_join
from spanlens.schemas import CAPTURE_KEYS
from spanlens.sinks.store import Change, Store
from spanlens.sources.capture_files import TEXTS, FULL_PATH_PATTERN, ZONES, from_folder
from spanlens.streaming.runner import MicroBatch, advance, start
from spanlens.workspace import temporary_stages


def keep_capture_totals(
    files: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``totals`` table: cycles per zone name in each capture's current file.

    A newer valid file replaces all rows of its capture; an older or invalid file replaces nothing. As in batch
    ingestion, ``load_log`` lists every file and ``quarantine`` records why invalid files were rejected.
    """
    return start(files, output, _update_totals, every)


def watch_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    capture: str = FULL_PATH_PATTERN,
    every_seconds: float | None = None,
) -> Store:
    """Poll a folder and maintain the ``keep_capture_totals`` tables, grouping files into captures like ``from_folder``.

    Each poll loads new and modified files; Spark's streaming file source would miss modified, empty and hidden files.
    Polls once by default, or indefinitely with a pause of ``every_seconds`` between polls.
    """
    store = Store(spark, output)
    while True:
        with temporary_stages():
            new_files = store.unrecorded(
                from_folder(spark, folder, capture=capture), "load_log", "file_id"
            )
            if "load_log" not in store or not new_files.isEmpty():
                advance(MicroBatch(new_files, store), _update_totals)
        if every_seconds is None:
            return store
        time.sleep(every_seconds)


def _update_totals(batch: MicroBatch) -> dict[str, Change]:
    buckets = batch.store.layout.buckets(batch.rows)
    ingest_batch = prepare_ingest_batch(
        batch.store.unrecorded(batch.rows, "load_log", "file_id", buckets), batch.store
    )
    zone_totals = lookup_join(
        totals(ingest_batch.rows(ZONES), ingest_batch.rows(TEXTS)),
        ingest_batch.current,
        CAPTURE_KEYS,
    )
    updates = zone_totals.select("capture_id", "file_id", "fullname", "time")
    return ingest_batch.changes | {
        "totals": batch.store.upsert(
            "totals", updates, ingest_batch.current.select(*CAPTURE_KEYS)
        )
    }
