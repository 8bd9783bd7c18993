"""Extract each capture's stutters into a small capture file that can be shared for debugging."""

from functools import partial

from pyspark.sql import DataFrame

from spanlens.analysis.clock import detect_combined_skew
from spanlens.analysis.frames import meeting, slow_frames
from spanlens.functions.cycles import DURATION
from spanlens.functions.sql import columns, sums
from spanlens.jobs.ingest import ROW_COUNT_COLUMNS
from spanlens.operators.joins import lookup_join, union_all
from spanlens.schemas import CAPTURE_KEYS
from spanlens.sinks.sqlite_files import write_capture_files
from spanlens.sinks.store import Export, Store
from spanlens.sources.capture_files import (
    CAPTURE_TABLES,
    SESSIONS,
    TEXTS,
    TICKS,
    ZONES,
    from_folder,
    parse_files,
)
from spanlens.workspace import materialise, temporary_stages


@temporary_stages()
def export_stutter_clips(
    zones: DataFrame,
    texts: DataFrame,
    ticks: DataFrame,
    sessions: DataFrame,
    output: str,
    factor: float = 2,
) -> Store:
    """Write a *clip* of each capture that has slow frames to the ``clips`` export of the ``Store`` at ``output``.

    A clip contains the zones that overlap a slow frame, unchanged, and the texts they reference. It keeps all clock
    samples and session rows, so its wall times match the full capture. A rerun replaces all clips atomically.
    """
    slow_frames_df = materialise(slow_frames(ticks, factor))
    overlapping_zones = materialise(
        meeting(zones, slow_frames_df, detect_combined_skew(zones, ticks))
    )
    referenced_ids = overlapping_zones.selectExpr(
        "capture_id", "explode(array(fullname_id, filename_id, path_id)) AS id"
    ).distinct()
    affected_captures = slow_frames_df.select(*CAPTURE_KEYS).distinct()
    tables = {
        ZONES: overlapping_zones,
        TEXTS: lookup_join(texts, referenced_ids, referenced_ids.columns, "left_semi"),
        TICKS: lookup_join(ticks, affected_captures, CAPTURE_KEYS, "left_semi"),
        SESSIONS: lookup_join(sessions, affected_captures, CAPTURE_KEYS, "left_semi"),
    }
    store = Store(zones.sparkSession, output)
    store.commit({"clips": Export(partial(write_capture_files, tables))})
    return store


def read_clip_sizes(store: Store) -> DataFrame:
    """Return the table row counts and total zone cycles of each file written by ``export_stutter_clips``."""
    parsed = parse_files(
        from_folder(store.spark, store.location("clips"), "*.db"),
        load=list(CAPTURE_TABLES),
    )
    row_counts = [
        parsed.rows(source_table).selectExpr(
            "file_id", f"1L AS {ROW_COUNT_COLUMNS[target_table]}"
        )
        for source_table, target_table in CAPTURE_TABLES.items()
    ]
    cycles = parsed.rows(ZONES).select("file_id", *columns(total_tsc=DURATION))
    capture_ids = parsed.accepted().select(
        "file_id", *columns(capture_id="bigint(substring_index(file_path, '.', 1))")
    )
    by_file = union_all(*row_counts, cycles, capture_ids).groupBy("file_id")
    sizes = by_file.agg(
        *columns(capture_id="max(capture_id)"),
        *sums(*ROW_COUNT_COLUMNS.values(), "total_tsc"),
    )
    return sizes.fillna(0, list(ROW_COUNT_COLUMNS.values())).drop("file_id")
