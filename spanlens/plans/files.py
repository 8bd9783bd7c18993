"""Queries and jobs that read, ingest, expire and export capture files."""

from pyspark.sql import DataFrame, SparkSession

from spanlens.jobs import clips, exports, ingest, retention
from spanlens.jobs.requests import answer_requests
from spanlens.sources import capture_files
from spanlens.sources.tables import Tables
from spanlens.workspace import new_staging_path


def capture_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each capture file as missing, unreadable or valid.

    Only each file's catalog is read, so this is a cheap check to run on a batch before ingesting it.
    """
    return capture_files.validate(Tables(spark, data_dir).capture_files)


def capture_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables, columns and cell types found in the capture files.

    Run it after a profiler upgrade to detect schema drift before files start being quarantined.
    """
    return capture_files.schema_inventory(Tables(spark, data_dir).capture_files)


def capture_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zones of all capture files into one typed DataFrame, and record skipped files with their reasons."""
    zones, skipped_files = capture_files.scan_table(
        Tables(spark, data_dir).capture_files, capture_files.ZONES
    )
    skipped_files.write.parquet(new_staging_path(spark, "skipped-files"))
    return zones


def capture_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table names of each capture file to CSV, and return them."""
    files = Tables(spark, data_dir).capture_files
    return exports.export_table_lists(
        spark, files, new_staging_path(spark, "table-lists")
    ).read("rows")


def capture_table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clock samples of each capture file to CSV, and return the exported cells."""
    files = Tables(spark, data_dir).capture_files
    store = exports.export_table(
        spark, files, new_staging_path(spark, "dumps"), capture_files.TICKS
    )
    return exports.read_dumped_cells(store)


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an exclusive-time profile of each capture file to CSV, and return the exported rows."""
    files = Tables(spark, data_dir).capture_files
    return exports.export_profiles(
        spark, files, new_staging_path(spark, "profiles")
    ).read("rows")


def totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the total cycles per zone name of each capture file to CSV, and return the exported rows."""
    files = Tables(spark, data_dir).capture_files
    return exports.export_totals(spark, files, new_staging_path(spark, "totals")).read(
        "rows"
    )


def timeline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a timeline of each capture file to CSV, and return the exported rows."""
    files = Tables(spark, data_dir).capture_files
    return exports.read_timelines(
        exports.export_timelines(spark, files, new_staging_path(spark, "timelines"))
    )


def dump_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all export requests, and return the outcome of each."""
    tables = Tables(spark, data_dir)
    store = answer_requests(
        tables.requests, tables.capture_files, new_staging_path(spark, "requests")
    )
    return store.read("outcomes").select("request_id", "mode", "status", "out_rows")


def capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest valid file of each capture into an empty store, and return the load log."""
    files = Tables(spark, data_dir).capture_files
    return ingest.load_log(
        ingest.ingest(spark, files, new_staging_path(spark, "captures"))
    )


def capture_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the capture files into a copy of the capture tables, and return the outcome for each capture.

    A re-uploaded capture is replaced in full, so its old and new rows are never mixed.
    """
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "captures")
    initial_store = ingest.seed(
        spark,
        {name: tables.read(name) for name in ingest.ROW_COUNT_COLUMNS},
        output_path,
    )
    return ingest.summarise_merge(
        initial_store, ingest.ingest(spark, tables.capture_files, output_path)
    )


def capture_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire captures older than 30 days from a copy of the capture tables, and summarise the data retained for each.

    Their profiles are archived first. Profiles are much smaller than the raw data and suffice for comparing builds.
    """
    tables = Tables(spark, data_dir)
    store = ingest.seed(
        spark,
        {name: tables.read(name) for name in ingest.ROW_COUNT_COLUMNS},
        new_staging_path(spark, "captures"),
    )
    retention.expire_captures(store, tables.captures)
    return retention.summarise_retention(store, tables.captures)


def stutter_clip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each capture's stutters to a separate capture file, and return a summary of each file's contents."""
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "clips")
    store = clips.export_stutter_clips(
        tables.zones, tables.texts, tables.ticks, tables.sessions, output_path
    )
    return clips.read_clip_sizes(store)
