"""Jobs that convert raw capture files into one CSV report per file.

Each job takes a DataFrame of files, a folder or a list of paths, and returns the ``Store`` at ``output``, containing:

* ``reports``: a ``file_id=<id>`` folder with the report for each accepted file, at ``store.location("reports")``;
* ``accepted``: the accepted files and their paths;
* ``rejected``: the remaining files and their rejection reasons.

Rerunning a job replaces all of these atomically.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanlens.jobs import reports
from spanlens.operators.joins import lookup_join
from spanlens.sinks import csv_files
from spanlens.sinks.store import Export, Replace, Store
from spanlens.sources import csv_sheets
from spanlens.sources.capture_files import (
    Source,
    ParsedFiles,
    resolve_files,
    parse_files,
)
from spanlens.workspace import materialise, temporary_stages

DUMP_ORDER = ("slice_no", "row_no")


@temporary_stages()
def export_profiles(spark: SparkSession, source: Source, output: str) -> Store:
    """Write each file's exclusive-time profile. The ``rows`` table holds a typed copy of the data."""
    return _export_summary(spark, source, output, reports.PROFILE_REPORT)


@temporary_stages()
def export_totals(spark: SparkSession, source: Source, output: str) -> Store:
    """Write each file's total cycles per zone name. The ``rows`` table holds a typed copy of the data."""
    return _export_summary(spark, source, output, reports.TOTALS_REPORT)


@temporary_stages()
def export_timelines(spark: SparkSession, source: Source, output: str) -> Store:
    """Write each file's zones with their names and wall times."""
    parsed = parse_files(
        resolve_files(spark, source), load=reports.TIMELINE_REPORT.needs
    )
    report_df = reports.TIMELINE_REPORT.rows(parsed)
    return _publish(
        parsed,
        output,
        lambda path: reports.TIMELINE_REPORT.write(
            report_df, path, parsed.accepted(), "file_id"
        ),
    )


@temporary_stages()
def export_table_lists(spark: SparkSession, source: Source, output: str) -> Store:
    """Write the table names of each readable file. They are also stored in the ``rows`` table."""
    parsed = parse_files(resolve_files(spark, source))
    report_df = reports.list_table_names(parsed)
    accepted_files = parsed.accepted()
    return _publish(
        parsed,
        output,
        lambda path: reports.write_table_names(
            report_df, path, accepted_files, "file_id"
        ),
        rows=report_df,
    )


@temporary_stages()
def export_table(spark: SparkSession, source: Source, output: str, table: str) -> Store:
    """Dump one table or view from each file, using the columns it has in that file.

    The name is looked up in each file's catalog, ignoring ASCII case, and is never run as SQL. Blobs are hex-encoded.
    """
    parsed = parse_files(resolve_files(spark, source), dump=[table])
    dump_df = parsed.dumps()
    return _publish(
        parsed,
        output,
        lambda path: csv_files.write_variable_column_reports(
            dump_df, path, "file_id", DUMP_ORDER
        ),
    )


def read_timelines(store: Store) -> DataFrame:
    """Read the CSV files written by ``export_timelines``."""
    schema = "name string, thread_id bigint, start_s double, duration_ms double, depth int, file_id bigint"
    zones = csv_files.read_written_csv(store.spark, store.location("reports"), schema)
    return zones.select("file_id", *reports.TIMELINE_HEADINGS)


def read_dumped_cells(store: Store) -> DataFrame:
    """Read the files written by ``export_table`` as individual cells, each with its row and column."""
    dump_df = csv_files.read_variable_column_reports(
        store.spark, store.location("reports"), "file_id"
    )
    records = materialise(dump_df.withColumnRenamed("file_id", "csv_id"))
    headers = records.filter("row_no = 0").selectExpr("csv_id", "cells AS header")
    cells = csv_sheets.parse_record_cells(
        lookup_join(records.filter("row_no > 0"), headers, ["csv_id"])
    )
    return cells.withColumnsRenamed({"csv_id": "file_id", "heading": "column_name"})


def _export_summary(
    spark: SparkSession, source: Source, output: str, report: reports.Report
) -> Store:
    parsed = parse_files(resolve_files(spark, source), load=report.needs)
    report_df = materialise(report.rows(parsed))
    return _publish(
        parsed,
        output,
        lambda path: report.write(report_df, path, parsed.accepted(), "file_id"),
        rows=report_df,
    )


def _publish(
    parsed: ParsedFiles,
    output: str,
    write_fn: Callable[[str], None],
    **tables: DataFrame
) -> Store:
    tables |= {
        "accepted": parsed.accepted().select("file_id", "file_path"),
        "rejected": parsed.rejected(),
    }
    store = Store(parsed.spark, output)
    store.commit(
        {
            "reports": Export(write_fn),
            **{name: Replace(df) for name, df in tables.items()},
        }
    )
    return store
