"""Queries and jobs on CSV sheets and other text tables."""

from pyspark.sql import DataFrame, SparkSession

from spanlens.analysis.sheets import infer_cell_types, with_natural_position
from spanlens.jobs.sheets import import_timelines, sort_profiles, sort_sheets
from spanlens.sinks.csv_files import read_written_csv, write_csv
from spanlens.sources import csv_sheets
from spanlens.sources.tables import Tables
from spanlens.workspace import new_staging_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every sheet as a string, along with its column header.

    Manually maintained sheets have different schemas, and long format represents them all without data loss.
    """
    return csv_sheets.cells(Tables(spark, data_dir).csv_files)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dictionaries to CSV, and read the exported files back."""
    texts = Tables(spark, data_dir).texts
    output_path = new_staging_path(spark, "texts-csv")
    write_csv(texts, output_path)
    return read_written_csv(spark, output_path, texts.schema)


def csv_sorted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sheet sorted by duration, and return the new position of each record."""
    return sort_sheets(
        spark,
        Tables(spark, data_dir).csv_files,
        new_staging_path(spark, "sorted-sheets"),
        "duration (ms)",
    )


def profile_sorted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles to CSV, load them as sheets and sort each by inclusive time, descending."""
    tables = Tables(spark, data_dir)
    sorted_df = sort_profiles(
        tables.zones,
        tables.texts,
        new_staging_path(spark, "profiles"),
        "incl",
        descending=True,
    )
    return sorted_df.select("capture_id", "position", "name", "incl")


def csv_timeline_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived timelines into a typed table, and return a summary of each sheet.

    Malformed records are quarantined with a reason, so one badly edited cell does not fail the whole sheet.
    """
    store = import_timelines(
        spark,
        Tables(spark, data_dir).csv_files,
        new_staging_path(spark, "archived-timelines"),
    )
    return store.read("files").drop("file_path")


def naturalise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each cell in the measurement sheet, trying integer, then float, then text.

    With per-column inference, a single non-numeric value would turn the whole column into text.
    """
    return infer_cell_types(
        Tables(spark, data_dir).sheet_rows,
        ["row_id"],
        ["zone_name", "calls", "cost_ms"],
    )


def natural_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ascending and descending position of each measurement sheet row when sorted by cost.

    Cells are strings, and lexicographic order would put 10 before 9, so numbers are compared by value instead.
    """
    df = Tables(spark, data_dir).sheet_rows.select("row_id", "cost_ms")
    for position_col, descending in (("position_asc", False), ("position_desc", True)):
        df = with_natural_position(df, "cost_ms", descending, ["row_id"], position_col)
    return df
