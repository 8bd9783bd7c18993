"""Jobs that sort CSV sheets by a column and import archived timelines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    format_string,
    get,
    isnull,
    lit,
    size,
    try_element_at,
    when,
)

from spanlens.analysis.profile import PROFILE_COLUMNS, order_by_cost_desc, profile
from spanlens.analysis.sheets import rank_within_sheets
from spanlens.functions.cells import as_finite_double, as_long
from spanlens.functions.sql import columns
from spanlens.jobs import reports
from spanlens.operators.skew import SkewProfile, measure_skew
from spanlens.schemas import CAPTURE_KEYS
from spanlens.sinks.csv_files import (
    read_written_csv,
    write_csv,
    write_variable_column_reports,
)
from spanlens.sinks.store import Append, Export, Replace, Store
from spanlens.sources.csv_sheets import Source, resolve_sheets, records, with_header
from spanlens.workspace import materialise, temporary_stages

# Cast functions for the timeline columns that follow the name, in column order.
_TIMELINE_CASTS = {
    "thread_id": as_long,
    "start_s": as_finite_double,
    "duration_ms": as_finite_double,
    "depth": as_long,
}


def sort_sheets(
    spark: SparkSession,
    source: Source,
    output: str,
    sort_column: str,
    descending: bool = False,
) -> DataFrame:
    """Sort each sheet in natural order by its first column named ``sort_column``, skipping sheets without one.

    Sorted sheets keep their header and all cells, and are written to the ``sheets`` export of the ``Store`` at
    ``output``. The ``files`` table lists their paths; ``skipped`` lists the other sheets, with the reason. Returns each
    record's original ``row_no``, its sorted ``position`` and the ``cell`` used as the sort key.
    """
    sheets = with_header(resolve_sheets(spark, source))
    has_sort_column = array_contains("header", sort_column).eqNullSafe(True)
    skip_reason = when(isnull("content"), "cannot be opened").otherwise(
        "lacks the heading"
    )
    files = sheets.filter("first_row = 0")
    sortable = files.filter(has_sort_column)
    skipped = files.filter(~has_sort_column).withColumn("reason", skip_reason)
    sort_key = coalesce(
        try_element_at("cells", array_position("header", sort_column).cast("int")),
        lit(""),
    )
    rows = materialise(
        records(sheets.filter(has_sort_column)).select(
            "csv_id", "row_no", sort_key.alias("cell"), "cells"
        )
    )
    ranked = rank_within_sheets(
        rows, measure_skew(rows, ["csv_id"]), "cell", descending, ["row_no"]
    )
    output_rows = ranked.select("csv_id", "position", "cells").union(
        sortable.selectExpr("csv_id", "0", "header")
    )
    sorted_sheets = Export(
        lambda path: write_variable_column_reports(
            output_rows, path, "csv_id", ["position"]
        )
    )
    Store(spark, output).commit(
        {
            "sheets": sorted_sheets,
            "files": Replace(sortable.select("csv_id", "file_path")),
            "skipped": Replace(skipped.select("csv_id", "file_path", "reason")),
        }
    )
    return ranked.drop("cells")


def sort_profiles(
    zones: DataFrame,
    texts: DataFrame,
    output: str,
    column: str,
    descending: bool = False,
) -> DataFrame:
    """Export each capture's profile to CSV, read it back as strings and add each row's ``position`` by ``column``.

    The ``reports`` export of the ``Store`` at ``output`` is a single CSV table with ``capture_id`` before the profile
    columns, since one file per loaded capture would create millions of small files. Ties are broken by name.
    """
    if column not in PROFILE_COLUMNS:
        raise ValueError(
            f"a profile has no column {column!r}; choose from {PROFILE_COLUMNS}"
        )
    store = Store(zones.sparkSession, output)
    n_names = texts.count()
    with temporary_stages():
        profiles = order_by_cost_desc(
            profile(zones, texts), "excl", "name", n_rows=n_names
        )
        store.commit({"reports": Export(partial(write_csv, profiles))})
    schema = ", ".join(
        ["capture_id bigint", *(f"{name} string" for name in PROFILE_COLUMNS)]
    )
    csv_rows = read_written_csv(store.spark, store.location("reports"), schema)

    def rank_rows(rows: DataFrame, skew: SkewProfile) -> DataFrame:
        return rank_within_sheets(
            skew.colocate(rows), skew, column, descending, ["name"]
        )

    return measure_skew(texts, CAPTURE_KEYS, n_rows=n_names).apart(rank_rows, csv_rows)


@temporary_stages()
def import_timelines(spark: SparkSession, source: Source, output: str) -> Store:
    """Load sheets that have the timeline header into a ``Store``, skipping those it has already processed.

    Valid records go to ``timelines``, invalid ones to ``rejected`` with a reason, and a summary of every sheet to
    ``files``. A valid record has five cells, with 64-bit integers for thread and depth and finite decimals for times.
    """
    store = Store(spark, output)
    sheets = store.unrecorded(resolve_sheets(spark, source), "files", "csv_id")
    if "files" in store and sheets.isEmpty():
        return store

    is_timeline = col("header") == lit(list(reports.TIMELINE_HEADINGS.values()))
    no_header_status = when(isnull("content"), "unreadable").when(
        isnull("header"), "empty"
    )
    status = no_header_status.when(is_timeline, "loaded").otherwise("other_header")
    sheets_with_header = with_header(sheets)
    validated = materialise(
        _cast_records(records(sheets_with_header.filter(is_timeline)))
    )
    count_exprs = {
        "n_accepted": "count_if(reason IS NULL)",
        "n_rejected": "count(reason)",
        "n_names": "count(DISTINCT if(reason IS NULL, name, NULL))",
    }
    max_duration_expr = "max(if(reason IS NULL, duration_ms, NULL))"
    summaries = validated.groupBy("csv_id").agg(
        *columns(**count_exprs, max_duration_ms=max_duration_expr)
    )
    file_statuses = sheets_with_header.filter("first_row = 0").select(
        "csv_id", "file_path", status.alias("status")
    )
    files = file_statuses.join(summaries, "csv_id", "left")
    store.commit(
        {
            "timelines": Append(
                validated.filter("reason IS NULL").drop("record", "reason")
            ),
            "rejected": Append(
                validated.filter("reason IS NOT NULL").select(
                    "csv_id", "row_no", "record", "reason"
                )
            ),
            "files": Append(files.fillna(0, list(count_exprs))),
        }
    )
    return store


def _cast_records(rows: DataFrame) -> DataFrame:
    typed_columns = [
        parse(get("cells", index)).alias(name)
        for index, (name, parse) in enumerate(_TIMELINE_CASTS.items(), start=1)
    ]
    reason = when(
        size("cells") != len(reports.TIMELINE_HEADINGS),
        format_string("%d cells", size("cells")),
    )
    for name in _TIMELINE_CASTS:
        reason = reason.when(isnull(name), f"bad {reports.TIMELINE_HEADINGS[name]}")
    typed_rows = rows.select(
        "csv_id", "row_no", "record", "cells", *columns(name="cells[0]"), *typed_columns
    )
    return typed_rows.withColumn("reason", reason).drop("cells")
