"""Report definitions for a single capture file: required tables, computation and CSV layout."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from spanlens.analysis import clock, profile
from spanlens.sinks.csv_files import write_reports
from spanlens.sources.capture_files import SESSIONS, TEXTS, TICKS, ZONES, ParsedFiles

# Maps each timeline column to its CSV header.
TIMELINE_HEADINGS = {
    "name": "name",
    "thread_id": "thread id",
    "start_s": "start time",
    "duration_ms": "duration (ms)",
    "depth": "depth",
}


@dataclass(frozen=True)
class Report:
    """A report built by ``compute`` and sorted by ``ranked_by``. The capture tables in ``needs`` must be intact."""

    needs: tuple[str, ...]
    compute: Callable[..., DataFrame]
    headings: Mapping[str, str]
    ranked_by: str | None = None

    def rows(
        self, parsed_files: ParsedFiles, selected_files: DataFrame | None = None
    ) -> DataFrame:
        """Compute the report per ``file_id``. Files are processed independently, even if they hold the same capture."""
        tables = [parsed_files.rows(table, selected_files) for table in self.needs]
        rekeyed_tables = [
            table.drop("capture_id").withColumnRenamed("file_id", "capture_id")
            for table in tables
        ]
        return self.compute(*rekeyed_tables).withColumnRenamed("capture_id", "file_id")

    def write(
        self, rows: DataFrame, path: str, report_keys: DataFrame, key: str
    ) -> None:
        """Write one CSV file per ``key`` in ``report_keys``, sorted by ``ranked_by`` descending with nulls last."""
        sort_columns = (
            [desc_nulls_last(self.ranked_by), *self.headings] if self.ranked_by else []
        )
        write_reports(rows, path, report_keys, key, self.headings, sort_columns)


def _compute_timeline(
    zones: DataFrame, texts: DataFrame, ticks: DataFrame, sessions: DataFrame
) -> DataFrame:
    return clock.build_timeline(
        zones, texts, clock.compute_clock_rates(ticks, sessions)
    )


TIMELINE_REPORT = Report(
    (ZONES, TEXTS, TICKS, SESSIONS), _compute_timeline, TIMELINE_HEADINGS
)
TOTALS_REPORT = Report(
    (ZONES, TEXTS),
    profile.totals,
    {name: name for name in profile.TOTALS_COLUMNS},
    "time",
)
PROFILE_REPORT = Report(
    (ZONES, TEXTS),
    profile.profile,
    {name: name for name in profile.PROFILE_COLUMNS},
    "excl",
)

REPORTS_BY_MODE = {
    "timeline": TIMELINE_REPORT,
    "totals": TOTALS_REPORT,
    "profile": PROFILE_REPORT,
}


def list_table_names(parsed_files: ParsedFiles) -> DataFrame:
    """Return one row per table in each file's catalog, excluding views and indexes."""
    return parsed_files.files.selectExpr("file_id", "explode(tables) AS table_name")


def write_table_names(
    rows: DataFrame, path: str, report_keys: DataFrame, key: str
) -> None:
    """Write one file per ``key`` in ``report_keys``, with one table name per line and no header."""
    write_reports(
        rows, path, report_keys, key, {"table_name": ""}, ["table_name"], header=False
    )
