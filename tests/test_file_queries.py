"""Tests that capture file and CSV queries match a row-by-row reference implementation."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spanlens.jobs.ingest import ROW_COUNT_COLUMNS
from spanlens.plans import files as file_queries
from spanlens.plans import sheets as sheet_queries
from spanlens.plans import streams
from tests import brute_force as slow
from tests.compare import assert_same_rows, collect_rows

SUMMARY_TABLES = ("tmzones", "tmexpandedtext")


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def files(awkward_dir):
    return read(awkward_dir, "capture_files")


@pytest.fixture(scope="module")
def sheets(awkward_dir):
    return {
        csv_file["csv_id"]: slow.csv_records(csv_file["content"])
        for csv_file in read(awkward_dir, "csv_files")
    }


def expected_status(content: bytes | None) -> str:
    return (
        "missing"
        if content is None
        else "unreadable" if slow.catalog(content) is None else "ok"
    )


def test_validation(spark, awkward_dir, files):
    actual = [
        (*row[:3], bool(row[3]))
        for row in collect_rows(file_queries.capture_validate(spark, awkward_dir))
    ]
    statuses = [
        (file["file_id"], file["file_path"], expected_status(file["content"]))
        for file in files
    ]
    assert_same_rows(actual, [(*row, row[2] != "ok") for row in statuses])
    assert {row[2] for row in actual} == {"missing", "unreadable", "ok"}


def test_table_list(spark, awkward_dir, files):
    expected = [
        (file["file_id"], name)
        for file in files
        for name in slow.catalog(file["content"]) or []
    ]
    assert_same_rows(file_queries.capture_table_list(spark, awkward_dir), expected)


def test_table_scan(spark, awkward_dir, files):
    expected = [
        (file["file_id"], file["capture_id"], *zone.values())
        for file in files
        for zones in slow.read_intact_tables(file["content"], "tmzones") or []
        for zone in zones
    ]
    assert_same_rows(file_queries.capture_table_scan(spark, awkward_dir), expected)


def test_table_dump(spark, awkward_dir, files):
    expected = []
    for file in files:
        column_names, rows = slow.read_full_table(file["content"], "tmticks") or (
            [],
            [],
        )
        for row_no, row in enumerate(rows, start=1):
            cells = ["" if cell is None else str(cell) for cell in row]
            expected += [
                (file["file_id"], row_no, n, *cell)
                for n, cell in enumerate(zip(column_names, cells), start=1)
            ]
    assert_same_rows(file_queries.capture_table_dump(spark, awkward_dir), expected)


def test_schema_inventory(spark, awkward_dir, files):
    counts = defaultdict(Counter)
    for content in (file["content"] for file in files):
        for table in slow.catalog(content) or []:
            if table_data := slow.read_full_table(content, table):
                for col_idx, name, declared_type, *_ in slow.try_query(
                    content, f'PRAGMA table_info("{table}")'
                )[1]:
                    counts[table, name, declared_type].update(
                        ["file", *[type(row[col_idx]) for row in table_data[1]]]
                    )
    count_keys = ("file", type(None), int, float, str, bytes)
    expected = [
        (*column, *[counter[key] for key in count_keys])
        for column, counter in counts.items()
    ]
    assert_same_rows(
        file_queries.capture_schema_inventory(spark, awkward_dir), expected
    )


@pytest.mark.parametrize(
    ("query", "needs", "report"),
    [
        (file_queries.totals_export, SUMMARY_TABLES, slow.totals),
        (file_queries.profile_export, SUMMARY_TABLES, slow.profile),
        (file_queries.timeline_export, (), slow.timeline),
    ],
)
def test_exports(spark, awkward_dir, files, query, needs, report):
    valid_files = [
        (file["file_id"], tables)
        for file in files
        if (tables := slow.read_intact_tables(file["content"], *needs))
    ]
    expected = [
        (file_id, *row) for file_id, tables in valid_files for row in report(*tables)
    ]
    assert_same_rows(query(spark, awkward_dir), expected)


def test_dump_request_statuses(spark, awkward_dir, files):
    def expected_output_rows(mode: str, content: bytes, table: str) -> list | None:
        if mode == "list":
            return slow.catalog(content)
        if mode == "table":
            return (slow.read_full_table(content, table) or (None, None))[1]
        tables = slow.read_intact_tables(
            content, *(() if mode == "timeline" else SUMMARY_TABLES)
        )
        return tables and (tables[0] if mode == "timeline" else slow.totals(*tables))

    content_by_file_id = {file["file_id"]: file["content"] for file in files}
    expected = []
    for request in read(awkward_dir, "dump_requests"):
        enabled_modes = [
            mode
            for mode in ("list", "timeline", "totals", "profile")
            if request[f"want_{mode}"]
        ]
        mode = [*enabled_modes, "none" if request["table_name"] is None else "table"][0]
        content, rows = content_by_file_id.get(request["file_id"]), None
        status = expected_status(content)
        if status == "ok" and mode == "none":
            status = "no_table_name"
        elif (
            status == "ok"
            and (rows := expected_output_rows(mode, content, request["table_name"]))
            is None
        ):
            status = "failed"
        expected.append(
            (request["request_id"], mode, status, None if rows is None else len(rows))
        )
    assert {row[2] for row in expected} == {
        "missing",
        "unreadable",
        "no_table_name",
        "failed",
        "ok",
    }
    assert_same_rows(file_queries.dump_request_batch(spark, awkward_dir), expected)


def test_ingest_log(spark, awkward_dir, files):
    current_files = slow.get_current_files(files)
    expected = []
    for file in files:
        tables = slow.read_intact_tables(file["content"])
        if current_files.get(file["capture_id"]) is file:
            expected.append(
                (file["file_id"], file["capture_id"], "loaded", *map(len, tables))
            )
        else:
            status = "superseded" if tables else "quarantined"
            expected.append((file["file_id"], file["capture_id"], status, *[None] * 4))
    assert_same_rows(file_queries.capture_ingest(spark, awkward_dir), expected)


def test_upsert_into_existing_tables(spark, awkward_dir, files):
    existing = defaultdict(lambda: [[], [], [], []])
    for table_idx, table in enumerate(ROW_COUNT_COLUMNS):
        for row in read(awkward_dir, table):
            existing[row["capture_id"]][table_idx].append(row)
    merged = {
        capture_id: (None, "kept", tables) for capture_id, tables in existing.items()
    }
    for capture_id, file in slow.get_current_files(files).items():
        action = "replaced" if capture_id in existing else "inserted"
        merged[capture_id] = (
            file["file_id"],
            action,
            slow.read_intact_tables(file["content"]),
        )
    expected = [
        (capture_id, file_id, action, *map(len, tables), slow.sum_durations(tables[0]))
        for capture_id, (file_id, action, tables) in merged.items()
        if any(tables)
    ]
    assert_same_rows(file_queries.capture_upsert(spark, awkward_dir), expected)


def test_streaming_ingest(spark, awkward_dir, files):
    expected = [
        (capture_id, file["file_id"], name, total_time)
        for capture_id, file in slow.get_current_files(files).items()
        for total_time, name in slow.totals(
            *slow.read_intact_tables(file["content"], *SUMMARY_TABLES)
        )
    ]
    assert_same_rows(streams.stream_capture_ingest(spark, awkward_dir), expected)


def test_csv_scan(spark, awkward_dir, sheets):
    expected = [
        (csv_id, row_no, col_idx + 1, dict(enumerate(records[0])).get(col_idx), cell)
        for csv_id, records in sheets.items()
        for row_no, record in enumerate(records[1:], start=1)
        for col_idx, cell in enumerate(record)
    ]
    assert_same_rows(sheet_queries.csv_scan(spark, awkward_dir), expected)


def test_csv_sorted_view(spark, awkward_dir, sheets, small_hot_groups):
    expected = []
    for csv_id, records in sheets.items():
        if records and "duration (ms)" in records[0]:
            col_idx = records[0].index("duration (ms)")
            cells = [dict(enumerate(record)).get(col_idx, "") for record in records[1:]]
            sorted_rows = sorted(
                enumerate(cells, start=1), key=lambda row: slow.natural_key(row[1])
            )
            expected += [
                (csv_id, *row, position)
                for position, row in enumerate(sorted_rows, start=1)
            ]
    assert_same_rows(sheet_queries.csv_sorted_view(spark, awkward_dir), expected)


def test_csv_timeline_import(spark, awkward_dir, sheets):
    def is_valid_record(record: list[str]) -> bool:
        if len(record) != 5 or None in (
            slow.parse_long(record[1]),
            slow.parse_long(record[4]),
        ):
            return False
        return all(
            time is not None and math.isfinite(time)
            for time in map(slow.as_double, record[2:4])
        )

    expected = []
    for csv_id, records in sheets.items():
        is_timeline = records[:1] == [
            ["name", "thread id", "start time", "duration (ms)", "depth"]
        ]
        data = records[1:] if is_timeline else []
        valid = list(filter(is_valid_record, data))
        status = "loaded" if is_timeline else "other_header" if records else "empty"
        max_duration = max((float(record[3]) for record in valid), default=None)
        expected.append(
            (
                csv_id,
                status,
                len(valid),
                len(data) - len(valid),
                len({r[0] for r in valid}),
                max_duration,
            )
        )
    assert_same_rows(sheet_queries.csv_timeline_import(spark, awkward_dir), expected)
