"""Tests for CSV round trips, parsing and cell type inference on synthetic text with many quotes and line breaks."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from spanlens import schemas
from spanlens.analysis.sheets import natural_sort
from spanlens.filesystem import HadoopFolder
from spanlens.sinks import csv_files
from spanlens.sources import csv_sheets, folders
from tests import brute_force as slow
from tests.awkward import EDGE_CASE_CELLS
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows

CSV_FRAGMENTS = [
    '"',
    '"',
    ",",
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\\",
    "#",
    "a",
    "NULL",
]
CSV_FRAGMENTS += ["\u00e9", "\u2028", "\x00", "\ufeff"]


def generate_random_texts(count: int, fragment_limit: int) -> list[str]:
    rng = Random(count)
    return [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def read_written_records(folder) -> list[list[list[str]]]:
    return [
        slow.csv_records(path.read_bytes().decode())
        for path in sorted(folder.rglob("part-*"))
    ]


def test_arbitrary_text_round_trips_with_spark_and_reference_parser(spark, tmp_path):
    rows = list(enumerate([None, "x" * 100_000, *generate_random_texts(3000, 6)]))
    df = make_df(spark, "k bigint, v string", rows)
    csv_files.write_csv(df, tmp_path / "out")
    expected = [(key, text or "") for key, text in rows]
    records_per_file = read_written_records(tmp_path / "out")
    assert all(records[0] == ["k", "v"] for records in records_per_file)
    assert_same_rows(
        [(int(key), text) for records in records_per_file for key, text in records[1:]],
        expected,
    )
    assert_same_rows(
        csv_files.read_written_csv(spark, tmp_path / "out", df.schema), expected
    )


@pytest.mark.parametrize("rows", [[], [(None,), ("",), (" ",), ("a",), (None,)]])
def test_single_column_csv_preserves_header_and_null_rows(spark, tmp_path, rows):
    csv_files.write_csv(make_df(spark, "v string", rows), tmp_path / "out")
    assert {records[0][0] for records in read_written_records(tmp_path / "out")} == {
        "v"
    }
    assert_same_rows(
        csv_files.read_written_csv(spark, tmp_path / "out", "v string"),
        [(v or "",) for (v,) in rows],
    )


def test_existing_folder_is_not_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        csv_files.write_csv(make_df(spark, "v string", []), tmp_path)


def test_writes_one_sorted_file_per_report_with_header_even_if_empty(spark, tmp_path):
    unsorted_rows = [(1, n * 7 % 100, "x") for n in range(100)]
    rows_df = make_df(
        spark, "id bigint, n bigint, v string", [*unsorted_rows, (1, None, None)]
    )
    reports_df = make_df(spark, "id bigint", [(1,), (2,)])
    csv_files.write_reports(
        rows_df.repartition(3),
        tmp_path / "out",
        reports_df,
        "id",
        {"n": "n (all)", "v": "v"},
        ["n"],
    )
    header = ["n (all)", "v"]
    assert read_written_records(tmp_path / "out") == [
        [header, ["", ""], *[[str(n), "x"] for n in range(100)]],
        [header],
    ]
    assert (
        csv_files.read_written_csv(
            spark, tmp_path / "out", "n bigint, v string, id bigint"
        ).count()
        == 101
    )


def test_distributed_sort_produces_identical_report_files(spark, tmp_path, monkeypatch):
    rows = [
        (min(n, 3), n * 7 % 1000, text, [text, str(n)])
        for n, text in enumerate([*generate_random_texts(999, 5), None])
    ]
    rows_df = make_df(spark, "k bigint, n int, v string, cells array<string>", rows)
    outputs = []
    reports_df = rows_df.select("k").distinct()
    for folder, threshold in (
        (tmp_path / "ordinary", 10**6),
        (tmp_path / "large", 100),
    ):
        monkeypatch.setattr(csv_files, "LARGE_REPORT_LINES", threshold)
        with patch.object(
            csv_files,
            "sort_into_one_partition",
            wraps=csv_files.sort_into_one_partition,
        ) as sort_spy:
            csv_files.write_reports(
                rows_df, folder / "fixed", reports_df, "k", {"n": "n", "v": "v"}, ["n"]
            )
            csv_files.write_variable_column_reports(
                rows_df, folder / "ragged", "k", ["n"]
            )
        assert sort_spy.call_count == (2 if threshold == 100 else 0)
        outputs.append(
            [
                (file.parent.name, file.suffix, file.read_bytes())
                for file in sorted(folder.rglob("part-*"))
            ]
        )
    assert outputs[0] == outputs[1] and len(outputs[1]) == 8


def test_variable_column_reports_round_trip_across_input_splits(
    spark, tmp_path, configure, small_hot_groups
):
    texts = iter(generate_random_texts(2000, 5))
    records = [
        ["\ufeffa"],
        *([next(texts) for _ in range(1 + index % 4)] for index in range(600)),
    ]
    rows_df = make_df(
        spark,
        "id bigint, n int, cells array<string>",
        [(7, *record) for record in enumerate(records)],
    )
    csv_files.write_variable_column_reports(
        rows_df.repartition(3), tmp_path / "out", "id", ["n"]
    )
    assert read_written_records(tmp_path / "out") == [records]
    configure({"spark.sql.files.maxPartitionBytes": 500})
    assert_same_rows(
        csv_files.read_variable_column_reports(spark, tmp_path / "out", "id"), rows_df
    )


def test_small_variable_column_reports_are_listed_and_read_in_few_tasks(
    spark, tmp_path, configure
):
    settings = {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.openCostInBytes": "4m",
    }
    configure(
        settings | {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 10_000}
    )
    for key in range(200):
        (folder := tmp_path / f"k={key}").mkdir()
        (folder / "report.csv").write_text('a,b\n,\n,\n"x\n""y",1\n' if key else "a\n")
    records = [["a", "b"], ["", ""], ["", ""], ['x\n"y', "1"]]

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        actual_df = csv_files.read_variable_column_reports(spark, tmp_path, "k")
        assert_same_rows(
            actual_df,
            [
                (0, 0, ["a"]),
                *((k, *row) for k in range(1, 200) for row in enumerate(records)),
            ],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )
        < 30
    )
    assert (
        actual_df.sparkSession is spark
        and {key: spark.conf.get(key) for key in settings} == settings
    )


def test_skew_is_measured_only_for_large_variable_column_reports(
    spark, tmp_path, small_hot_groups
):
    for key, text in enumerate(["a\n1\n", "a\n" + '""\n' * 9]):
        (folder := tmp_path / f"k={key}").mkdir()
        (folder / "report.csv").write_text(text)
    with patch.object(
        csv_files, "measure_skew", wraps=csv_files.measure_skew
    ) as measure_skew_spy:
        actual_df = csv_files.read_variable_column_reports(spark, tmp_path, "k")
    assert_same_rows(measure_skew_spy.call_args.args[0].select("k").distinct(), [(1,)])
    assert_same_rows(
        actual_df,
        [
            (0, 0, ["a"]),
            (0, 1, ["1"]),
            (1, 0, ["a"]),
            *((1, n, [""]) for n in range(1, 10)),
        ],
    )


def test_variable_column_reports_round_trip_empty_dataframe(spark, tmp_path):
    empty_df = make_df(spark, "k bigint, row_no bigint, cells array<string>", [])
    csv_files.write_variable_column_reports(empty_df, tmp_path / "out", "k", ["row_no"])
    actual_df = csv_files.read_variable_column_reports(spark, tmp_path / "out", "k")
    assert actual_df.dtypes == empty_df.dtypes and actual_df.isEmpty()


def test_sheet_parsing_matches_reference_parser(spark, monkeypatch):
    monkeypatch.setattr(csv_sheets, "LARGE_SHEET_BYTES", 20)
    texts = [
        *generate_random_texts(3000, 25),
        'h\n"' + '""x' * 40_000 + '",' + "," * 20_000,
    ]
    actual_df = csv_sheets.records(
        make_df(
            spark, schemas.CSV_FILES, [(n, "", text) for n, text in enumerate(texts)]
        )
    )
    sheets = enumerate(map(slow.csv_records, texts))
    expected = [
        (n, records[0], *row)
        for n, records in sheets
        for row in enumerate(records[1:], start=1)
    ]
    assert_same_rows(actual_df.select("csv_id", "header", "row_no", "cells"), expected)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_chunked_read_of_large_files_matches_whole_file_parsing(
    spark, tmp_path, monkeypatch, small_hot_groups, is_mounted
):
    monkeypatch.setattr(HadoopFolder, "is_mounted", lambda folder: is_mounted)
    rng = Random(6)
    fragments = ["a", "é", ",", ",", '"', '"', '""', "\n", "\n", "\r", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=length))
        for length in (*range(0, 120, 2), 3000)
    ]
    texts += [
        "\n" * 40,
        "only,a,header,here",
        '\ufeffmarked,text\n1,"left\nopen',
        'a,b\n1,"left open\n\n\n\n',
    ]
    for index, text in enumerate(texts):
        (tmp_path / str(index)).write_bytes(text.encode())
    files_df = make_df(
        spark,
        schemas.CSV_FILES,
        [(0, str(index), text) for index, text in enumerate(texts)],
    )
    expected = collect_rows(
        csv_sheets.records(
            files_df.selectExpr("xxhash64(file_path) AS csv_id", "file_path", "content")
        )
    )

    monkeypatch.setattr(csv_sheets, "LARGE_SHEET_BYTES", 12)
    monkeypatch.setattr(folders, "PIECE_BYTES", 5)
    sheets_df = csv_sheets.from_folder(spark, tmp_path)
    assert sheets_df.filter("first_row = 0").count() == len(texts) < sheets_df.count()
    assert_same_rows(csv_sheets.records(sheets_df), expected)


@pytest.mark.parametrize("large_sheet_bytes", [3, csv_sheets.LARGE_SHEET_BYTES])
def test_scan_fails_when_sheet_cannot_be_opened(
    spark, tmp_path, monkeypatch, large_sheet_bytes
):
    monkeypatch.setattr(csv_sheets, "LARGE_SHEET_BYTES", large_sheet_bytes)
    (tmp_path / "gone.csv").symlink_to("nowhere")
    with pytest.raises(SparkRuntimeException, match="cannot open the sheet gone.csv"):
        csv_sheets.cells(csv_sheets.from_folder(spark, tmp_path)).count()


def test_reads_folder_as_single_table_or_as_sheets(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'key,word\r\r\n1,"one, ""1"""\r\r\n2,\r\r\n')
    (tmp_path / "empty.csv").write_bytes(b"")
    df = csv_sheets.read_csv(spark, tmp_path)
    assert (df.columns, collect_rows(df)) == (
        ["key", "word"],
        [("1", 'one, "1"'), ("2", "")],
    )
    sheets_df = csv_sheets.from_folder(spark, tmp_path)
    assert_same_rows(sheets_df.select("file_path"), [("a.csv",), ("empty.csv",)])
    assert_same_rows(
        csv_sheets.cells(sheets_df).filter("heading = 'word'").select("cell"),
        [('one, "1"',), ("",)],
    )


@pytest.mark.parametrize("descending", [False, True])
def test_natural_sort_orders_numbers_by_value_before_text_with_nulls_last(
    spark, descending
):
    df = make_df(spark, "`cost (ms.)` string", [(cell,) for cell in EDGE_CASE_CELLS])
    expected = sorted(
        (cell for cell in EDGE_CASE_CELLS if cell is not None),
        key=slow.natural_key,
        reverse=descending,
    )
    assert [
        cell for (cell,) in collect_rows(natural_sort(df, "cost (ms.)", descending))
    ] == [*expected, None]
