"""Tests for reading SQLite files from tables, folders and path lists. The corrupt files are synthetic."""

import sqlite3
from contextlib import closing
from random import Random

import pytest

from spanlens import schemas
from spanlens.filesystem import HadoopFolder
from spanlens.sources import capture_files, folders
from tests.builders import (
    apply_sql_script,
    make_capture_bytes,
    make_sqlite_bytes,
    make_df,
    make_upload,
    corrupt_last_page,
    make_zone,
)
from tests.compare import assert_same_rows, collect_rows

LARGE_CAPTURE_BYTES = make_capture_bytes(
    [make_zone(1, 0, 2**60 + n, 2**60 + n + 1) for n in range(25_000)], ["Tick"]
)


def make_uploads_df(spark, *contents: bytes | None):
    return make_df(
        spark,
        schemas.CAPTURE_FILES,
        [make_upload(file_id, content) for file_id, content in enumerate(contents)],
    )


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    (folder / "day 1").mkdir(parents=True)
    (folder / "day 1" / "run #1 + 100%.db").write_bytes(make_capture_bytes())
    (folder / "empty.db").write_bytes(b"")
    (folder / "notes.txt").write_text("just some text, and certainly no database " * 9)
    return folder


def test_validation_does_not_modify_folder(spark, inbox):
    original_contents = {path: path.read_bytes() for path in inbox.rglob("*.*")}
    status_df = capture_files.validate(capture_files.from_folder(spark, inbox)).select(
        "file_path", "status"
    )
    assert_same_rows(
        status_df,
        [
            ("day 1/run #1 + 100%.db", "ok"),
            ("empty.db", "ok"),
            ("notes.txt", "unreadable"),
        ],
    )
    assert {path: path.read_bytes() for path in inbox.rglob("*.*")} == original_contents


def test_reports_hidden_files_and_broken_symlinks(spark, tmp_path):
    (tmp_path / "_old").mkdir()
    for name in ("_b.db", "_old/c.db", ".d.db", ".d.db.crc"):
        (tmp_path / name).write_bytes(make_capture_bytes())
    (tmp_path / "gone.db").symlink_to(tmp_path / "nowhere")
    (tmp_path / "loop").symlink_to(tmp_path)
    status_df = capture_files.validate(
        capture_files.from_folder(spark, tmp_path)
    ).select("file_path", "status")
    assert_same_rows(
        status_df,
        [("_b.db", "ok"), ("_old/c.db", "ok"), (".d.db", "ok"), ("gone.db", "missing")],
    )


def test_rejects_oversized_remote_file_without_affecting_others(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(HadoopFolder, "is_mounted", lambda folder: False)
    monkeypatch.setattr(folders, "MOST_VALUE_BYTES", 100_000)
    (inbox / "long.db").write_bytes(LARGE_CAPTURE_BYTES)
    rows_by_path = {
        row.file_path: row
        for row in capture_files.validate(
            capture_files.from_folder(spark, inbox)
        ).collect()
    }
    assert [row.status for _, row in sorted(rows_by_path.items())] == [
        "ok",
        "ok",
        "unreadable",
        "unreadable",
    ]
    assert "too many to fetch" in rows_by_path["long.db"].error


def test_from_paths_reports_missing_files(spark, inbox):
    statuses = {
        "day 1/run #1 + 100%.db": "ok",
        "empty.db": "ok",
        "notes.txt": "unreadable",
        "gone.db": "missing",
    }
    files_df = capture_files.from_paths(spark, [inbox / name for name in statuses])
    status_df = capture_files.validate(files_df).select("file_path", "status")
    assert_same_rows(
        status_df, [(str(inbox / name), status) for name, status in statuses.items()]
    )
    assert not (inbox / "gone.db").exists()


def test_large_file_is_read_in_slices_and_skipped_if_any_slice_is_corrupt(
    spark, tmp_path
):
    (tmp_path / "whole.db").write_bytes(LARGE_CAPTURE_BYTES)
    (tmp_path / "damaged.db").write_bytes(corrupt_last_page(LARGE_CAPTURE_BYTES))
    files_df = capture_files.from_folder(spark, tmp_path, slice_bytes=100_000)
    assert min(row.n_slices for row in files_df.collect()) > 4
    rows_df, skipped_df = capture_files.scan_table(files_df, "tmzones")
    assert sorted(collect_rows(rows_df.select("start_tsc"))) == [
        (2**60 + n,) for n in range(25_000)
    ]
    assert collect_rows(skipped_df.select("file_path")) == [("damaged.db",)]


def test_slicing_does_not_duplicate_views_or_without_rowid_tables(spark, tmp_path):
    script = """
        CREATE TABLE keyed (k TEXT PRIMARY KEY) WITHOUT ROWID;
        CREATE TABLE plain (k TEXT);
        CREATE VIEW seen AS SELECT k FROM plain;
    """
    (tmp_path / "a.db").write_bytes(
        make_sqlite_bytes(script, keyed=["a", "b"], plain=["c", "d"])
    )
    files_df = capture_files.from_folder(spark, tmp_path, slice_bytes=300)
    dumps_df = capture_files.parse_files(
        files_df, dump=["keyed", "plain", "seen"]
    ).dumps()
    ordered_df = dumps_df.orderBy("table_name", "slice_no", "row_no").select("cells")
    assert "".join(cells[0] for (cells,) in collect_rows(ordered_df)) == "kabkcdkcd"


def test_error_late_in_table_is_reported_and_discards_earlier_rows(spark):
    type_mismatch_bytes = apply_sql_script(
        LARGE_CAPTURE_BYTES, "UPDATE tmzones SET line = 'seven' WHERE rowid = 24000"
    )
    depth_overflow_bytes = make_capture_bytes([make_zone(1, 2**31, 0, 1)])
    rows_df, skipped_df = capture_files.scan_table(
        make_uploads_df(spark, type_mismatch_bytes, depth_overflow_bytes, None),
        "tmzones",
    )
    assert rows_df.isEmpty()
    assert dict(collect_rows(skipped_df.select("file_id", "reason"))) == {
        0: "tmzones: column line holds text instead of integer",
        1: "tmzones: column depth holds an integer beyond 32 bits",
        2: "missing: the file does not exist",
    }


def test_infers_schema_of_unknown_tables(spark):
    first_db = make_sqlite_bytes(
        'CREATE TABLE notes (n, "a b", status)', notes=[(1, 1, "one"), (2, 2.5, 2)]
    )
    second_db = make_sqlite_bytes(
        "CREATE TABLE NOTES (N, x, y, image)", notes=[(3, None, None, b"\x00")]
    )
    files_df = make_uploads_df(spark, first_db, second_db, make_capture_bytes())
    rows_df, skipped_df = capture_files.scan_table(files_df, "notes")
    rows_df = rows_df.drop("file_id", "capture_id", "x", "y")
    assert rows_df.dtypes == [
        ("N", "bigint"),
        ("a b", "double"),
        ("status", "string"),
        ("image", "binary"),
    ]
    assert_same_rows(
        rows_df, [(1, 1.0, "one", None), (2, 2.5, "2", None), (3, None, None, b"\x00")]
    )
    assert collect_rows(skipped_df.select("file_id")) == [(2,)]
    with pytest.raises(ValueError, match="in no file"):
        capture_files.scan_table(files_df, "notes; DROP TABLE notes")


def test_reads_file_in_wal_mode(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "a.db")) as connection:
        connection.executescript("PRAGMA journal_mode = WAL; CREATE TABLE t (x)")
    assert (
        capture_files.validate(make_uploads_df(spark, (tmp_path / "a.db").read_bytes()))
        .first()
        .status
        == "ok"
    )


def test_random_corruption_does_not_fail_job(spark):
    rng = Random(11)
    valid_bytes = make_capture_bytes(
        [make_zone(1, 0, n, n + 1) for n in range(80)], ["a", "b" * 900]
    )
    corrupt_files = [valid_bytes[: rng.randrange(len(valid_bytes))] for _ in range(100)]
    for _ in range(1500):
        content = bytearray(valid_bytes)
        for _ in range(rng.choice([1, 4, 30])):
            content[rng.randrange(rng.choice([100, 1024, len(valid_bytes)]))] = (
                rng.randrange(256)
            )
        corrupt_files.append(bytes(content))
    tables = list(capture_files.CAPTURE_TABLES)
    parsed = capture_files.parse_files(
        make_uploads_df(spark, *corrupt_files), load=tables, dump=tables, inventory=None
    )
    n_accepted = parsed.accepted().count()
    n_rejected = parsed.rejected().count()
    assert n_accepted and n_rejected and n_accepted + n_rejected == len(corrupt_files)
