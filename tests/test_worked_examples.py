"""Tests for queries on small synthetic inputs, with hand-computed results that cover tie-breaking and null handling."""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from spanlens import schemas
from spanlens.plans.catalog import all_queries
from tests.builders import make_arrow_table, make_zone
from tests.compare import assert_same_rows

# Dictionary ids of the default names in every capture, plus an id with no dictionary entry.
A, B, C, UNKNOWN = 1, 2, 3, 9


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows. Captures 1 to 6 get the ``names`` and a tick rate."""

    def run_query(query, zones=(), names=("A", "B", "C"), **tables):
        texts = [
            (capture, *entry)
            for capture in range(1, 7)
            for entry in enumerate(names, start=1)
        ]
        rows_by_table = {
            "zones": zones,
            "expanded_texts": texts,
            "session_info": [(n, 1000) for n in range(1, 7)],
        } | tables
        for table, schema in schemas.SCHEMAS_BY_NAME.items():
            pq.write_table(
                make_arrow_table(schema, rows_by_table.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        return all_queries()[query](spark, str(tmp_path))

    return run_query


def ticks(*boundaries: int, capture: int = 1) -> list[tuple]:
    """Build clock samples with equal tick and TSC values, so one cycle is 1 ms given at least three samples."""
    return [(capture, tsc, tsc) for tsc in boundaries]


def make_capture_rows(*builds: int | None) -> list[tuple]:
    """Build one ``captures`` row per build number, with ids starting at 1 and all other columns identical."""
    return [
        (n, build, "pc", "cave", datetime(2025, 1, 1), datetime(2025, 1, 1))
        for n, build in enumerate(builds, 1)
    ]


def test_crash_sites_include_only_zones_still_open_at_capture_end(run):
    truncated_stack = [
        make_zone(A, 0, 0, None),
        make_zone(C, 1, 5, 20),
        make_zone(B, 1, 20, None),
    ]
    open_on_two_threads = [
        make_zone(B, 0, 0, None, capture_id=2, thread_id=thread) for thread in (1, 2)
    ]
    with_later_sibling = [
        make_zone(C, 0, 0, None, capture_id=3),
        make_zone(C, 0, 50, 60, capture_id=3),
    ]
    in_finished_parent = [
        make_zone(*span, capture_id=3, thread_id=2)
        for span in [(A, 0, 0, 99), (C, 1, 60, None)]
    ]
    started_in_earlier_frame = [make_zone(C, 0, 5, None, capture_id=3, thread_id=3)]
    zones = [
        *truncated_stack,
        *open_on_two_threads,
        *with_later_sibling,
        *in_finished_parent,
        *started_in_earlier_frame,
    ]
    result_df = run(
        "crash_sites",
        [*zones, make_zone(UNKNOWN, None, 0, None, capture_id=4)],
        clock_ticks=ticks(0, 10, 30) + ticks(0, 50, 100, capture=3),
        captures=make_capture_rows(3, 5, 4),
    )
    assert_same_rows(
        result_df, [("pc", "B", 3, 2, 3, 5, 1), (None, None, 1, 1, None, None, 4)]
    )


def test_duration_trends(run):
    increasing_zones = [
        make_zone(A, 0, 2**60 + 100 * n, 2**60 + 102 * n + 10) for n in range(30)
    ]
    constant_zones = [make_zone(B, 0, n, n + 5) for n in range(30)]
    too_few_zones = [make_zone(C, 0, 0, 1), make_zone(C, 0, 5, 9)]
    result_df = run(
        "duration_trends",
        [*increasing_zones, *constant_zones, *too_few_zones, make_zone(A, 0, 0, None)],
    )
    assert_same_rows(
        result_df, [(1, "A", 30, 39.0, 58.0, 1.0), (1, "B", 30, 5.0, 0.0, None)]
    )


def test_capture_diff_breaks_start_time_ties_by_capture_id(run):
    later_zones = [
        make_zone(A, 0, 0, 25, capture_id=3),
        make_zone(C, 0, 25, 100, capture_id=3),
        make_zone(A, 0, 0, 1, capture_id=4),
    ]
    result_df = run(
        "capture_diff",
        [make_zone(A, 0, 0, 50), make_zone(B, 0, 50, 100), *later_zones],
        captures=make_capture_rows(1, 1, 1),
    )
    expected = [
        (3, 1, "A", 50_000, 25_000, -25_000, "both"),
        (3, 1, "B", 50_000, None, -50_000, "removed"),
        (3, 1, "C", None, 75_000, 75_000, "added"),
    ]
    assert_same_rows(result_df, expected)


def test_build_regressions(run):
    zones = [
        make_zone(A, 0, 0, end, capture_id=n)
        for n, end in enumerate([10, 20, 30, 50, 7, 99], start=1)
    ]
    zones += [make_zone(UNKNOWN, 0, 0, 100_000, capture_id=n) for n in range(1, 7)]
    result_df = run(
        "build_regressions", zones, captures=make_capture_rows(1, 1, 3, 3, 4, None)
    )
    assert_same_rows(
        result_df,
        [
            ("A", 3, 1, 2, 2, 15.0, 40.0, math.sqrt(5)),
            ("A", 4, 3, 2, 1, 40.0, 7.0, None),
        ],
    )


def test_change_points_break_ties_by_earliest_build(run):
    zones = [
        make_zone(A, 0, 0, end, capture_id=n)
        for n, end in [(1, 10), (1, 90), (2, 20), (3, 30), (4, 999)]
    ]
    result_df = run(
        "build_change_points",
        [*zones, make_zone(B, 0, 0, 1)],
        captures=make_capture_rows(1, 2, 3, None),
    )
    assert_same_rows(result_df, [("pc", "A", 2, 1, 2, 10.0, 25.0)])


def test_fleet_profile(run):
    zones = [
        make_zone(A, 0, 0, 10),
        make_zone(UNKNOWN, 1, 2, 6),
        make_zone(A, 0, 0, 5, capture_id=2),
        make_zone(A, 0, 0, 9, capture_id=3),
    ]
    result_df = run(
        "fleet_profile",
        zones,
        clock_ticks=ticks(0, 1, 2) + ticks(0, 1, 2, capture=2),
        captures=make_capture_rows(7),
    )
    expected = [
        (0, "A", None, None, 2, 2, 15.0, 11.0),
        (1, "A", "pc", None, 1, 1, 10.0, 6.0),
        (1, "A", None, None, 1, 1, 5.0, 5.0),
        (2, "A", "pc", 7, 1, 1, 10.0, 6.0),
        (2, "A", None, None, 1, 1, 5.0, 5.0),
    ]
    assert_same_rows(result_df, expected)


def test_percentiles_are_not_interpolated(run):
    zones = [make_zone(A, 0, 0, end) for end in [None, -1, *range(1, 21)]]
    result_df = run("duration_percentiles", zones, clock_ticks=ticks(0, 1, 2))
    assert_same_rows(result_df, [("A", 20, 10.0, 19.0, 20.0, 20.0)])


def test_histogram_buckets_are_exact_powers_of_two(run):
    result_df = run(
        "duration_histogram",
        [make_zone(A, 0, 0, end) for end in (-1, 0, 4, 7, 8, 2**60 - 1)],
    )
    buckets = [(0, 1, 1, 0), (4, 2, 1, 11), (8, 1, 1, 8), (2**59, 1, 1, 2**60 - 1)]
    assert_same_rows(result_df, [(None, "A", *bucket) for bucket in buckets])


def test_outliers_require_ten_zones_and_allow_zero_deviation(run):
    zones = (
        [make_zone(A, 0, 0, 5), make_zone(B, 0, 0, 5)] * 8
        + [make_zone(A, 0, 0, 6, thread_id=None)] * 2
        + [make_zone(B, 0, 0, 999)]
    )
    assert_same_rows(run("duration_outliers", zones), [(1, "A", None, 0, 6, 5, 0)] * 2)


def test_slowest_zones_break_ties_by_capture_start_and_thread(run):
    ranked_keys = [(1, 1, 0), (1, 2, 0), (1, None, 0), (1, 1, 1), (2, 1, 0)]
    zones = [
        make_zone(A, 0, start, start + 9, capture_id=capture, thread_id=thread)
        for capture, thread, start in ranked_keys
    ]
    result_df = run("slowest_zones", [make_zone(A, 0, 0, 8), *zones[::-1], zones[0]])
    assert_same_rows(
        result_df,
        [(None, "A", rank, *key, 9) for rank, key in enumerate(ranked_keys, start=1)],
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        ("recursion_free_totals", [(1, "A", 38, 35), (1, "B", 10, 10)]),
    ],
)
def test_overlapping_and_interleaved_threads(run, query, expected):
    first_thread_zones = [
        make_zone(A, 0, 0, 10),
        make_zone(A, 1, 2, 5),
        make_zone(B, 0, 10, 20),
        make_zone(A, None, 30, 40),
        make_zone(C, 0, -10, None),
    ]
    zones = [
        zone | {"lock_ptr": -8}
        for zone in [*first_thread_zones, make_zone(A, 0, 15, 30, thread_id=2)]
    ]
    assert_same_rows(run(query, zones), expected)


def test_thread_profile_breaks_self_time_ties_by_name(run):
    zones = [
        make_zone(B, 0, 0, 10),
        make_zone(A, 0, 11, 23),
        make_zone(UNKNOWN, 1, 11, 13),
        make_zone(C, 0, 0, 99, thread_id=None),
    ]
    assert_same_rows(
        run("thread_profile", zones),
        [(1, 1, "A", 1, 12, 10, 1, 10), (1, 1, "B", 1, 10, 10, 2, 20)],
    )


def test_timeline_tiles(run):
    result_df = run(
        "timeline_tiles",
        [
            make_zone(B, 0, 0, 1),
            make_zone(A, 0, 1, 3),
            make_zone(C, 0, 32, 33),
            make_zone(UNKNOWN, 0, 0, 99),
        ],
    )
    assert_same_rows(
        result_df,
        [(1, 1, 0, 0, 2, "A", 1), (1, 1, 0, 1, 1, "A", 1), (1, 1, 0, 16, 1, "C", 1)],
    )


def test_unknown_folder_ranks_last_among_tied_hotspots(run):
    zones = [
        make_zone(C, 0, 0, 10, path_id=A, filename_id=B, line=7),
        make_zone(C, 1, 0, 5, path_id=UNKNOWN, filename_id=B),
    ]
    assert_same_rows(
        run("source_line_hotspots", zones),
        [(1, 1, "A", "B", 7, 1, 5), (1, 2, None, "B", None, 1, 5)],
    )


def test_folder_rollup_normalises_path_separators(run):
    zones = [
        make_zone(C, 0, 0, 10, path_id=1),
        make_zone(C, 1, 0, 4, path_id=2),
        make_zone(C, 0, 20, 21),
        make_zone(C, 0, 30, None),
    ]
    result_df = run("source_folder_rollup", zones, ["src\\gfx/", "/src"])
    assert_same_rows(
        result_df, [(1, "", 0, 3, 11), (1, "src", 1, 2, 10), (1, "src/gfx", 2, 1, 6)]
    )


def test_clock_drift(run):
    samples = [(0, 0), (1, 10), (1, 10), (3, 50), (3, 60), (4, 60), (2, 70), (None, 5)]
    result_df = run(
        "clock_drift", clock_ticks=[*[(1, *sample) for sample in samples], (2, None, 1)]
    )
    assert_same_rows(
        result_df,
        [(1, 5, 1, 1, 1, 10.0, 10.0, 20.0), (2, 0, 0, 0, 0, None, None, None)],
    )


def test_clock_fit_preserves_precision_for_large_counters(run):
    samples = [(1, tick, 2**60 + tsc) for tick, tsc in [(0, 0), (1, 1), (2, 5), (2, 5)]]
    result_df = run(
        "clock_fit", clock_ticks=[*samples, (2, 7, 1), (2, 7, 2), (2, 8, None)]
    )
    assert_same_rows(
        result_df, [(1, 3, 2.5, 2500.0, 25 / 28), (2, 2, None, None, None)]
    )


def test_wall_times_are_interpolated_from_nearest_samples(run):
    zones = [
        make_zone(A, 0, 50, 150),
        make_zone(A, 0, 250, None),
        make_zone(A, 0, 300, 400),
        make_zone(A, 0, 1, 2, capture_id=2),
    ]
    samples = [(1, 1000, 100), (1, 2500, 200), (1, 2000, 200), (1, 5000, 300)]
    result_df = run("interpolated_timeline", zones, clock_ticks=samples)
    assert_same_rows(
        result_df.select("start_s", "end_s"),
        [(0.5, 1.5), (3.5, None), (5.0, 8.0), (None, None)],
    )


def test_nesting_audit(run):
    overlapping_zones = [
        make_zone(A, 0, 0, 10),
        make_zone(A, 0, 0, 10),
        make_zone(B, 1, 0, 8),
        make_zone(B, 1, 2, 10),
    ]
    result_df = run(
        "nesting_audit",
        [
            *overlapping_zones,
            make_zone(C, 1, 20, 30),
            make_zone(C, 0, 50, 40),
            make_zone(C, 3, 60, None),
        ],
    )
    assert_same_rows(result_df, [(1, 7, 1, 1, 1, 1, 2, 2)])


def test_dictionary_audit(run):
    zones = [
        make_zone(3, 0, 0, 99, filename_id=1, path_id=2),
        make_zone(UNKNOWN, 0, 0, 10, path_id=1),
        make_zone(None, 0, 5, 2, filename_id=UNKNOWN, path_id=1),
        make_zone(1, 0, 0, None, capture_id=2),
    ]
    result_df = run(
        "dictionary_audit",
        zones,
        expanded_texts=[(1, 1, "A"), (1, 2, "A"), (1, 3, None), (1, 4, "a")],
    )
    assert_same_rows(
        result_df, [(1, 4, 1, 1, 1, 2, 2, 0, 7), (2, 0, 0, 0, 0, 1, 1, 1, 0)]
    )


def test_name_template_totals(run):
    zones = [
        make_zone(1, 0, 0, 5),
        make_zone(2, 0, 0, 5),
        make_zone(3, 0, 0, None),
        make_zone(4, 0, 0, None),
    ]
    result_df = run(
        "name_template_totals", zones, ["Draw 9", "Draw 10", "Draw 0", "draw 1"]
    )
    assert_same_rows(
        result_df,
        [(1, "Draw #", 3, 3, 10, "Draw 10"), (1, "draw #", 1, 1, None, "draw 1")],
    )


def test_null_ids_and_depths_form_separate_groups(run):
    result_df = run(
        "zone_totals_by_id",
        [make_zone(9, 0, 0, 5), make_zone(9, None, 5, 3), make_zone(None, 0, 0, None)],
    )
    overall_totals = [(1, 9, False, None, 3), (1, None, False, None, None)]
    assert_same_rows(
        result_df,
        [
            *overall_totals,
            (1, 9, True, 0, 5),
            (1, 9, True, None, -2),
            (1, None, True, 0, None),
        ],
    )


def test_types_are_inferred_per_cell(run):
    result_df = run(
        "naturalise_columns",
        sheet_rows=[(1, "1d", " 007 ", ".5"), (2, None, str(2**63), "-INF")],
    )
    expected = [
        ("1d", "text", None, None),
        (" 007 ", "int", 7, 7.0),
        (".5", "float", None, 0.5),
        (None, None, None, None),
        (str(2**63), "float", None, 2.0**63),
        ("-INF", "float", None, -math.inf),
    ]
    assert_same_rows(result_df.drop("row_id", "column_name"), expected)


def test_zones_are_assigned_to_windows_by_end_time(run):
    window_size = 100_000_000
    result_df = run(
        "stream_window_load",
        [
            make_zone(A, 0, 1, window_size - 1),
            make_zone(A, 1, 5, window_size),
            make_zone(UNKNOWN, None, -9, -1),
        ],
    )
    expected = [
        (0, 1, window_size - 2, window_size - 2, 0),
        (window_size, 1, 0, window_size - 5, 1),
        (-window_size, 1, 0, 8, None),
    ]
    assert_same_rows(result_df.drop("capture_id", "thread_id"), expected)
