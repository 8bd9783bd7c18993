"""Tests for profiles, totals and timelines on small captures with hand-computed results."""

import pytest
from pyspark.sql.functions import col

from spanlens import schemas
from spanlens.analysis import clock, dictionary, nesting, profile
from tests import builders
from tests.builders import make_df, make_zone
from tests.compare import assert_same_rows, collect_rows

NAMES = ["Frame", "Update", "Render", "Physics", "Worker", "Job"]
TWO_FRAMES = [
    make_zone(1, 0, 1000, 2000),
    make_zone(2, 1, 1100, 1400),
    make_zone(4, 2, 1150, 1250),
    make_zone(3, 1, 1500, 1900),
    make_zone(1, 0, 2000, 4000),
    make_zone(2, 1, 2000, 3000),
    make_zone(2, 2, 2200, 2700),
    make_zone(4, 3, 2300, 2400),
    make_zone(5, 0, 1050, 1950, thread_id=2),
    make_zone(6, 1, 1200, 1850, thread_id=2),
]

A, B, C, OTHER_A, UNKNOWN = 1, 2, 3, 4, 99
EDGE_CASES = {
    "two ids with one text": (
        [make_zone(A, 0, 0, 100), make_zone(OTHER_A, 0, 200, 500)],
        [(80000, 80000, 2, "A", 1, 2, 0, 0)],
    ),
    "one start on two threads": (
        [make_zone(A, 0, 0, 100), make_zone(A, 0, 0, 50, thread_id=2)],
        [(150000, 150000, 1, "A", 1, 2, 0, 0)],
    ),
    "unnamed child": (
        [make_zone(A, 0, 0, 100), make_zone(UNKNOWN, 1, 10, 40)],
        [(70000, 100000, 1, "A", 1, 1, 0, 0)],
    ),
    "child on a shared boundary": (
        [
            make_zone(A, 0, 0, 50),
            make_zone(A, 0, 50, 100),
            make_zone(B, 1, 10, 20),
            make_zone(B, 1, 50, 50),
            make_zone(B, 1, 60, 70),
        ],
        [(80000, 100000, 2, "A", 1, 4, 0, 0), (20000, 20000, 3, "B", 1, 3, 1, 1)],
    ),
    "overlapping siblings": (
        [make_zone(A, 0, 0, 30), make_zone(B, 1, 0, 20), make_zone(B, 1, 5, 25)],
        [(133333, 133333, 2, "B", 1, 2, 1, 1), (-33333, 100000, 1, "A", 1, 2, 0, 0)],
    ),
    "overhang and skipped depth": (
        [make_zone(A, 0, 0, 100), make_zone(B, 1, 90, 120), make_zone(C, 2, 10, 20)],
        [
            (83333, 83333, 1, "A", 1, 1, 0, 0),
            (25000, 25000, 1, "B", 1, 1, 1, 1),
            (8333, 8333, 1, "C", 1, 1, 2, 2),
        ],
    ),
    "no elapsed time": ([make_zone(A, 0, 5, 5)], [(None, None, 1, "A", 1, 1, 0, 0)]),
    "product beyond 64 bits": (
        [make_zone(A, 0, 0, 10**14)],
        [(100000, 100000, 1, "A", 1, 1, 0, 0)],
    ),
    "repeated parent": (
        [make_zone(A, 0, 0, 100), make_zone(A, 0, 0, 100), make_zone(B, 1, 10, 40)],
        [(140000, 200000, 1, "A", 1, 2, 0, 0), (30000, 30000, 1, "B", 1, 1, 1, 1)],
    ),
    "unfinished zone": (
        [make_zone(A, 0, 0, 100), make_zone(B, 1, 10, None)],
        [(100000, 100000, 1, "A", 1, 1, 0, 0), (None, None, 1, "B", 1, 1, 1, 1)],
    ),
    "inverted child": (
        [make_zone(A, 0, 0, 100), make_zone(B, 1, 50, 40)],
        [(110000, 100000, 1, "A", 1, 1, 0, 0), (-10000, -10000, 1, "B", 1, 1, 1, 1)],
    ),
    "child equal to its parent": (
        [make_zone(A, 0, 0, 100), make_zone(B, 1, 0, 100)],
        [(100000, 100000, 1, "B", 1, 1, 1, 1), (0, 100000, 1, "A", 1, 1, 0, 0)],
    ),
}

UNEVEN_TICKS = [(10, 0), (20, 900), (30, 2000), (40, 3000), (50, 4200)]
CLOCK_CASES = [
    ([(tick, 10 * tick) for tick in range(1, 6)], [100], 1000.0),
    (UNEVEN_TICKS, [1000], 100_000.0),
    (UNEVEN_TICKS[:4], [1000, None, 1000], 100_000.0),
    (UNEVEN_TICKS[:3], [1000], 110_000.0),
    (UNEVEN_TICKS[:2], [1000], None),
    ([(10, 0), (20, 900), (20, 950)], [1000], None),
    ([(10, 0), (20, 900), (30, 900)], [1000], 0.0),
    ([(1, 0), (2, -(2**63)), (3, 2**63 - 1)], [1], 2.0**64),
    (UNEVEN_TICKS, [1000, 999], None),
    (UNEVEN_TICKS, [], None),
    ([], [1000], None),
]


@pytest.fixture(scope="module")
def zones(spark):
    return make_df(spark, schemas.ZONES, TWO_FRAMES)


@pytest.fixture(scope="module")
def texts(spark):
    return builders.dictionary(spark, NAMES)


@pytest.fixture(scope="module")
def edge_case_profiles(spark):
    """Profile all edge cases in one run as separate captures, which also checks isolation between captures."""
    rows = [
        row | {"capture_id": capture_id}
        for capture_id, (case_zones, _) in enumerate(EDGE_CASES.values())
        for row in case_zones
    ]
    texts_df = builders.dictionary(spark, ["A", "B", "C", "A"], range(len(EDGE_CASES)))
    report = collect_rows(
        profile.order_by_cost_desc(
            profile.profile(make_df(spark, schemas.ZONES, rows), texts_df), "excl"
        )
    )
    return {
        case: [row[1:] for row in report if row[0] == capture_id]
        for capture_id, case in enumerate(EDGE_CASES)
    }


@pytest.mark.parametrize("case", EDGE_CASES)
def test_profile_edge_case(edge_case_profiles, case):
    assert edge_case_profiles[case] == EDGE_CASES[case][1]


def test_profile_is_sorted_by_cost_descending(zones, texts):
    assert collect_rows(
        profile.order_by_cost_desc(profile.profile(zones, texts), "excl").drop(
            "capture_id"
        )
    ) == [
        (43333, 100000, 2, "Frame", 1, 3, 0, 0),
        (36666, 60000, 3, "Update", 1, 3, 1, 2),
        (21666, 21666, 1, "Job", 2, 1, 1, 1),
        (13333, 13333, 1, "Render", 1, 1, 1, 1),
        (8333, 30000, 1, "Worker", 2, 1, 0, 0),
        (6666, 6666, 2, "Physics", 1, 2, 2, 3),
    ]


def test_profile_by_depth_separates_recursion(zones, texts):
    updates_df = (
        profile.profile(zones, texts, by_depth=True)
        .filter("name = 'Update'")
        .drop("capture_id")
    )
    assert_same_rows(
        updates_df,
        [
            (23333, 43333, 2, "Update", 1, 2, 1, 1),
            (13333, 16666, 1, "Update", 1, 1, 2, 2),
        ],
    )


def test_totals_and_elapsed_time(zones, texts):
    totals = collect_rows(
        profile.order_by_cost_desc(profile.totals(zones, texts), "time").drop(
            "capture_id"
        )
    )
    expected = [
        (3000, "Frame"),
        (1800, "Update"),
        (900, "Worker"),
        (650, "Job"),
        (400, "Render"),
        (200, "Physics"),
    ]
    assert totals == expected
    assert collect_rows(profile.elapsed(zones)) == [(1, 3000)]


def test_self_times_of_well_nested_zones_sum_to_root_durations(zones):
    assert (
        sum(row.self_tsc for row in nesting.compute_self_times(zones).collect())
        == 1000 + 2000 + 900
    )


def test_clock_rate_uses_two_middle_samples(spark):
    ticks = [
        (capture_id, *sample)
        for capture_id, case in enumerate(CLOCK_CASES)
        for sample in reversed(case[0])
    ]
    sessions = [
        (capture_id, rate)
        for capture_id, case in enumerate(CLOCK_CASES)
        for rate in case[1]
    ]
    rates_df = clock.compute_clock_rates(
        make_df(spark, schemas.CLOCK_TICKS, ticks),
        make_df(spark, schemas.SESSION_INFO, sessions),
    )
    assert_same_rows(
        rates_df, [(capture_id, case[2]) for capture_id, case in enumerate(CLOCK_CASES)]
    )


def test_timeline_keeps_zones_with_missing_name_end_or_rate(spark, texts):
    rows = [
        make_zone(1, 0, 1000, 2000),
        make_zone(UNKNOWN, 1, 1100, None),
        *[make_zone(1, 0, 5, 6, capture_id=n) for n in (2, 3)],
    ]
    rates_df = make_df(
        spark, "capture_id bigint, clocks_per_second double", [(1, 100_000.0), (2, 0.0)]
    )
    expected = [(1, "Frame", 1, 0.01, 10.0, 0), (1, None, 1, 0.011, None, 1)]
    expected += [(capture_id, None, 1, None, None, 0) for capture_id in (2, 3)]
    assert_same_rows(
        clock.build_timeline(make_df(spark, schemas.ZONES, rows), texts, rates_df),
        expected,
    )


def test_select_decoded_puts_decoded_columns_last(spark, texts):
    df = make_df(
        spark,
        "capture_id bigint, size int, label bigint, owner bigint",
        [(1, 7, 1, 99), (1, 8, 2, None)],
    )
    decoded_df = dictionary.select_decoded(
        df, texts, ["size"], ["label", "owner"], col("label_text") == "Frame"
    )
    assert decoded_df.columns == ["capture_id", "size", "label_text", "owner_text"]
    assert collect_rows(decoded_df) == [(1, 7, "Frame", None)]
    assert collect_rows(dictionary.select_decoded(df, texts)) == [(1,), (1,)]
    with pytest.raises(ValueError, match="colour"):
        dictionary.select_decoded(df, texts, text_columns=["colour"])
