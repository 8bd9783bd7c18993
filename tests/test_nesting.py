"""Tests that zone nesting on randomised captures matches brute force, with and without time slicing."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spanlens import schemas
from spanlens.analysis import call_tree, integrity, nesting, profile
from spanlens.operators.skew import HOT_GROUP_ROWS
from spanlens.operators.slices import gather
from tests import brute_force
from tests.awkward import ZONE_NAMES, generate_random_zones
from tests.brute_force import duration, is_child, sum_durations
from tests.builders import dictionary, make_df, make_zone
from tests.compare import assert_same_rows

ZONE_KEY = (*schemas.SPAN_KEYS, "fullname_id")


@pytest.fixture(params=["whole", "sliced", "sliced and folded"])
def treatment(request, configure) -> str:
    if request.param != "whole":
        configure({HOT_GROUP_ROWS: 5})
    return request.param


@pytest.fixture
def rows(treatment) -> list[dict]:
    """Return one capture with a dense, heavily overlapping time range, sparse ranges, long zones and duplicates."""
    rng = Random(11)
    sparse_zones = [
        row
        for i in range(1, 40)
        for row in generate_random_zones(rng, 9, origin=i * 20)
    ]
    long_zones = [
        make_zone(1, 0, 100, 500),
        make_zone(2, None, 50, 700),
        make_zone(3, 1, 90, 600, thread_id=None),
        make_zone(1, 2, 700, 9),
    ]
    duplicates = [make_zone(2, 1, 300, 420), make_zone(3, 2, 300, 310)] * (
        100 if treatment == "sliced and folded" else 1
    )
    return [*generate_random_zones(rng, 120), *sparse_zones, *long_zones, *duplicates]


@pytest.fixture
def zones(spark, rows):
    return make_df(spark, schemas.ZONES, rows)


def select_fields(row: dict | None, *names: str) -> tuple:
    return tuple(row and row[name] for name in names)


def find_children(parent: dict, rows: list[dict]) -> list[dict]:
    return [row for row in rows if is_child(row, parent)]


def test_fixture_triggers_expected_skew_handling(zones, treatment):
    is_sliced, is_deduplicated = (
        gather(zones, schemas.CAPTURE_KEYS)
        .selectExpr("max(is_guest)", "max(copies) > 1")
        .first()
    )
    assert (is_sliced, is_deduplicated) == (
        "sliced" in treatment,
        "folded" in treatment,
    )


def test_join_children(zones, rows):
    expected = [
        select_fields(parent, *ZONE_KEY)
        + select_fields(child, *schemas.BOUND_COLUMNS, "fullname_id")
        for parent in rows
        for child in find_children(parent, rows) or [None]
    ]
    assert_same_rows(nesting.join_children(zones), expected)


def test_self_times(zones, rows):
    def expected_stats(row: dict, children: list[dict]) -> tuple:
        return len(children), (
            None
            if duration(row) is None
            else duration(row) - (sum_durations(children) or 0)
        )

    assert_same_rows(
        nesting.compute_self_times(zones),
        [
            select_fields(row, *ZONE_KEY)
            + expected_stats(row, find_children(row, rows))
            for row in rows
        ],
    )


def test_profile(spark, zones, rows):
    texts = [
        {"id": name_id, "content": name}
        for name_id, name in enumerate(ZONE_NAMES, start=1)
    ]
    profile_df = profile.profile(zones, dictionary(spark, ZONE_NAMES))
    assert_same_rows(profile_df.drop("capture_id"), brute_force.profile(rows, texts))


def test_sliced_parent_with_tied_start_matches_child_in_later_slice(
    spark, small_hot_groups
):
    other_zones = [
        make_zone(3, 0, start, start + 1, thread_id=2) for start in range(0, 2000, 10)
    ]
    zones = make_df(
        spark,
        schemas.ZONES,
        [make_zone(1, 0, 0, 2000), make_zone(2, 1, 1995, 1996), *other_zones],
    )
    stats_df = profile.compute_instance_stats(
        zones, dictionary(spark, ["parent", "child", "other"])
    )
    expected = [("parent", 1, 1), ("child", 1, 1), ("other", 200, 200)]
    assert_same_rows(stats_df.select("name", "num_inst", "num_parts"), expected)


def test_call_stacks(spark, zones, rows):
    valid_rows = [
        row
        for row in rows
        if None not in select_fields(row, *schemas.SPAN_KEYS) and duration(row) >= 0
    ]
    nodes = list({select_fields(row, *ZONE_KEY): row for row in valid_rows}.values())
    name_by_id = dict(enumerate(ZONE_NAMES, start=1))

    def parent_sort_key(node: dict) -> tuple:
        return (
            -node["start_tsc"],
            node["end_tsc"],
            node["fullname_id"] is None,
            node["fullname_id"],
        )

    def build_stack(node: dict) -> list[str | None]:
        parent = min(
            (candidate for candidate in nodes if is_child(node, candidate)),
            key=parent_sort_key,
            default=None,
        )
        return [
            name_by_id.get(node["fullname_id"]),
            *(build_stack(parent) if parent else []),
        ]

    expected = [(1, duration(node), build_stack(node)) for node in nodes]
    assert_same_rows(
        call_tree.build_call_stacks(zones, dictionary(spark, ZONE_NAMES)), expected
    )


def test_depth_corrections(zones, rows, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 13})
    timed_rows = [
        row for row in rows if row["thread_id"] is not None and (duration(row) or 0) > 0
    ]
    spans = {
        select_fields(row, "thread_id", *schemas.BOUND_COLUMNS, "depth")
        for row in timed_rows
    }

    def encloses(outer: tuple, inner: tuple) -> bool:
        if outer[:3] == inner[:3]:
            return outer[3] is not None and (inner[3] is None or outer[3] < inner[3])
        return outer[0] == inner[0] and outer[1] <= inner[1] and outer[2] >= inner[2]

    spans_with_depth = [
        (1, *span, sum(encloses(other, span) for other in spans)) for span in spans
    ]
    assert_same_rows(
        integrity.compute_depth_corrections(zones),
        [row for row in spans_with_depth if row[-1] != row[-2]],
    )


@pytest.mark.parametrize(
    "end, deepest",
    [("1000000 - id", 127_999), ("1000000 + id", 0)],
    ids=["nested", "shifted"],
)
def test_depth_corrections_avoid_quadratic_blowup_on_single_thread(spark, end, deepest):
    spans_df = (
        spark.range(128_000)
        .selectExpr("1L", "1L", "-1", "id", end)
        .toDF(*schemas.SPAN_KEYS)
    )
    actual = integrity.compute_depth_corrections(spans_df).selectExpr(
        "count(*)", "max(repaired_depth)", "avg(repaired_depth)"
    )
    assert_same_rows(actual, [(128_000, deepest, deepest / 2)])


def test_hot_group_is_sliced_evenly_and_deduplicated(spark, small_hot_groups):
    start_expr = "if(id % 3 = 0, 77, id * id)"
    intervals_df = spark.range(30_000).selectExpr(
        "1 AS k", f"{start_expr} AS start_tsc", f"{start_expr} + 5 AS end_tsc"
    )
    primary_df = gather(intervals_df, ["k"]).filter("NOT is_guest")
    slice_stats = (
        primary_df.groupBy("slice")
        .agg(count("*").alias("n_rows"), F.sum("copies").alias("copies"))
        .collect()
    )
    assert sum(row.copies for row in slice_stats) == 30_000
    assert max(row.n_rows for row in slice_stats) < 30_000 / 8
