"""Tests that the joins, aggregations and sorts downstream of zone matching use more partitions as the input grows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from spanlens import workspace
from spanlens.analysis import comparison, profile
from spanlens.cluster import TASK_ROWS_CONF, small_scans, with_scaled_shuffle_partitions
from spanlens.functions.sql import columns
from spanlens.jobs import ingest
from spanlens.operators.skew import HOT_GROUP_ROWS
from spanlens.plans.catalog import all_queries
from spanlens.sources import capture_files
from spanlens.sources.tables import Tables
from tests.builders import dictionary
from tests.compare import assert_matches_reference_sql, assert_same_rows

# For each report, the keys of the shuffles whose row count is on the order of the number of zones or names.
SIZED_SHUFFLE_KEYS = {
    "zone_self_time": ["_cell", "level"],
    "zone_profile_by_depth": ["_cell", "name", "_id"],
    "profile_sorted_view": ["capture_id"],
    "zone_instance_stats": ["_cell", "name", "_id"],
    "zone_profile": ["_cell", "name", "_id"],
    "thread_profile": ["_cell", "name", "_id"],
    "capture_diff": ["_cell", "name", "_id"],
    "fleet_profile": ["_cell", "capture_id#\\d+L, name", "_id"],
    "build_regressions": ["_cell", "capture_id#\\d+L, name", "_id"],
    "source_folder_rollup": ["_cell", "folder", "_id"],
}

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def plans(configure, capsys, monkeypatch) -> list[str]:
    """Record the physical plan of each staged DataFrame, with a small task size and auto-broadcast disabled."""
    configure(
        {
            TASK_ROWS_CONF: 300,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    recorded_plans = []
    original_stage = workspace.stage

    def record_plan_and_stage(df: DataFrame, **options: str) -> str:
        df.explain()
        recorded_plans.append(capsys.readouterr().out)
        return original_stage(df, **options)

    monkeypatch.setattr(workspace, "stage", record_plan_and_stage)
    return recorded_plans


@pytest.fixture
def fleet(spark) -> tuple[DataFrame, DataFrame]:
    """Return zones and texts for 60 captures. Each has 50 names that occur twice, and every zone overlaps the next."""
    zone_columns = columns(
        capture_id="id div 100",
        thread_id="1L",
        depth="0",
        start_tsc="id * 10",
        end_tsc="id * 10 + 15",
    )
    zones_df = spark.range(6_000).select(*zone_columns, *columns(fullname_id="id % 50"))
    texts_df = spark.range(3_000).selectExpr(
        "id div 50 AS capture_id", "id % 50 AS id", "string(id % 50) AS content"
    )
    return zones_df, texts_df


def get_min_shuffle_partitions(df: DataFrame, plans: list[str], capsys) -> int:
    df.explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ",
        "".join([*plans, capsys.readouterr().out]),
    )
    return min(map(int, partition_counts))


@pytest.mark.parametrize("name", SIZED_SHUFFLE_KEYS)
def test_shuffles_are_sized_by_row_count(spark, awkward_dir, plans, capsys, name):
    report_df = all_queries()[name](spark, awkward_dir)
    report_df.explain()
    shuffles = re.findall(
        r"Exchange \w+partitioning.*", "".join([*plans, capsys.readouterr().out])
    )
    for key in SIZED_SHUFFLE_KEYS[name]:
        key_shuffles = [
            shuffle for shuffle in shuffles if re.search(rf"\b{key}#", shuffle)
        ]
        assert key_shuffles and all(
            "REPARTITION_BY_NUM" in shuffle for shuffle in key_shuffles
        ), (key, key_shuffles)
    assert_matches_reference_sql(report_df, name, awkward_dir)


def test_duplicate_start_times_of_skewed_name_are_counted_once(spark, configure):
    configure({TASK_ROWS_CONF: 500, HOT_GROUP_ROWS: 100})
    zone_columns = columns(
        capture_id="1L",
        thread_id="id % 2",
        depth="0",
        start_tsc="id div 2",
        end_tsc="id div 2",
    )
    zones_df = spark.range(4_000).select(
        *zone_columns, *columns(fullname_id="if(id % 100 = 1, 2L, 1L)")
    )
    stats_df = profile.compute_instance_stats(
        zones_df, dictionary(spark, ["Work", "Work"])
    )
    assert_same_rows(
        stats_df.select("name", "num_inst", "num_parts"), [("Work", 2_000, 4_000)]
    )


def test_report_is_globally_sorted_across_partitions(spark, configure):
    configure({TASK_ROWS_CONF: 100})
    df = spark.range(1_000).selectExpr("id % 3 AS capture_id", "id AS excl")
    report_df = profile.order_by_cost_desc(df, "excl", n_rows=1_000)
    assert [row.excl for row in report_df.collect()] == sorted(
        range(1_000), key=lambda excl: (excl % 3, -excl)
    )
    assert report_df.rdd.getNumPartitions() == 10


def test_large_capture_is_written_and_rewritten_by_multiple_tasks(
    spark, configure, capsys, tmp_path
):
    configure({TASK_ROWS_CONF: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    zones_df = spark.range(0, 8_000, numPartitions=1).selectExpr(
        "if(id < 10, 2L, 1L) AS capture_id", "id AS start_tsc"
    )
    store = ingest.seed(
        spark, dict.fromkeys(ingest.ROW_COUNT_COLUMNS, zones_df), str(tmp_path)
    )
    updates_df = spark.range(1).selectExpr("2L AS capture_id", "-1L AS start_tsc")
    change = store.upsert(
        "zones", updates_df, updates_df.select("capture_id"), n_rows=1
    )
    change.rows.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    store.commit({"zones": change})
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("zones/*/*/*.parquet")
        )
        < 2_000
    )
    assert_same_rows(
        store.read("zones"), [(2, -1), *((1, start) for start in range(10, 8_000))]
    )


def test_files_in_one_input_partition_are_parsed_by_multiple_tasks(
    spark, awkward_dir, configure
):
    files_df = Tables(spark, awkward_dir).capture_files.coalesce(1)
    baseline_rows = (
        capture_files.parse_files(files_df, load=[capture_files.ZONES])
        .rows(capture_files.ZONES)
        .collect()
    )
    configure({TASK_ROWS_CONF: 2_000})
    parsed = capture_files.parse_files(files_df, load=[capture_files.ZONES])
    assert (
        len(
            list(Path(parsed.folder.removeprefix("file:")).glob("part=files/*.parquet"))
        )
        > 1
    )
    assert_same_rows(
        parsed.rows(capture_files.ZONES), [tuple(row) for row in baseline_rows]
    )


def test_instance_stats_shuffles_do_not_use_session_partition_count(
    fleet, plans, capsys
):
    stats_df = profile.compute_instance_stats(*fleet)
    assert get_min_shuffle_partitions(stats_df, plans, capsys) >= 6_000 / 300
    expected = [
        (capture_id, 2, str(name), 1, 2, 0, 0)
        for capture_id in range(60)
        for name in range(50)
    ]
    assert_same_rows(stats_df, expected)


def test_zones_are_scanned_in_small_partitions(
    spark, fleet, configure, monkeypatch, tmp_path
):
    configure({TASK_ROWS_CONF: 100})
    pq.write_table(
        fleet[0].toArrow(), path := tmp_path / "zones.parquet", row_group_size=100
    )
    zones_df = spark.read.parquet(str(path))
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    partition_counts = []
    original_stage = workspace.stage

    def record_partitions_and_stage(df: DataFrame, **options: str) -> str:
        partition_counts.append(zones_df.select("capture_id").rdd.getNumPartitions())
        return original_stage(df, **options)

    monkeypatch.setattr(workspace, "stage", record_partitions_and_stage)
    assert profile.compute_instance_stats(zones_df, fleet[1]).count() == 3_000
    assert (
        min(partition_counts) >= 6_000 / (8 * 100)
        and spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes
    )


@pytest.mark.parametrize(
    "usual, inside",
    [("1g", "96000"), ("16MB", "96000"), ("64k", "64k"), ("4096", "4096")],
)
def test_max_partition_bytes_is_only_lowered_and_is_restored_on_failure(
    spark, configure, usual, inside
):
    configure({TASK_ROWS_CONF: 1_000, MAX_PARTITION_BYTES_KEY: usual})
    with pytest.raises(RuntimeError), small_scans(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == inside
        raise RuntimeError("the action failed")
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == usual


def test_scaling_shuffle_partitions_leaves_session_unchanged(
    spark, fleet, plans, capsys
):
    original_conf = spark.conf.getAll
    counts_df = with_scaled_shuffle_partitions(
        fleet[0].groupBy("capture_id").count(), n_rows=6_000
    )
    assert get_min_shuffle_partitions(counts_df, plans, capsys) == 6_000 / 300
    assert_same_rows(counts_df, [(capture_id, 100) for capture_id in range(60)])
    assert (
        spark.conf.getAll == original_conf
        and not spark.sql("SHOW VIEWS IN global_temp LIKE 'widening*'").collect()
    )


@pytest.mark.parametrize("setting", [{}, {"spark.sql.shuffle.partitions": 1}])
def test_build_regression_shuffles_do_not_use_session_partition_count(
    spark, fleet, configure, plans, capsys, setting
):
    configure(setting)
    captures_df = spark.range(60).selectExpr(
        "id AS capture_id", "int(id % 3 = 0) AS build_no"
    )
    regressions_df = comparison.build_regressions(*fleet, captures_df)
    assert get_min_shuffle_partitions(regressions_df, plans, capsys) >= 3_000 / 300
    assert_same_rows(
        regressions_df,
        [(str(name), 1, 0, 40, 20, 2_985.0, 2_985.0, None) for name in range(50)],
    )
