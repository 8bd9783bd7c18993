"""Tests that the task count, rather than the task size, grows with the input and that results are unchanged."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from spanlens.analysis import tally
from spanlens.cluster import TASK_ROWS_CONF
from spanlens.functions.sql import columns
from spanlens.operators.skew import HOT_GROUP_ROWS
from spanlens.plans.catalog import all_queries
from tests.compare import assert_matches_reference_sql

NESTING_REPORTS = [
    "zone_children",
    "zone_self_time",
    "zone_profile_by_depth",
    "call_paths",
    "profile_sorted_view",
    "zone_instance_stats",
    "zone_profile",
    "thread_profile",
    "capture_diff",
    "fleet_profile",
    "build_regressions",
    "source_folder_rollup",
]


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("capture", ["id div 20", "if(id % 2 = 0, -1, id div 20)"])
@pytest.mark.parametrize("n_zones", [8_000, 32_000])
def test_zone_partition_size_stays_bounded_as_input_grows(
    spark, configure, capture, n_zones
):
    configure({TASK_ROWS_CONF: 1_000, HOT_GROUP_ROWS: 500})
    zone_columns = columns(
        capture_id=capture,
        thread_id="1L",
        depth="0",
        start_tsc="id * 10",
        end_tsc="id * 10 + 5",
    )
    partition_sizes = count_rows_per_partition(
        tally.partition_zones(spark.range(n_zones).select(*zone_columns))
    )
    assert sum(partition_sizes) == n_zones and max(partition_sizes) < 3_000


@pytest.mark.parametrize("name", NESTING_REPORTS)
def test_nesting_reports_scale_partitions_with_zone_count(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure({TASK_ROWS_CONF: 500})
    partitioned_dfs = []
    original_gather = tally.gather
    monkeypatch.setattr(
        tally,
        "gather",
        lambda *args: partitioned_dfs.append(original_gather(*args))
        or partitioned_dfs[-1],
    )
    assert_matches_reference_sql(
        all_queries()[name](spark, awkward_dir), name, awkward_dir
    )
    assert partitioned_dfs and all(
        df.rdd.getNumPartitions() >= df.count() / 500 for df in partitioned_dfs
    )


def test_nesting_audit_sets_partition_count_for_every_zone_level_shuffle(
    spark, awkward_dir, configure, capsys
):
    configure({TASK_ROWS_CONF: 500, "spark.sql.maxMetadataStringLength": 1000})
    audit_df = all_queries()["nesting_audit"](spark, awkward_dir)
    audit_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert not [
        line
        for line in shuffles
        if "start_tsc" in line and "REPARTITION_BY_NUM" not in line
    ]
    assert_matches_reference_sql(audit_df, "nesting_audit", awkward_dir)
