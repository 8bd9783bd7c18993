"""Tests that physical query plans scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from spanlens import workspace
from spanlens.analysis import dictionary, tally
from spanlens.operators.joins import lookup_join
from spanlens.plans.catalog import all_queries
from tests.compare import assert_matches_reference_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_query_plan(df: DataFrame, capsys, run: bool = False) -> str:
    if run:
        df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["zone_profile", "zone_self_time", "zone_timeline", "call_paths", "csv_scan"],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, awkward_dir, capsys, name
):
    plan = get_query_plan(all_queries()[name](spark, awkward_dir), capsys)
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas|SinglePartition", plan
    )


def test_unused_columns_are_pruned(spark, awkward_dir, capsys):
    plan = get_query_plan(all_queries()["capture_elapsed"](spark, awkward_dir), capsys)
    assert (
        "ReadSchema: struct<capture_id:bigint,start_tsc:bigint,end_tsc:bigint>" in plan
    )


def test_decoded_text_filter_is_pushed_down_to_dictionary_scan(
    spark, awkward_dir, capsys
):
    assert "StringStartsWith(content,Lock )" in get_query_plan(
        all_queries()["decoded_select"](spark, awkward_dir), capsys
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, capsys):
    plan = get_query_plan(all_queries()["slowest_zones"](spark, awkward_dir), capsys)
    assert re.search(r"WindowGroupLimit .*dense_rank.*Partial", plan)


@pytest.mark.parametrize("name", ["zone_profile", "zone_children"])
def test_nesting_uses_one_zones_shuffle_and_one_join(
    spark, awkward_dir, capsys, configure, monkeypatch, name
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    staged_plans, original_stage = [], workspace.stage

    def stage_spy(df: DataFrame, **options: str) -> str:
        staged_plans.append(get_query_plan(df, capsys))
        return original_stage(df, **options)

    monkeypatch.setattr(workspace, "stage", stage_spy)
    final_plan = get_query_plan(all_queries()[name](spark, awkward_dir), capsys)
    assert (
        "zones.parquet" not in final_plan
        and len(re.findall(r"Join \[_cell", final_plan)) == 1
    )
    assert [
        (plan.count("Exchange"), plan.count("FileScan")) for plan in staged_plans
    ] == [(1, 1)]


def test_skew_join_splits_hot_key_between_two_aggregations(spark, capsys, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        NO_BROADCAST_CONF
        | {f"spark.sql.adaptive.{setting}": "20k" for setting in size_settings}
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS capture_id", "id AS v"
    )
    joined_df = lookup_join(
        skewed_df,
        skewed_df.groupBy("capture_id").agg(F.max("v").alias("top")),
        ["capture_id"],
    )
    assert "skew=true" in get_query_plan(
        joined_df.groupBy("capture_id").agg(expr("sum(top - v)")), capsys, run=True
    )


@pytest.mark.parametrize(
    "name", ["text_decode", "decoded_select", "zone_profile", "zone_children"]
)
def test_results_match_reference_with_broadcast_joins_disabled(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(dictionary, "MOST_BROADCAST_BYTES", 0)
    assert_matches_reference_sql(
        all_queries()[name](spark, awkward_dir), name, awkward_dir
    )


def test_skewed_thread_with_long_zone_and_many_duplicates_is_not_quadratic(spark):
    n = 200_000
    zones_expr = """
        stack(4, 0, id * 100, id * 100 + 90,  1, id * 100 + 10, id * 100 + 40,  0, -90L, -10L,  1, -50L, -40L)
        AS (depth, start_tsc, end_tsc)
    """
    long_zone_df = spark.range(1).selectExpr("0", "0L", f"{10**15}L")
    zones = (
        spark.range(n)
        .selectExpr(zones_expr)
        .union(long_zone_df)
        .withColumns({"capture_id": lit(1), "thread_id": lit(1)})
    )
    partials_df = tally.aggregate_zones(
        tally.partition_zones(zones),
        [],
        n_pairs="count_if(n_calls > 0)",
        n_calls="sum(n_calls)",
    )
    totals = partials_df.selectExpr("sum(n_pairs)", "sum(n_calls)").first()
    assert tuple(totals) == (2 * n + 1, 2 * n + n * n)
