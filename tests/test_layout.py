"""Tests that the partition layout avoids the small files problem when a store has many small captures."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from spanlens.functions.sql import columns
from spanlens.jobs import ingest
from spanlens.sinks.layout import MIN_BUCKETS, PartitionLayout
from spanlens.sinks.store import Store
from spanlens.streaming.sources import replay
from spanlens.streaming.zones import maintain_profile

N_CAPTURES = 3_000


@pytest.fixture
def zones(spark) -> DataFrame:
    zone_columns = columns(
        capture_id="id",
        thread_id="1L",
        depth="0",
        start_tsc="0L",
        end_tsc="10L",
        fullname_id="1L",
    )
    return spark.range(N_CAPTURES).select(*zone_columns)


def count_partitions(table: Path) -> int:
    return len({partition_dir.name for partition_dir in table.glob("*/partition=*")})


def test_bucket_size_grows_only_when_needed_and_not_configured(spark, zones, configure):
    assert PartitionLayout().fitted(zones) == PartitionLayout(bucket_captures=128)
    assert (
        PartitionLayout().fitted(zones.filter("capture_id < 100"))
        == PartitionLayout().fitted(zones.limit(0))
        == PartitionLayout()
    )
    configure({"spark.spanlens.layout.bucket_captures": 2})
    assert PartitionLayout.of(spark).fitted(zones) == PartitionLayout(bucket_captures=2)


def test_streaming_profile_with_many_captures_has_few_partitions(
    spark, zones, tmp_path
):
    texts = zones.selectExpr("capture_id", "1L AS id", "'Work' AS content")
    maintain_profile(
        replay(zones.repartition(2), batches=2), texts, str(tmp_path)
    ).awaitTermination()
    profile_df = (
        Store(spark, str(tmp_path))
        .read("profile")
        .select("capture_id", "name", "incl_tsc", "excl_tsc")
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        (capture_id, "Work", 10, 10) for capture_id in range(N_CAPTURES)
    ]
    assert 1 < count_partitions(tmp_path / "spans") <= MIN_BUCKETS


def test_seeded_store_with_many_captures_has_few_partitions(spark, zones, tmp_path):
    seeded_store = ingest.seed(
        spark, dict.fromkeys(ingest.ROW_COUNT_COLUMNS, zones), str(tmp_path)
    )
    assert 1 < count_partitions(tmp_path / "zones") <= MIN_BUCKETS
    reopened_store = Store(spark, str(tmp_path))
    reopened_store.fit_layout(zones.limit(1))
    assert (
        reopened_store.layout == seeded_store.layout
        and reopened_store.read("zones").count() == N_CAPTURES
    )
