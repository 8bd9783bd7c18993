"""Helpers for sizing shuffle and scan partitions and for running Spark actions concurrently."""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

Result = TypeVar("Result")

# Session config: the target number of rows per sort or aggregation task, regardless of table size.
TASK_ROWS_CONF = "spark.spanlens.taskRows"
DEFAULT_TASK_ROWS = 200_000

# Bytes per target row, for configs where Spark sizes tasks by compressed bytes. A scan holds only one copy of each
# row, so its budget can be several times larger.
SHUFFLED_BYTES_PER_ROW = 32
SCANNED_BYTES_PER_ROW = 96

# File open cost for scans over many files. With Spark's 4 MB default, each task gets only a few small files.
FILE_OPEN_COST_BYTES = 128 << 10

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_BYTES_CONFS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_SHUFFLE_PARTITIONS_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count or its default parallelism, whichever is larger."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions needed for ``n_rows`` at the target number of rows per task."""
    return math.ceil(n_rows / _get_rows_per_task(spark))


def exceeds_shuffle_capacity(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` needs more partitions than a default shuffle, which Spark may coalesce to one per core."""
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return estimate_num_partitions(spark, n_rows) > n_partitions


def spread(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows`` to bound partition size.

    Adaptive query execution (AQE) cannot do this: it only coalesces the session's partitions, based on compressed size.
    """
    spark = df.sparkSession
    if (n_partitions := estimate_num_partitions(spark, n_rows)) <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_if_large(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Apply ``spread`` before a join, aggregation or window on ``keys``, unless the rows fit in one partition.

    Repartitioning prevents map-side partial aggregation and skew join handling, so ``keys`` must not be skewed.
    """
    return (
        spread(df, keys, n_rows)
        if estimate_num_partitions(df.sparkSession, n_rows) > 1
        else df
    )


def with_scaled_shuffle_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Return ``df`` configured so that every shuffle in its actions has enough partitions for ``n_rows``.

    Unlike ``spread``, this preserves partial aggregation, broadcast joins and skew join handling. The configs are
    session-scoped, so the result is bound to a cloned session and other threads are unaffected.
    """
    spark = df.sparkSession
    view_name = f"widening_{uuid.uuid4().hex}"
    if not exceeds_shuffle_capacity(spark, n_rows):
        return df
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for conf_key in _SHUFFLE_PARTITIONS_CONFS:
        cloned_session.conf.set(
            conf_key,
            max(estimate_num_partitions(spark, n_rows), get_shuffle_partitions(spark)),
        )
    for conf_key in _SHUFFLE_BYTES_CONFS:
        cloned_session.conf.set(
            conf_key,
            min(
                _get_rows_per_task(spark) * SHUFFLED_BYTES_PER_ROW,
                _parse_byte_size(spark.conf.get(conf_key)),
            ),
        )
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size, since a scan task buffers its rows while feeding a wide shuffle.

    File splits are planned by the session that opened the files, so a cloned session would not work. Only a block that
    lowers the config restores it, so overlapping blocks in different threads cannot leave it lowered.
    """
    original_size = spark.conf.get(_MAX_PARTITION_BYTES_CONF)
    target_bytes = _get_rows_per_task(spark) * SCANNED_BYTES_PER_ROW
    if _parse_byte_size(original_size) <= target_bytes:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_CONF, target_bytes)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, original_size)


def read_many_files(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read many files, each in its own folder, without a listing task per folder or a scan task per few files.

    ``read_fn`` runs in a cloned session whose configs control listing and splitting. The result is bound to ``spark``.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    view_name = f"files_{uuid.uuid4().hex}"
    cloned_session.conf.set(
        _OPEN_COST_CONF,
        min(FILE_OPEN_COST_BYTES, _parse_byte_size(spark.conf.get(_OPEN_COST_CONF))),
    )
    cloned_session.conf.set(
        _LISTING_PARALLELISM_CONF,
        min(
            get_shuffle_partitions(spark),
            int(spark.conf.get(_LISTING_PARALLELISM_CONF)),
        ),
    )
    read_fn(cloned_session.read).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``4096``, ``16m`` or ``256MB`` to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
