"""Staging and checkpointing of intermediate results in shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spanlens.cluster import (
    exceeds_shuffle_capacity,
    small_scans,
    with_scaled_shuffle_partitions,
)
from spanlens.filesystem import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Staging folders created inside the innermost ``temporary_stages`` block.
_staging_folders: ContextVar[list[HadoopFolder] | None] = ContextVar(
    "stages", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="spanlens-"))
    return context.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark).rstrip('/')}/spanlens-{app_id}/{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: str | None = None) -> str:
    """Write an intermediate result to a new staging folder as Parquet and return its path."""
    folder = new_staging_path(rows.sparkSession, "stage")
    rows.write.parquet(folder, mode="errorifexists", partitionBy=partition_by)
    if (tracked_folders := _staging_folders.get()) is not None:
        tracked_folders.append(HadoopFolder(rows.sparkSession, folder))
    return folder


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that they are computed only once.

    This truncates the lineage and gives downstream joins the actual table size instead of an estimate.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(stage(rows))


def materialise_sized(rows: DataFrame, n_rows: int) -> DataFrame:
    """Materialise ``rows`` with bounded task sizes, assuming each upstream step processes up to about ``n_rows``."""
    with small_scans(rows.sparkSession):
        folder = stage(with_scaled_shuffle_partitions(rows, n_rows))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialise_if_large(rows: DataFrame, n_rows: int) -> DataFrame:
    """Apply ``materialise_sized`` if ``n_rows`` exceeds the session's shuffle capacity; otherwise stay lazy."""
    return (
        materialise_sized(rows, n_rows)
        if exceeds_shuffle_capacity(rows.sparkSession, n_rows)
        else rows
    )


def materialise_partitioned(rows: DataFrame, **condition: str) -> DataFrame:
    """Materialise ``rows`` with one named SQL condition added as a partition column, to allow partition pruning."""
    ((name, expression),) = condition.items()
    flagged_df = rows.selectExpr("*", f"{expression} AS {name}")
    return rows.sparkSession.read.schema(flagged_df.schema).parquet(
        stage(flagged_df, partition_by=name)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialise``, but use Spark's native checkpoint, which preserves the partitioning."""
    context = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete only the folders that ``stage`` created inside this block.

    Write any results before the block exits; DataFrames created in it cannot be used afterwards.
    """
    tracked_folders: list[HadoopFolder] = []
    token = _staging_folders.set(tracked_folders)
    try:
        yield
    finally:
        _staging_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
