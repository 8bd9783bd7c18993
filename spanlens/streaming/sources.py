"""Streaming sources for Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanlens.cluster import get_shuffle_partitions
from spanlens.filesystem import count_input_files
from spanlens.workspace import new_staging_path

MIN_ROWS_TO_REPARTITION = 50_000

# By default, Spark's file source ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the rows of existing and newly added Parquet files in a folder."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(str(folder))


def replay(table: DataFrame, folder: str | None = None, batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about ``batches`` micro-batches, to backfill a job with historical data.

    Each batch consists of whole files. Unless the table's Parquet ``folder`` has enough files, the table is first
    rewritten as more files in the shared staging folder. Each call makes a new copy, so for a resumable stream, read a
    folder with ``read_parquet_stream`` instead.
    """
    spark = table.sparkSession
    n_files = count_input_files(table)
    if folder is None or n_files < max(batches, 2):
        rows_per_batch = math.ceil(table.count() / batches)
        files_per_batch = min(
            1 + rows_per_batch // MIN_ROWS_TO_REPARTITION, get_shuffle_partitions(spark)
        )
        folder = new_staging_path(spark, "replay")
        table.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(folder)
        n_files = count_input_files(spark.read.schema(table.schema).parquet(folder))
    return read_parquet_stream(
        spark, folder, table.schema, math.ceil(n_files / batches)
    )
