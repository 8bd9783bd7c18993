"""Counting how many rows a job takes from a table, whichever actions it uses to do so."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame


def track_rows_read(table: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same table, and the number of rows that have been read from it. No filter gets past the meter."""
    n_read = table.sparkSession.sparkContext.accumulator(0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return table.mapInArrow(count, table.schema), n_read
