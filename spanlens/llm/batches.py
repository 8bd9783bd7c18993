"""Run numpy and Arrow code over DataFrame partitions in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanlens.llm import arrays
from spanlens.shipping import distribute_library

# Kept small because an operator's intermediate arrays are tens of times larger than its input text.
BATCH_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, pa.Array | np.ndarray | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns by name, and cast the output to ``schema``."""
    distribute_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    size_column: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches with at most ``BATCH_BYTES`` in ``size_column``, or a single oversized row."""
    return map_partitions(
        df,
        lambda batches: map(func, split_batches_by_size(batches, size_column)),
        schema,
    )


def split_batches_by_size(
    batches: Batches, size_column: str = "text", max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``size_column``, or a single oversized row."""
    for batch in batches:
        for start, end in arrays.chunk_by_size(
            numbers(pc.binary_length(batch[size_column])), max_bytes
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that rows with the same key stay in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        keys = numbers(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        buffered = [batch.slice(last_group_start)]
    yield from buffered


def numbers(column: pa.Array, fill_value: int = 0) -> np.ndarray:
    """Convert an integer column to a numpy array, replacing nulls with ``fill_value``."""
    return column.fill_null(fill_value).to_numpy()


def unpack_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column. Nulls are treated as empty lists."""
    return column.flatten(), arrays.lengths_to_offsets(
        numbers(pc.list_value_length(column))
    )


def pack_lists(offsets: np.ndarray, **fields: pa.Array | np.ndarray | list) -> pa.Array:
    """Build a list-of-structs column from the list ``offsets`` and the struct ``fields``."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    )
