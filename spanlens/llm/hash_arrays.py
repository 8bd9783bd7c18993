"""Memory-mapped lookup tables built by Spark: sorted arrays of hash keys with associated value columns.

Unlike a broadcast, these arrays neither pass through the driver nor get copied into every Python worker. Spark sorts
them in shards of bounded size and writes each shard to the shared folder as an Arrow IPC file. Workers memory-map the
files, so all workers on a machine share a single copy, and only the pages in use are resident.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from spanlens.filesystem import HadoopFolder
from spanlens.shipping import distribute_library
from spanlens.workspace import new_staging_path

# Each shard is sorted in memory by a single task.
SHARD_ROWS = 2_000_000

_MIN_KEY = -(1 << 63)


class _Shard(NamedTuple):
    rows: pa.RecordBatch
    numbers: dict[str, np.ndarray]


@dataclass(frozen=True)
class HashArrays:
    """Rows indexed by a 64-bit ``key``. The object holds only their location, so it is cheap to send to tasks."""

    location: str
    is_mounted: bool

    @classmethod
    def write(cls, rows: DataFrame, most_rows: int) -> Self:
        """Write up to roughly ``most_rows`` ``rows``, whose keys must be distinct, uniformly distributed hashes.

        Workers memory-map a mounted shared folder directly. Otherwise, Spark fetches the files once per executor.
        The files must outlive the tasks that use them, so they are not written as a temporary stage.
        """
        spark = rows.sparkSession
        folder = new_staging_path(rows.sparkSession, "arrays")
        distribute_library(spark)
        shard_expr = f"shiftright(shiftrightunsigned(key ^ {_MIN_KEY}L, 33) * {most_rows // SHARD_ROWS + 1}, 31) AS shard"
        shards_df = (
            rows.selectExpr("*", shard_expr)
            .groupBy("shard")
            .applyInArrow(_serialise_batches, "content binary")
        )
        # The text writer writes a value's bytes unchanged, and commits them safely on every file system.
        shards_df.selectExpr("string(content)").write.options(
            maxRecordsPerFile=1, compression="none"
        ).text(folder)
        if (output_folder := HadoopFolder(spark, folder)).is_mounted():
            return cls(output_folder.absolute_path(), True)
        spark.sparkContext.addFile(folder, recursive=True)
        return cls(folder.rpartition("/")[2], False)

    def get(self, keys: np.ndarray, **defaults: float) -> list[np.ndarray]:
        """Look up ``keys`` in each named numeric column, using the column's default for missing keys."""
        columns = [np.full(len(keys), default) for default in defaults.values()]
        for shard, key_indices, row_indices in self._locate(keys):
            for column, name in zip(columns, defaults):
                column[key_indices] = shard.numbers[name].take(row_indices)
        return columns

    def rows(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Yield, per shard, the indices of the matched ``keys`` and their rows."""
        return (
            (key_indices, shard.rows.take(row_indices))
            for shard, key_indices, row_indices in self._locate(keys)
        )

    def following(
        self, keys: np.ndarray, width: int, column: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all entries in the range ``[key, key + width)`` for each of the ``keys``, with one search per key.

        For each entry, return the index of the query key, the entry's offset from that key, and its ``column`` value.
        """
        matches = [np.zeros((3, 0), np.int64)]
        for shard, key_indices, row_indices in self._locate(keys, width):
            key_offsets = shard.numbers["key"].take(row_indices) - keys.take(
                key_indices
            )
            matches.append(
                [key_indices, key_offsets, shard.numbers[column].take(row_indices)]
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _locate(
        self, keys: np.ndarray, width: int = 1
    ) -> Iterator[tuple[_Shard, np.ndarray, np.ndarray]]:
        """Yield shards with matching key and row indices. Sorted keys give one slice per shard and in-order reads."""
        shards, min_keys, max_keys = _open_shards(
            self.location if self.is_mounted else SparkFiles.get(self.location)
        )
        order = np.argsort(keys.view(np.int64))
        keys = keys.view(np.int64).take(order)
        lower_bounds = np.maximum(min_keys, _MIN_KEY + width - 1) - (width - 1)
        for shard, start, end in zip(
            shards,
            keys.searchsorted(lower_bounds),
            keys.searchsorted(max_keys, "right"),
        ):
            shard_keys = shard.numbers["key"]
            query_keys = keys[start:end]
            key_indices = order[start:end]
            row_indices = shard_keys.searchsorted(query_keys)
            for _ in range(width):
                in_range = (
                    shard_keys.take(row_indices, mode="clip") - query_keys
                ).view(np.uint64) < width
                if not len(
                    hits := np.flatnonzero(in_range & (row_indices < len(shard_keys)))
                ):
                    break
                query_keys = query_keys.take(hits)
                key_indices = key_indices.take(hits)
                row_indices = row_indices.take(hits)
                yield shard, key_indices, row_indices
                row_indices = row_indices + 1


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.concat_batches(list(batches)).drop_columns("shard").sort_by("key")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    yield pa.record_batch(
        {"content": pa.array([memoryview(sink.getvalue())], pa.binary())}
    )


@lru_cache(maxsize=4)
def _open_shards(folder: str) -> tuple[list[_Shard], np.ndarray, np.ndarray]:
    """Memory-map the shards on a worker and return them with the minimum and maximum key of each."""
    shards = []
    for path in Path(folder).iterdir():
        if path.name.startswith("part-") and path.stat().st_size:
            with pa.memory_map(str(path)) as source:
                rows = pa.ipc.open_stream(source).read_next_batch()
            scalar_columns = [
                field.name
                for field in rows.schema
                if not pa.types.is_nested(field.type)
            ]
            shards.append(
                _Shard(rows, {name: rows[name].to_numpy() for name in scalar_columns})
            )
    return shards, *(
        np.array([shard.numbers["key"][index] for shard in shards], np.int64)
        for index in (0, -1)
    )
