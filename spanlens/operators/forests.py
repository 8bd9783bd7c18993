"""Deduplicate forest nodes that have the same label path to their root.

Calls repeat, so the merged forest is much smaller than the input, which reduces downstream shuffles. Paths are compared
by prefix doubling: given IDs for the first 2^k labels of every path, one sort produces IDs for the first 2^(k+1).
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from spanlens.shipping import distribute_library


def merge_equal_paths(
    df: DataFrame, labels: Sequence[str], value: str, is_link: str
) -> DataFrame:
    """Return one row per distinct ``labels`` path in each partition, collecting its nodes' ``value`` into an array.

    Rows where the ``is_link`` column is true define a unique ``node`` with its parent in ``next``. Other rows only
    reference a ``node``, which is remapped to the ID of its path. ``is_leaf`` is true for paths with no children or
    references. Each partition is loaded into memory and must contain the parents of its nodes, so call ``gather`` first.
    """
    distribute_library(df.sparkSession)
    base_fields = [
        StructField(field.name, field.dataType)
        for field in df.schema
        if field.name != value
    ]
    new_fields = [
        StructField(value, ArrayType(df.schema[value].dataType)),
        StructField("is_leaf", BooleanType()),
    ]
    return df.mapInArrow(
        partial(_merge_path_batches, labels=labels, value=value, is_link=is_link),
        StructType([*base_fields, *new_fields]),
    )


def _merge_path_batches(
    batches: Iterable[pa.RecordBatch], labels: Sequence[str], value: str, is_link: str
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(filter(len, batches))):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    links = table.filter(table[is_link]).sort_by("node")
    references = table.filter(pc.invert(table[is_link]))
    nodes = links["node"].combine_chunks()
    parent_indices = pc.index_in(links["next"], nodes)
    reference_indices = pc.index_in(references["node"], nodes)
    if parent_indices.null_count != links["next"].null_count:
        raise ValueError("a node and its parent lie in different partitions")

    path_ids = _assign_path_ids(
        links.select(labels), parent_indices.fill_null(-1).to_numpy()
    )
    # Identify each path by its smallest node so that IDs are deterministic across task retries.
    sorted_indices = np.argsort(path_ids, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(path_ids)))
    first_indices = sorted_indices[offsets[:-1]]
    canonical_ids = nodes.take(first_indices[path_ids])
    is_leaf = np.ones(len(first_indices), bool)
    for indices in (parent_indices, reference_indices):
        is_leaf[path_ids[indices.drop_null().to_numpy()]] = False

    values = pa.ListArray.from_arrays(
        offsets, links[value].combine_chunks().take(sorted_indices)
    )
    merged = _replace(
        links.take(first_indices),
        "next",
        canonical_ids.take(parent_indices.take(first_indices)),
    )
    remapped = _replace(
        references,
        "node",
        pc.coalesce(canonical_ids.take(reference_indices), references["node"]),
    )
    for output, value_lists, leaf_flags in (
        (merged, values, pa.array(is_leaf)),
        (
            remapped,
            pa.nulls(len(references), values.type),
            pa.nulls(len(references), pa.bool_()),
        ),
    ):
        yield from output.drop_columns(value).append_column(
            value, value_lists
        ).append_column("is_leaf", leaf_flags).to_batches()


def _assign_path_ids(labels: pa.Table, parent_indices: np.ndarray) -> np.ndarray:
    """Assign a 0-based ID to each distinct path. ``parent_indices`` holds row indices, with -1 for roots."""
    path_ids = np.zeros(len(parent_indices), np.int64)
    for column in labels.columns:
        path_ids = _assign_pair_ids(
            path_ids,
            column.combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy(),
        )
    while (has_parent := parent_indices >= 0).any():
        path_ids = _assign_pair_ids(
            path_ids, np.where(has_parent, path_ids[parent_indices], -1)
        )
        parent_indices = np.where(has_parent, parent_indices[parent_indices], -1)
    return path_ids


def _assign_pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left * (len(left) + 1) + right, return_inverse=True)[1]


def _replace(table: pa.Table, name: str, column: pa.ChunkedArray) -> pa.Table:
    index = table.schema.get_field_index(name)
    return table.set_column(index, table.field(index), column)
