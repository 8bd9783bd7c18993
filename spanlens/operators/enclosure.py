"""Count the intervals that enclose each interval, without a self-join.

When sorted by ascending start and descending end, an interval is enclosed by exactly those preceding intervals that end
no earlier. A single pass counts them in O(n log n), keeping only the ends of still-open intervals as state.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc
from pyspark.sql.types import IntegerType, StructField, StructType

from spanlens.functions.sql import columns
from spanlens.shipping import distribute_library


def count_enclosing(
    intervals: DataFrame, keys: Sequence[str], tiebreaker: str, name: str
) -> DataFrame:
    """Deduplicate each group's intervals and add ``name``, the count of others that start no later and end no earlier.

    Among intervals with equal bounds, a smaller ``tiebreaker`` encloses a larger one (nulls last), and equal values are
    duplicates. Each group is processed by a single task, so ``gather`` hot keys in slices first.
    """
    distribute_library(intervals.sparkSession)
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY start_tsc, end_tsc DESC, {tiebreaker} NULLS LAST)"
    interval = f"struct(start_tsc, end_tsc, {tiebreaker})"
    deduplicated = (
        intervals.select("*", *columns(_previous=f"lag({interval}) {window}"))
        .filter(f"_previous IS DISTINCT FROM {interval}")
        .select(*intervals.columns, *columns(_opens_group="_previous IS NULL"))
        .sortWithinPartitions(
            *keys, "start_tsc", desc("end_tsc"), asc_nulls_last(tiebreaker)
        )
    )
    schema = StructType([*intervals.schema, StructField(name, IntegerType())])
    return deduplicated.mapInArrow(partial(_count_enclosing_batches, name=name), schema)


def _count_enclosing_batches(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    open_ends = np.zeros(0, np.int64)
    for batch in filter(len, batches):
        ends = batch["end_tsc"].to_numpy()
        is_group_start = batch["_opens_group"].to_numpy(zero_copy_only=False)
        # Group 0 continues from the previous batch.
        group_ids = np.cumsum(is_group_start)
        ranks = np.argsort(np.lexsort((~ends, group_ids)))
        counts = _count_smaller_before(ranks) - np.searchsorted(group_ids, group_ids)
        counts[group_ids == 0] += len(open_ends) - np.searchsorted(
            open_ends, ends[group_ids == 0]
        )
        yield batch.drop_columns("_opens_group").append_column(
            name, pa.array(counts, pa.int32())
        )

        last_group_ends = ends[group_ids == group_ids[-1]]
        open_ends = np.sort(
            last_group_ends if group_ids[-1] else np.append(open_ends, last_group_ends),
            kind="stable",
        )
        open_ends = open_ends[open_ends >= batch["start_tsc"][-1].as_py()]


def _count_smaller_before(permutation: np.ndarray) -> np.ndarray:
    """Count the smaller elements preceding each element. Each pair is compared at its highest differing bit."""
    counts = np.zeros(len(permutation), np.int64)
    values = permutation
    for bit in reversed(range(len(values).bit_length())):
        # Values are grouped by their higher bits, and half of each earlier group has this bit clear.
        is_set = values >> bit & 1
        counts[values] += is_set * (np.cumsum(1 - is_set) - (values >> bit + 1 << bit))
        values = values[np.argsort(values >> bit, kind="stable")]
    return counts[permutation]
