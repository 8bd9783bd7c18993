"""Running aggregates, ranks and percentiles over ordered groups of any size.

A window sorts each group in a single task, which is the cheapest plan for typical groups but does not scale to a group
with a third of all rows. ``with_running_aggregates`` therefore uses a plain window only for groups known to be small.
It range-partitions the others into slices, applies the window within each slice and merges in the aggregates of the
preceding slices. Both strategies give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    expr,
    greatest,
    least,
    row_number,
    spark_partition_id,
)

from spanlens.cluster import estimate_num_partitions
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.operators.skew import SkewProfile, slice_count
from spanlens.workspace import checkpoint, materialise

Order = Sequence[str | Column]

# Spark stores the row number within a partition in the low 33 bits of this ID.
_ROW_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33} + 1"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` from a group's first row to an offset from the current row.

    ``merge`` combines the aggregate carried over from other slices with the result within the row's own slice.
    """

    value: str
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    until: int


def running_sum(value: str) -> RunningAggregate:
    """Return an aggregate for the sum up to and including the current row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda carry, local: coalesce(carry + local, carry, local),
        Window.currentRow,
    )


def position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within the group, as a ``bigint``."""
    return running_sum("1")


def group_total(value: str = "1") -> RunningAggregate:
    """Return an aggregate for the sum over the whole group, which defaults to its row count."""
    return RunningAggregate(value, F.sum, coalesce, Window.unboundedFollowing)


def running_max(value: str) -> RunningAggregate:
    """Return an aggregate for the maximum up to and including the current row."""
    return RunningAggregate(value, F.max, greatest, Window.currentRow)


def max_before(value: str) -> RunningAggregate:
    """Return an aggregate for the maximum over preceding rows. On the ascending sort key, this equals ``lag``."""
    return RunningAggregate(value, F.max, greatest, -1)


def min_before(value: str) -> RunningAggregate:
    """Return an aggregate for the minimum over preceding rows."""
    return RunningAggregate(value, F.min, least, -1)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    skew: SkewProfile,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to ``rows``, partitioned by ``keys`` and sorted by ``order``.

    The order of ties is non-deterministic and can change when a task is retried, so only interchangeable rows may tie.
    """
    regular_df, skewed_df = skew.split(rows)
    result = _aggregate_in_window(regular_df, keys, order, aggregates)
    return (
        result
        if skewed_df is None
        else result.unionByName(
            _aggregate_in_slices(skewed_df, keys, order, aggregates)
        )
    )


def rank(
    rows: DataFrame, keys: Sequence[str], order: Order, skew: SkewProfile
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the group size ``n``."""
    regular_df, skewed_df = skew.split(rows)
    ranked = _aggregate_in_window(
        regular_df, keys, order, {"position": position(), "n": group_total()}
    )
    return (
        ranked
        if skewed_df is None
        else ranked.unionByName(_rank_in_slices(skewed_df, keys, order))
    )


def rank_table(rows: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add a global 1-based row number as column ``name``, without moving all rows into a single partition."""
    numbered = _number_by_range(rows, order)
    return numbered.withColumn(
        name, expr(f"{_slice_offset_sql(numbered)} + _row")
    ).drop("_slice", "_row")


def sort(rows: DataFrame, order: Order, n_rows: int) -> DataFrame:
    """Sort like ``orderBy``, scaling the number of partitions with the estimated row count ``n_rows``."""
    spark = rows.sparkSession
    if (n_partitions := estimate_num_partitions(spark, n_rows)) > 1:
        rows = rows.repartitionByRange(
            max(n_partitions, spark.sparkContext.defaultParallelism), *order
        )
    return rows.orderBy(*order)


def sort_into_one_partition(
    rows: DataFrame, order: Order, kept: Sequence[str]
) -> DataFrame:
    """Return the ``kept`` columns in one sorted partition, for writing a single file.

    Sorting runs in parallel; the final task only reads the sorted slices in order.
    """
    sorted_df = partition_by_range(
        rows, order, slice_count(rows.sparkSession)
    ).sortWithinPartitions(*order)
    # A checkpoint preserves partition order, unlike a table, whose files are read in order of size.
    numbered = checkpoint(
        sorted_df.select(
            *kept, *columns(_slice="spark_partition_id()", _row=_ROW_IN_PARTITION)
        )
    )
    is_in_order = (
        f"{_slice_offset_sql(numbered)} + _row = monotonically_increasing_id() + 1"
    )
    return (
        numbered.coalesce(1)
        .filter(f"assert_true({is_in_order}, 'slices were read out of turn') IS NULL")
        .select(*kept)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies the limit in each map task before the shuffle, so a skewed group is never sorted in a single task.
    """
    ranked = rows.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"position <= {limit:d}")


def top_distinct_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Apply ``top_per_group`` to the distinct rows, shuffling only the top rows of each partition."""
    local_window = Window.partitionBy(*keys, "_origin").orderBy(*order)
    ranked = rows.withColumn("_origin", spark_partition_id()).withColumn(
        "_rank", dense_rank().over(local_window)
    )
    candidates = ranked.filter(f"_rank <= {limit:d}").drop("_origin", "_rank")
    return top_per_group(candidates.distinct(), keys, order, limit)


def percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, skew: SkewProfile, **percents: int
) -> DataFrame:
    """Compute exact percentiles of a non-null ``value`` per group, along with the group size ``n`` and ``mean``.

    Percentile p is the value at position ceil(n * p / 100), so 50 is the lower median and 100 the maximum.
    """
    ranked = rank(rows.select(*keys, value), keys, [value], skew)
    percentile_exprs = {
        name: f"max(if(position = (n * {p:d} + 99) div 100, {value}, NULL))"
        for name, p in percents.items()
    }
    return ranked.groupBy(*keys).agg(
        *columns(n="count(*)", mean=f"avg({value})", **percentile_exprs)
    )


def with_median(
    rows: DataFrame, keys: Sequence[str], value: str, skew: SkewProfile, name: str
) -> DataFrame:
    """Add the group size ``n`` and, as column ``name``, the group's lower median of the non-null ``value``."""
    is_median = "_position = (n + 1) div 2"
    median = RunningAggregate(
        f"if({is_median}, {value}, NULL)", F.max, greatest, Window.unboundedFollowing
    )

    regular_df, skewed_df = skew.split(rows.drop("n"))
    ranked = _aggregate_in_window(
        regular_df, keys, [value], {"_position": position(), "n": group_total()}
    )
    result = _aggregate_in_window(ranked, keys, [value], {name: median}).drop(
        "_position"
    )
    if skewed_df is None:
        return result
    medians = _rank_in_slices(
        skewed_df.select(*keys, value), keys, [value], "_position"
    ).filter(is_median)
    return result.unionByName(
        lookup_join(
            skewed_df, medians.selectExpr(*keys, "n", f"{value} AS {name}"), keys
        )
    )


def partition_by_range(
    rows: DataFrame, order: Order, n_partitions: int | None = None
) -> DataFrame:
    """Partition by range, using the source partition ID as the last key so that duplicate keys can be split too.

    The range boundaries are sampled, so materialise the result before reading it more than once.
    """
    partition_args = [] if n_partitions is None else [n_partitions]
    partitioned = rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *partition_args, *order, "_origin"
    )
    return partitioned.drop("_origin")


def _aggregate_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: spec.aggregate(expr(spec.value)).over(
                window.rowsBetween(Window.unboundedPreceding, spec.until)
            )
            for name, spec in aggregates.items()
        }
    )


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    partitioned = partition_by_range(
        rows, [*keys, *order], slice_count(rows.sparkSession)
    )
    sliced = materialise(partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]

    def build_carry_column(name: str, spec: RunningAggregate) -> Column:
        frame_end = spec.until if spec.until == Window.unboundedFollowing else -1
        window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return spec.aggregate(col(name)).over(window).alias(f"_carried_{name}")

    # A group has at most one total per slice, so the window over the totals is small.
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[
            spec.aggregate(expr(spec.value)).alias(name)
            for name, spec in aggregates.items()
        ]
    )
    carries = slice_totals.select(
        *slice_keys,
        *[build_carry_column(name, spec) for name, spec in aggregates.items()],
    )
    joined = lookup_join(
        _aggregate_in_window(sliced, slice_keys, order, aggregates), carries, slice_keys
    )
    merged_columns = {
        name: spec.merge(col(f"_carried_{name}"), col(name))
        for name, spec in aggregates.items()
    }
    return joined.withColumns(merged_columns).drop(
        "_slice", *[f"_carried_{name}" for name in aggregates]
    )


def _rank_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, position_col: str = "position"
) -> DataFrame:
    """Add row numbers and group sizes. Unlike ``_aggregate_in_slices``, this numbers sorted rows without a window."""
    numbered = _number_by_range(rows, [*keys, *order])
    # A group has at most one row per slice in this window.
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    running_window, group_window = (
        slice_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    offsets = (
        numbered.groupBy(*keys, "_slice")
        .agg(*columns(_size="count(*)", _last="max(_row)"))
        .withColumns(
            {
                "_offset": F.sum("_size").over(running_window) - col("_last"),
                "n": F.sum("_size").over(group_window),
            }
        )
    )
    ranked = lookup_join(numbered, offsets, [*keys, "_slice"]).withColumn(
        position_col, expr("_row + _offset")
    )
    return ranked.drop("_slice", "_row", "_size", "_last", "_offset")


def _number_by_range(rows: DataFrame, order: Order) -> DataFrame:
    """Sort the rows and add their partition ID ``_slice`` and 1-based row number ``_row`` within that partition."""
    sorted_df = partition_by_range(rows, order).sortWithinPartitions(*order)
    return materialise(
        sorted_df.select(
            "*", *columns(_slice="spark_partition_id()", _row=_ROW_IN_PARTITION)
        )
    )


def _slice_offset_sql(numbered: DataFrame) -> str:
    """Return a SQL expression for the number of rows in all slices before a row's ``_slice``."""
    # This collects only one count per shuffle partition.
    slice_sizes = dict(numbered.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
