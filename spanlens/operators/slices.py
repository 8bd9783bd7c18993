"""Split hot groups into time slices and partition intervals so that later interval operations need no more shuffles.

A non-hot group goes to a single task. A hot group is split into time slices with roughly equal row counts. An
interval belongs to the slice where it starts and is replicated, with ``is_guest`` set, to each later slice that it
overlaps, so every slice contains all intervals that are open during it.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spanlens.cluster import spread
from spanlens.functions.sql import columns
from spanlens.operators.skew import SkewProfile, measure_skew, slice_count

SAMPLES_PER_SLICE = 20

# Columns added by ``gather``, with their values for non-hot groups.
PLACEMENT_DEFAULTS = {
    "slice": "0",
    "copies": "1L",
    "is_guest": "false",
    "is_cut": "false",
}


@dataclass(frozen=True)
class TimeSlices:
    """Time slice boundaries (``starts``) and the number of equal-sized ``shares`` of the rows in each slice.

    A slice holds one share unless many rows have the same timestamp. Boundaries are estimated from a sample and only
    affect load balancing, never the results.
    """

    starts: tuple[float, ...]
    shares: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, time_expr: str, n_rows: int) -> Self:
        """Build slices for about ``n_rows`` rows from sampled quantiles of the SQL expression ``time_expr``.

        The sample size is proportional to the slice count, which is bounded.
        """
        n_samples = SAMPLES_PER_SLICE * slice_count(df.sparkSession, n_rows)
        sample = df.selectExpr(_as_double(time_expr)).sample(
            min(n_samples / n_rows, 1.0), seed=0
        )
        quantile_counts = Counter(
            sorted(value for (value,) in sample.collect())[::SAMPLES_PER_SLICE] or [0.0]
        )
        return cls((-math.inf, *quantile_counts), (1, *quantile_counts.values()))

    def number(self, df: DataFrame, **time_exprs: str) -> DataFrame:
        """Add a slice index column for each named SQL expression in ``time_exprs``."""
        time_columns = {
            f"{name}_time": expr(_as_double(time_expr))
            for name, time_expr in time_exprs.items()
        }
        splits = [[*self.starts, math.inf]] * len(time_exprs)
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(time_columns),
            outputCols=list(time_exprs),
        )
        bucketed = bucketizer.transform(df.withColumns(time_columns)).drop(
            *time_columns
        )
        return bucketed.withColumns(
            {name: col(name).cast("int") for name in time_exprs}
        )


def gather(
    intervals: DataFrame, keys: Sequence[str], skew: SkewProfile | None = None
) -> DataFrame:
    """Repartition ``start_tsc``/``end_tsc`` intervals by ``keys`` and ``slice`` into partitions of bounded size.

    ``copies`` is the number of input rows that an output row represents: duplicates cannot be separated by time, so
    they are aggregated if they would overload a slice. ``is_cut`` marks an interval that spans several slices, and
    ``is_guest`` marks its replicas outside the slice where it starts.

    ``intervals`` is scanned more than once, so it should be read directly from a table. Passing a precomputed ``skew``,
    for the same or a coarser grouping, avoids two counting passes.
    """
    skew = skew or measure_skew(
        intervals, keys, tolerated_slices=1, n_rows=intervals.count()
    )
    non_hot_df, hot_df = skew.split(intervals)
    if hot_df is None:
        return spread(non_hot_df, keys, skew.n_rows).select(
            "*", *columns(**PLACEMENT_DEFAULTS)
        )
    start_expr = "coalesce(start_tsc, end_tsc)"
    slices = TimeSlices.of(hot_df, start_expr, skew.hot_rows)
    if max(slices.shares) > 1:
        counted_df = hot_df.groupBy(*hot_df.columns).agg(*columns(copies="count(*)"))
    else:
        counted_df = hot_df.select("*", *columns(copies="1L"))
    sliced_df = (
        slices.number(
            counted_df, _home=start_expr, _last="greatest(start_tsc, end_tsc)"
        )
        .select("*", *columns(slice="explode(sequence(_home, _last))"))
        .select(
            *counted_df.columns,
            "slice",
            *columns(is_guest="slice > _home", is_cut="_last > _home"),
        )
    )
    n_rows = skew.hot_rows if skew.only_hot else skew.n_rows
    return spread(
        non_hot_df.select("*", *columns(**PLACEMENT_DEFAULTS)).unionByName(sliced_df),
        [*keys, "slice"],
        n_rows,
    )


def _as_double(time_expr: str) -> str:
    """Return SQL that casts a time to double, with null as 0. Rounding is safe: slicing only needs order preserved."""
    return f"double(coalesce({time_expr}, 0))"
