"""Sweeps over half-open intervals [start_tsc, end_tsc): what they cover, and how many parties are active at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spanlens.functions.integers import floor_to_multiple
from spanlens.functions.sql import columns, sums
from spanlens.operators.ordered import (
    max_before,
    running_max,
    with_running_aggregates,
    running_sum,
)
from spanlens.operators.skew import SkewProfile, measure_skew


def sweep_intervals(
    intervals: DataFrame, keys: Sequence[str], skew: SkewProfile
) -> DataFrame:
    """Scan each group's intervals in start order and add ``new_tsc`` and ``gap_tsc`` columns.

    ``new_tsc`` is the length not covered by any earlier interval, so its sum is the length of the union. ``gap_tsc``
    is the distance from the maximum preceding end: positive after a gap, null for the first interval.
    """
    swept = with_running_aggregates(
        intervals, keys, ["start_tsc", "end_tsc"], skew, _reach=max_before("end_tsc")
    )
    coverage_cols = columns(
        new_tsc="greatest(end_tsc - greatest(start_tsc, _reach), 0)",
        gap_tsc="start_tsc - _reach",
    )
    return swept.select("*", *coverage_cols).drop("_reach")


def merge_nearby_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, weight_col: str
) -> DataFrame:
    """Merge each group's intervals across gaps of up to ``max_gap``, summing ``weight_col``."""
    merge_aggs = [
        *columns(start_tsc="min(start_tsc)", end_tsc="max(end_tsc)"),
        *sums(weight_col),
    ]
    # Intervals that start within max_gap of each other always merge, so pre-aggregate by bucket before the shuffle.
    bucket = floor_to_multiple("start_tsc", max_gap + 1).alias("_cell")
    skew = measure_skew(intervals, keys)
    premerged = skew.computed_once(
        intervals.groupBy(*keys, bucket).agg(*merge_aggs).drop("_cell")
    )
    run_start = f"if(gap_tsc <= {max_gap:d}, NULL, start_tsc)"
    labelled = with_running_aggregates(
        sweep_intervals(premerged, keys, skew),
        keys,
        ["start_tsc"],
        skew,
        _run=running_max(run_start),
    )
    return labelled.groupBy(*keys, "_run").agg(*merge_aggs).drop("_run")


def compute_occupancy(
    intervals: DataFrame, keys: Sequence[str], entity_col: str, skew: SkewProfile
) -> DataFrame:
    """Split each group's time range into maximal segments of ``length_tsc`` with a constant ``n_active`` count.

    Each value of ``entity_col`` is active during any of its intervals, and is counted once even if they overlap.
    """
    coverage = sweep_intervals(intervals, [*keys, entity_col], skew).filter(
        "new_tsc > 0"
    )
    deltas = (
        coverage.selectExpr(
            *keys, "stack(2, end_tsc - new_tsc, 1, end_tsc, -1) AS (tsc, change)"
        )
        .groupBy(*keys, "tsc")
        .agg(*sums("change"))
        .filter("change != 0")
    )
    active_counts = with_running_aggregates(
        deltas,
        keys,
        ["tsc"],
        skew,
        level=running_sum("change"),
        since=max_before("tsc"),
    )
    segment_cols = columns(n_active="int(level - change)", length_tsc="tsc - since")
    return active_counts.filter("since IS NOT NULL").select(*keys, *segment_cols)
