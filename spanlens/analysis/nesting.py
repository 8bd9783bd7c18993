"""Parent-child relationships of zones. Captures store no parent ids, so these come from thread, depth and interval.

A zone is a *child* of every zone of the same capture and thread that is exactly one level above it, if it starts
within that zone's closed interval and ends no later. A child can therefore have the same interval as its parent, end
before its own start or have multiple parents. Zones that extend past the zone above, skip a level or have a null in
these columns have no parent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spanlens.analysis.tally import (
    INCL_TSC,
    SELF_TSC,
    PartialAggregates,
    partition_zones,
    aggregate_zones_in_parts,
)
from spanlens.cluster import repartition_if_large
from spanlens.functions.sql import columns, sums
from spanlens.operators.copies import repeat_rows
from spanlens.schemas import BOUND_COLUMNS


def join_children(zones: DataFrame) -> DataFrame:
    """Left join zones to their children. A zone without children gets a single row with null ``child_`` columns."""
    pair_keys = [
        "thread_id",
        "depth",
        *BOUND_COLUMNS,
        "fullname_id",
        "child_start_tsc",
        "child_end_tsc",
        "child_fullname_id",
    ]
    partitioned = partition_zones(zones, ["fullname_id"])
    pairs = aggregate_zones_in_parts(
        partitioned, pair_keys, having="n_rows > 0", n_rows="sum(n_calls + n_childless)"
    )
    return repeat_rows(pairs.settled, "n_rows", costly=pairs.joined)


def compute_self_times(zones: DataFrame) -> DataFrame:
    """Return every zone with its child count and ``self_tsc``, its duration minus that of its children."""
    zone_keys = ["thread_id", "depth", *BOUND_COLUMNS, "fullname_id"]
    # A zone and its calls are all resolved by the window or all by the join, so these rows need no further merging.
    totals = aggregate_zones_in_parts(
        partition_zones(zones, zone_keys),
        zone_keys,
        n_zones="sum(n_zones)",
        n_calls="sum(n_calls)",
        tsc=SELF_TSC,
    )
    output_cols = [
        "capture_id",
        *zone_keys,
        *columns(n_children="n_calls div n_zones", self_tsc="tsc div n_zones"),
        "n_zones",
    ]
    return repeat_rows(
        totals.settled.select(*output_cols),
        "n_zones",
        costly=totals.joined.select(*output_cols),
    )


def partial_self_times(
    zones: DataFrame, keys: Sequence[str], role_filter: str = "true"
) -> DataFrame:
    """Compute partial aggregates of ``n_zones``, ``incl_tsc`` and ``self_tsc`` per capture and zone columns ``keys``.

    Pass the result to ``merge_self_times``, usually after resolving ids to names. Unfinished zones contribute no time.
    """
    return partial_self_times_with_size(zones, keys, role_filter).rows


def partial_self_times_with_size(
    zones: DataFrame, keys: Sequence[str], role_filter: str = "true"
) -> PartialAggregates:
    """Like ``partial_self_times``, but return ``PartialAggregates``, which includes a row count estimate."""
    measures = {"n_zones": "sum(n_zones)", "incl_tsc": INCL_TSC, "self_tsc": SELF_TSC}
    return aggregate_zones_in_parts(
        partition_zones(zones, keys), keys, role_filter, **measures
    )


def merge_self_times(
    partials: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Sum the results of ``partial_self_times`` per capture and ``keys``, using ``n_rows`` to size the shuffle."""
    keys = ["capture_id", *keys]
    return (
        repartition_if_large(partials, keys, n_rows)
        .groupBy(*keys)
        .agg(*sums("n_zones", "incl_tsc", "self_tsc"))
    )
