"""Detect and repair invalid nesting, which makes exclusive times unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from spanlens.analysis.tally import partition_zones, aggregate_zones
from spanlens.cluster import spread
from spanlens.functions.cycles import (
    DURATION,
    HAS_THREAD,
    IS_COMPLETE,
    HAS_POSITIVE_DURATION,
)
from spanlens.functions.sql import columns, sums
from spanlens.operators.enclosure import count_enclosing
from spanlens.operators.joins import lookup_join
from spanlens.operators.slices import gather
from spanlens.schemas import BOUND_COLUMNS, CAPTURE_KEYS, SPAN_KEYS, THREAD_KEYS


def nesting_audit(zones: DataFrame) -> DataFrame:
    """Count data quality issues per capture.

    ``n_repeats`` counts duplicates of an earlier row; ``n_incomplete``, zones missing a thread, depth, start or end;
    ``n_inverted``, zones that end before they start; ``n_orphans``, zones with depth > 0 and no parent; ``n_shared``,
    zones with multiple parents; and ``n_overfull``, zones whose children's total duration exceeds their own.
    """
    row_level_counts = (
        gather(zones, CAPTURE_KEYS)
        .filter("NOT is_guest")
        .groupBy(*zones.columns, "slice")
        .agg(*sums("copies"))
        .groupBy("capture_id")
        .agg(
            *columns(
                n_zones="sum(copies)",
                n_repeats="sum(copies - 1)",
                n_incomplete=f"sum(if({IS_COMPLETE}, 0, copies))",
                n_inverted="sum(if(end_tsc < start_tsc, copies, 0))",
                n_nested=f"sum(if({IS_COMPLETE} AND depth > 0, copies, 0))",
            )
        )
    )
    pair_keys = [
        "thread_id",
        "depth",
        *BOUND_COLUMNS,
        "child_start_tsc",
        "child_end_tsc",
    ]
    partials = aggregate_zones(
        partition_zones(zones.filter(IS_COMPLETE)),
        pair_keys,
        n_zones="sum(n_zones)",
        n_calls="sum(n_calls)",
    )
    unpivot_expr = """
        stack(
            2,
            bigint(depth), start_tsc, end_tsc, n_zones, 0L, (child_end_tsc - child_start_tsc) * n_calls,
            depth + 1L, child_start_tsc, child_end_tsc, 0L, n_calls, NULL
        ) AS (depth, start_tsc, end_tsc, n_zones, n_called, child_tsc)
    """
    # Span keys are nearly unique, so map-side aggregation would hold a whole scan task in memory.
    spans = partials.selectExpr(*THREAD_KEYS, unpivot_expr).filter(
        "start_tsc IS NOT NULL"
    )
    parent_child_counts = (
        spread(spans, SPAN_KEYS, zones.count())
        .groupBy(*SPAN_KEYS)
        .agg(*sums("n_zones", "n_called", "child_tsc"))
        .groupBy("capture_id")
        .agg(
            *columns(
                n_adopted="sum(if(depth > 0 AND n_called > 0, n_zones, 0))",
                n_shared="sum(if(n_called > n_zones, n_zones, 0))",
                n_overfull=f"sum(if(child_tsc > {DURATION} * n_zones, n_zones, 0))",
            )
        )
    )
    counts = row_level_counts.join(parent_child_counts, "capture_id", "left").fillna(
        0, ["n_adopted", "n_shared", "n_overfull"]
    )
    return counts.withColumn("n_orphans", expr("n_nested - n_adopted")).select(
        "capture_id",
        "n_zones",
        "n_repeats",
        "n_incomplete",
        "n_inverted",
        "n_orphans",
        "n_shared",
        "n_overfull",
    )


def compute_depth_corrections(zones: DataFrame) -> DataFrame:
    """Return spans whose recorded depth differs from ``repaired_depth``, the count of enclosing spans on their thread.

    Among spans with the same interval, the one with the smaller recorded depth is the outer one; null is innermost.
    """
    partitioned = partition_zones(
        zones.filter(f"{HAS_POSITIVE_DURATION} AND {HAS_THREAD}")
    ).select(*SPAN_KEYS, "slice", "is_guest")
    with_repaired_depth = count_enclosing(
        partitioned, [*THREAD_KEYS, "slice"], "depth", "repaired_depth"
    )
    mismatched = with_repaired_depth.filter(
        "NOT is_guest AND depth IS DISTINCT FROM repaired_depth"
    )
    return mismatched.select(*THREAD_KEYS, *BOUND_COLUMNS, "depth", "repaired_depth")


def with_corrected_depths(zones: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all zones with the corrections from ``compute_depth_corrections`` applied."""
    corrected = lookup_join(zones, corrections, SPAN_KEYS, "left")
    return corrected.withColumn("depth", coalesce("repaired_depth", "depth")).drop(
        "repaired_depth"
    )
