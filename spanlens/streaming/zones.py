"""Streaming jobs that incrementally maintain tables from a stream of zones.

Each job returns its running query and writes to the ``Store`` at ``output``. The final tables do not depend on
arrival order, micro-batch boundaries or restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from spanlens.analysis.dictionary import join_known_names
from spanlens.analysis.profile import totals_by_name
from spanlens.analysis.tally import partition_zones, aggregate_zones
from spanlens.functions.cycles import (
    DURATION,
    HAS_THREAD,
    IS_COMPLETE,
    HAS_NON_NEGATIVE_DURATION,
)
from spanlens.functions.integers import floor_to_multiple
from spanlens.functions.sql import columns
from spanlens.operators.coverage import merge_nearby_intervals
from spanlens.operators.joins import lookup_join, union_all
from spanlens.schemas import BOUND_COLUMNS, SPAN_KEYS, THREAD_KEYS
from spanlens.sinks.store import Append, Change
from spanlens.streaming.runner import MicroBatch, start
from spanlens.workspace import materialise


def maintain_totals(
    zones: DataFrame, texts: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``totals`` table: row count, total cycles and maximum duration per capture and name."""

    def process_batch(batch: MicroBatch) -> dict[str, Change]:
        deltas = totals_by_name(batch.rows, batch.touched(texts))
        aggregations = {"n_zones": "sum", "total_tsc": "sum", "max_tsc": "max"}
        return {
            "totals": batch.accumulate(
                "totals", deltas, ["capture_id", "name"], **aggregations
            )
        }

    return start(zones, output, process_batch, every)


def maintain_profile(
    zones: DataFrame, texts: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``profile`` table: inclusive and exclusive cycles per capture and name.

    A child's duration is subtracted from its parent in the micro-batch in which the later of the two arrives. The
    ``spans`` table stores previously seen zones for that purpose.
    """

    def process_batch(batch: MicroBatch) -> dict[str, Change]:
        batch.store.fit_layout(batch.rows)
        batch_spans = batch.rows.select(*SPAN_KEYS, "fullname_id")
        complete_spans = batch_spans.filter(IS_COMPLETE)
        stored_spans = materialise(
            _read_nearby_intervals(batch, "spans", complete_spans, margin=0)
        )
        spans = union_all(
            batch_spans.withColumn("is_new", lit(True)),
            stored_spans.withColumn("is_new", lit(False)),
        )
        duration_expr = f"if(is_new, {DURATION} * n_zones, NULL)"
        child_adjustment_expr = "if(is_new OR child_is_new, (child_start_tsc - child_end_tsc) * n_calls, NULL)"
        aggregations = {
            "incl_tsc": f"sum({duration_expr})",
            "excl_tsc": f"sum(coalesce({child_adjustment_expr}, {duration_expr}))",
        }
        deltas_by_id = aggregate_zones(
            partition_zones(spans, spans.columns), ["fullname_id"], **aggregations
        )
        deltas = join_known_names(deltas_by_id, batch.touched(texts)).drop(
            "fullname_id"
        )
        profile = batch.accumulate(
            "profile", deltas, ["capture_id", "name"], incl_tsc="sum", excl_tsc="sum"
        )
        return {
            "spans": Append(complete_spans, batch.store.layout.by_time(*BOUND_COLUMNS)),
            "profile": profile,
        }

    return start(zones, output, process_batch, every)


def keep_distinct(
    zones: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream into the ``zones`` table, appending each row once however late its duplicates arrive."""

    def process_batch(batch: MicroBatch) -> dict[str, Change]:
        stored_zones = batch.near("zones", batch.rows, ["start_tsc"])
        new_zones = lookup_join(
            batch.rows.distinct(), stored_zones, zones.columns, "left_anti"
        )
        return {"zones": Append(new_zones, batch.store.layout.by_time("start_tsc"))}

    return start(zones, output, process_batch, every)


def maintain_window_load(
    zones: DataFrame,
    output: str,
    width_tsc: int = 100_000_000,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``windows`` table: thread activity in tumbling windows of ``width_tsc`` cycles, by zone end time."""

    def process_batch(batch: MicroBatch) -> dict[str, Change]:
        deltas = batch.rows.filter(
            f"{HAS_NON_NEGATIVE_DURATION} AND {HAS_THREAD}"
        ).select(
            *THREAD_KEYS,
            floor_to_multiple("end_tsc", width_tsc).alias("window_tsc"),
            *columns(
                n_zones="1L",
                outer_tsc=f"if(depth = 0, {DURATION}, 0)",
                max_tsc=DURATION,
                max_depth="depth",
            ),
        )
        aggregations = {
            "n_zones": "sum",
            "outer_tsc": "sum",
            "max_tsc": "max",
            "max_depth": "max",
        }
        return {
            "windows": batch.accumulate(
                "windows",
                deltas,
                [*THREAD_KEYS, "window_tsc"],
                "window_tsc",
                **aggregations,
            )
        }

    return start(zones, output, process_batch, every)


def maintain_bursts(
    zones: DataFrame,
    output: str,
    max_gap_tsc: int = 1_000_000,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``bursts`` table: per-thread session windows with no gap longer than ``max_gap_tsc`` cycles.

    Stored bursts near a micro-batch are merged with its zones as ordinary intervals and replaced by the result, so
    a late-arriving zone can merge two bursts into one.
    """

    def process_batch(batch: MicroBatch) -> dict[str, Change]:
        new_intervals = batch.rows.filter(
            f"{HAS_NON_NEGATIVE_DURATION} AND {HAS_THREAD}"
        ).select(*THREAD_KEYS, *BOUND_COLUMNS, *columns(n_zones="1L"))
        stored_bursts = materialise(
            _read_nearby_intervals(batch, "bursts", new_intervals, max_gap_tsc)
        )
        bursts = merge_nearby_intervals(
            union_all(new_intervals, stored_bursts), THREAD_KEYS, max_gap_tsc, "n_zones"
        )
        time_partitioning = batch.store.layout.by_time(*BOUND_COLUMNS)
        return {
            "bursts": batch.store.upsert(
                "bursts", bursts, stored_bursts.drop("n_zones"), time_partitioning
            )
        }

    return start(zones, output, process_batch, every)


def _read_nearby_intervals(
    batch: MicroBatch, table: str, new_intervals: DataFrame, margin: int
) -> DataFrame:
    """Read the stored intervals within ``margin`` cycles of the time range spanned by their thread's new intervals."""
    upper_bound = "greatest(start_tsc, end_tsc)"
    thread_ranges = new_intervals.groupBy(*THREAD_KEYS).agg(
        *columns(_from="min(start_tsc)", _to=f"max({upper_bound})")
    )
    is_near = f"start_tsc - _to <= {margin:d} AND _from - {upper_bound} <= {margin:d}"
    return (
        lookup_join(
            batch.near(table, new_intervals, BOUND_COLUMNS, margin),
            thread_ranges,
            THREAD_KEYS,
        )
        .filter(is_near)
        .drop("_from", "_to")
    )
