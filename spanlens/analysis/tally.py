"""Aggregate zones together with their children, as defined in ``nesting``, after a single shuffle.

Each zone appears twice: as a parent at the ``level`` of its depth, and as a child at the level above. With each level
ordered by time, a row's ``owner`` is the most recently started parent::

    parents   [---- A ----]   [------- B -------]
                                   [--- C ---]
    children    [a]   [b]      [c]   [d]

Parents rarely overlap. A parent that ends before the next one starts, like A and C, is the ``owner`` of all its
children, so window functions resolve its calls directly. B overlaps C and is not the ``owner`` of its child d. B and
the children within its interval, c and d, are marked as unresolved (``leftover``), and a containment join matches
these few rows afterwards.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from spanlens.cluster import small_scans, spread, repartition_if_large
from spanlens.functions.cycles import DURATION, IS_COMPLETE, HAS_NON_NEGATIVE_DURATION
from spanlens.functions.sql import columns, sums
from spanlens.operators.intervals import containment_join, grid_flag
from spanlens.operators.slices import PLACEMENT_DEFAULTS, gather
from spanlens.schemas import (
    BOUND_COLUMNS,
    CAPTURE_KEYS,
    LANE_KEYS,
    SPAN_KEYS,
    THREAD_KEYS,
)
from spanlens.workspace import materialise_partitioned

LEVEL_KEYS = (*THREAD_KEYS, "slice", "level")
LEVEL_WINDOW_SPEC = f"PARTITION BY {', '.join(LEVEL_KEYS)} ORDER BY start_tsc, is_child"

# Measures for ``aggregate_zones``: inclusive cycles, child cycles, and their difference (self cycles).
INCL_TSC = f"sum({DURATION} * n_zones)"
CHILD_TSC = "coalesce(sum((child_end_tsc - child_start_tsc) * n_calls), 0)"
SELF_TSC = f"{INCL_TSC} - {CHILD_TSC}"

_RUNNING_WINDOW = f"OVER ({LEVEL_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
_IS_PARENT_CANDIDATE = f"NOT is_child AND {IS_COMPLETE} AND {HAS_NON_NEGATIVE_DURATION}"

# The earliest a parent can end and still contain a child, given that the child may end before it starts.
_EFFECTIVE_END_TSC = "greatest(start_tsc, end_tsc)"


class PartialAggregates(NamedTuple):
    """The output of ``aggregate_zones``, split into materialised rows resolved by window functions (``settled``) and
    lazily evaluated rows from the containment join (``joined``). ``elapsed`` holds each capture's ``elapsed_tsc``,
    which is only valid if no roles or rows were filtered out.

    Both sets of rows derive from the intermediate table ``swept``, so its ``n_rows`` is a size hint for later steps.
    """

    settled: DataFrame
    joined: DataFrame
    elapsed: DataFrame
    swept: DataFrame
    n_rows: int

    @property
    def rows(self) -> DataFrame:
        return self.settled.union(self.joined)


def partition_zones(zones: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Select the span keys and the ``kept`` columns, and partition the zones by capture and time slice."""
    return gather(zones.select(*dict.fromkeys([*SPAN_KEYS, *kept])), CAPTURE_KEYS)


def aggregate_zones(
    partitioned: DataFrame,
    keys: Sequence[str],
    role_filter: str = "true",
    having: str = "true",
    **measures: str,
) -> DataFrame:
    """Partially aggregate zones and calls per capture and ``keys``. The caller must merge rows with the same key.

    The ``measures`` are SQL aggregates over two kinds of row:

    * a zone row, which represents ``n_zones`` identical zones; ``n_childless`` is the same if they have no children;
    * a call row, which represents ``n_calls`` identical calls, with the parent's columns and the child's ``child_*``.

    ``role_filter`` is a predicate on ``explode_parent_child_roles`` that restricts which zones act as parents and which
    as children. ``having`` is a predicate on the measures that drops non-contributing rows before materialisation.
    """
    return aggregate_zones_in_parts(
        partitioned, keys, role_filter, having, **measures
    ).rows


def aggregate_zones_in_parts(
    partitioned: DataFrame,
    keys: Sequence[str],
    role_filter: str = "true",
    having: str = "true",
    **measures: str,
) -> PartialAggregates:
    """Like ``aggregate_zones``, but return the components separately as ``PartialAggregates``."""
    carried = [
        column
        for column in partitioned.columns
        if column not in (*LANE_KEYS, *PLACEMENT_DEFAULTS)
    ]
    agg_exprs = columns(**measures)
    bound_aggs = {"start_tsc": "min(start_tsc)", "end_tsc": "max(end_tsc)"}
    aggregated = (
        _classify_rows(
            _assign_parents(
                explode_parent_child_roles(partitioned).filter(role_filter), carried
            ),
            carried,
        )
        .groupBy("capture_id", "slice", *keys, "leftover")
        .agg(
            *agg_exprs,
            *sums("copies"),
            *columns(
                **{
                    bound: bound_aggs[bound]
                    for bound in BOUND_COLUMNS
                    if bound not in keys
                }
            ),
        )
        .filter(f"leftover IS NOT NULL OR ({having})")
    )
    with small_scans(partitioned.sparkSession):
        materialised = materialise_partitioned(
            aggregated, is_left_over="leftover IS NOT NULL"
        )
    unresolved = materialised.filter("is_left_over").select(
        "capture_id", "slice", "leftover.*", "copies"
    )
    n_rows = materialised.count()
    zones_and_calls = _join_unresolved(unresolved, carried, n_rows)
    if "child_start_tsc" in keys:
        # Each call is its own group, so map-side aggregation would only waste memory.
        zones_and_calls = spread(zones_and_calls, ["capture_id", *keys], n_rows)
    joined = zones_and_calls.groupBy("capture_id", *keys).agg(*agg_exprs).filter(having)
    elapsed = materialised.groupBy("capture_id").agg(
        *columns(elapsed_tsc="max(end_tsc) - min(start_tsc)")
    )
    return PartialAggregates(
        materialised.filter("NOT is_left_over").select(*joined.columns),
        joined,
        elapsed,
        materialised,
        n_rows,
    )


def explode_parent_child_roles(partitioned: DataFrame) -> DataFrame:
    """Emit each zone as a parent at the ``level`` of its depth and as a child (``is_child``) at the level above.

    Replicas in other slices (``is_guest``) get no child row. An incomplete zone is in no call and appears only once.
    """
    return (
        partitioned.select("*", *columns(is_child="explode(array(false, true))"))
        .filter(
            f"if({IS_COMPLETE}, NOT (is_child AND is_guest), NOT (is_child OR is_guest))"
        )
        .select("*", *columns(level="bigint(depth) - int(is_child)"))
    )


def _assign_parents(events: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Add each row's ``owner``, and flag overlapping parents (``overlaps``) and calls from the owner (``is_call``).

    A parent that crosses the end of a slice counts as overlapping, because some of its children may be in other slices.
    """
    window_cols = columns(
        owner=f"last(if({_IS_PARENT_CANDIDATE}, struct({', '.join(carried)}, copies, is_cut), NULL)) IGNORE NULLS {_RUNNING_WINDOW}",
        next_start=f"lead(if({_IS_PARENT_CANDIDATE}, start_tsc, NULL)) IGNORE NULLS OVER ({LEVEL_WINDOW_SPEC})",
    )
    owner_overlaps = "coalesce(owner.is_cut OR owner.end_tsc >= next_start, false)"
    flag_cols = columns(
        overlaps=f"{_IS_PARENT_CANDIDATE} AND {owner_overlaps}",
        is_call=f"coalesce(is_child AND NOT {owner_overlaps} AND {_EFFECTIVE_END_TSC} <= owner.end_tsc, false)",
    )
    return events.select("*", *window_cols).select("*", *flag_cols)


def _classify_rows(events: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Emit each row as a zone or call (see ``aggregate_zones``), as a ``leftover``, or as both, like child d above."""
    window_cols = columns(
        overlap_end=f"max(if(overlaps, end_tsc, NULL)) {_RUNNING_WINDOW}",
        grids=f"bit_or(if(overlaps, {grid_flag(*BOUND_COLUMNS)}, NULL)) {_RUNNING_WINDOW}",
        next_caller=f"lead(if(is_call, owner.start_tsc, NULL)) IGNORE NULLS OVER ({LEVEL_WINDOW_SPEC})",
    )
    is_resolved = "if(is_child, is_call, NOT overlaps)"
    is_unresolved = f"if(is_child, {_EFFECTIVE_END_TSC} <= overlap_end, overlaps)"
    resolved_cols = columns(
        depth="int(if(is_call, level, depth))",
        **{column: f"if(is_call, owner.{column}, {column})" for column in carried},
        **{f"child_{column}": f"if(is_call, {column}, NULL)" for column in carried},
        n_zones="if(is_child, 0, copies)",
        n_childless=f"if(is_child OR ({_IS_PARENT_CANDIDATE} AND next_caller = start_tsc), 0, copies)",
        n_calls="if(is_call, copies * owner.copies, 0)",
    )
    unresolved_struct = f"struct(thread_id, level, {', '.join(carried)}, is_child, is_guest, if(is_child, grids, NULL) AS grids)"
    return (
        events.select("*", *window_cols)
        .select("*", *columns(as_leftover="explode(array(false, true))"))
        .filter(f"if(as_leftover, {is_unresolved}, {is_resolved})")
        .select(
            *THREAD_KEYS,
            "slice",
            "copies",
            *resolved_cols,
            *columns(leftover=f"if(as_leftover, {unresolved_struct}, NULL)"),
        )
    )


def _join_unresolved(
    unresolved: DataFrame, carried: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the zone and call rows of unresolved parents. ``n_rows`` is an upper bound on the input row count."""
    parents = unresolved.filter("NOT is_child").selectExpr(
        *LEVEL_KEYS, "int(level) AS depth", *carried, "copies"
    )
    child_cols = columns(
        **{f"child_{column}": column for column in (*carried, "copies")},
        reach=_EFFECTIVE_END_TSC,
    )
    candidates = unresolved.filter("is_child").select(*LEVEL_KEYS, *child_cols, "grids")
    pairs = containment_join(
        parents,
        candidates,
        LEVEL_KEYS,
        BOUND_COLUMNS,
        ("child_start_tsc", "reach"),
        "grids",
        n_rows,
    )
    call_rows = pairs.select(
        "*", *columns(n_zones="0L", n_childless="0L", n_calls="copies * child_copies")
    )

    # A parent has children if any child starting at or after its start ends by its end. A window checks this without a join.
    reverse_window = f"PARTITION BY {', '.join(LEVEL_KEYS)} ORDER BY start_tsc DESC, is_child DESC ROWS UNBOUNDED PRECEDING"
    has_children = f"coalesce(min(if(is_child, {_EFFECTIVE_END_TSC}, NULL)) OVER ({reverse_window}) <= end_tsc, false)"
    non_replica_count = "sum(if(is_guest, 0, copies))"
    zone_keys = [*THREAD_KEYS, "depth", *carried]
    by_level = repartition_if_large(unresolved, LEVEL_KEYS, n_rows)
    flagged_parents = by_level.select(
        "*", *columns(has_children=has_children, depth="int(level)")
    ).filter("NOT is_child")
    zone_rows = (
        spread(flagged_parents, zone_keys, n_rows)
        .groupBy(*zone_keys)
        .agg(
            *columns(
                n_zones=non_replica_count,
                n_childless=f"if(max(has_children), 0, {non_replica_count})",
                n_calls="0L",
            )
        )
    )
    return call_rows.unionByName(zone_rows, allowMissingColumns=True)
