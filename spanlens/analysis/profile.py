"""Time per capture and zone name: inclusive totals and exclusive (self time) profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, expr, pmod

from spanlens.analysis import nesting
from spanlens.analysis.dictionary import join_known_names, named
from spanlens.analysis.tally import (
    INCL_TSC,
    SELF_TSC,
    PartialAggregates,
    partition_zones,
    aggregate_zones_in_parts,
)
from spanlens.cluster import repartition_if_large, estimate_num_partitions
from spanlens.functions.cycles import (
    DURATION,
    HAS_THREAD,
    IS_FINISHED,
    share_of_elapsed,
)
from spanlens.functions.names import template
from spanlens.functions.sql import columns, sums
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import (
    position,
    with_running_aggregates,
    sort,
    running_sum,
)
from spanlens.operators.skew import SkewProfile, measure_skew
from spanlens.schemas import CAPTURE_KEYS, THREAD_KEYS
from spanlens.workspace import materialise_if_large, materialise_sized

TOTALS_COLUMNS = ("time", "fullname")
INSTANCE_COLUMNS = ("num_inst", "name", "thread", "num_parts", "min_depth", "max_depth")
PROFILE_COLUMNS = ("excl", "incl", *INSTANCE_COLUMNS)


def elapsed(zones: DataFrame) -> DataFrame:
    """Return the cycles from each capture's first start to its last end, including idle gaps."""
    return zones.groupBy("capture_id").agg(
        *columns(elapsed_tsc="max(end_tsc) - min(start_tsc)")
    )


def totals_by_id(zones: DataFrame, by_depth: bool = False) -> DataFrame:
    """Return the zone count, inclusive cycles and maximum duration of each name id, optionally per depth."""
    keys = ["capture_id", "fullname_id", *(["depth"] if by_depth else [])]
    measures = columns(
        n_zones="count(*)", total_tsc=f"sum({DURATION})", max_tsc=f"max({DURATION})"
    )
    return zones.groupBy(*keys).agg(*measures)


def totals_by_id_and_depth(zones: DataFrame) -> DataFrame:
    """Sum the inclusive cycles of each name id both overall and per depth. ``by_depth`` flags the per-depth rows."""
    id_keys = ["capture_id", "fullname_id"]
    return (
        zones.selectExpr(*id_keys, "depth", f"{DURATION} AS tsc")
        .groupingSets([id_keys, [*id_keys, "depth"]], *id_keys, "depth")
        .agg(*columns(by_depth="grouping(depth) = 0", total_tsc="sum(tsc)"))
        .select(*id_keys, "by_depth", "depth", "total_tsc")
    )


def totals_by_name(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Aggregate ``totals_by_id`` by name, dropping unknown ids. Ids with null text form a single group."""
    per_name = join_known_names(totals_by_id(zones), texts).groupBy(
        "capture_id", "name"
    )
    return per_name.agg(*sums("n_zones", "total_tsc"), *columns(max_tsc="max(max_tsc)"))


def totals(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Sum each name's raw inclusive cycles over all threads and depths. Recursive calls count at every level."""
    return totals_by_name(zones, texts).selectExpr(
        "capture_id", "total_tsc AS time", "name AS fullname"
    )


def template_totals(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Return totals and the most expensive name per template. Names differing only in numbers share a template."""
    return (
        totals_by_name(zones, texts)
        .filter("name IS NOT NULL")
        .groupBy("capture_id", template("name").alias("template"))
        .agg(
            *columns(
                n_zones="sum(n_zones)",
                n_names="count(*)",
                total_tsc="sum(total_tsc)",
                top_name="min(struct(total_tsc IS NULL, -total_tsc, name)).name",
            )
        )
    )


def profile(zones: DataFrame, texts: DataFrame, by_depth: bool = False) -> DataFrame:
    """Compute exclusive and inclusive time per name, in parts per 100,000 of the capture's elapsed time.

    ``excl`` is ``incl`` minus the time of direct children. Neither is clamped: threads and recursion can push them
    past 100,000, and overlapping children can make ``excl`` negative. Zones without a dictionary entry get no row but
    still count as children and toward the elapsed time. ``by_depth`` reports each recursion level separately. The
    other columns are those of ``compute_instance_stats``.
    """
    share_cols = {
        "excl": share_of_elapsed("self_tsc"),
        "incl": share_of_elapsed("incl_tsc"),
    }
    partials = _partial_profile_aggregates(
        zones, by_depth, incl_tsc=INCL_TSC, self_tsc=SELF_TSC
    )
    with_elapsed = lookup_join(
        _merge_partials_by_name(partials, texts, by_depth, ["incl_tsc", "self_tsc"]),
        partials.elapsed,
        CAPTURE_KEYS,
    )
    return with_elapsed.withColumns(share_cols).select("capture_id", *PROFILE_COLUMNS)


def compute_instance_stats(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each name's distinct start count, lowest thread id, sum of max(1, children) and depth range."""
    partials = _partial_profile_aggregates(zones)
    return materialise_if_large(
        _merge_partials_by_name(partials, texts).select(
            "capture_id", *INSTANCE_COLUMNS
        ),
        partials.n_rows,
    )


def self_time_by_name(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the count, inclusive cycles and self cycles of finished zones for each non-null name."""
    per_id = nesting.partial_self_times_with_size(
        zones.filter(IS_FINISHED), ["fullname_id"]
    )
    return nesting.merge_self_times(
        named(per_id.rows, texts, per_id.n_rows), ["name"], per_id.n_rows
    )


def compute_time_shares(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute ``name``, ``excl`` and ``incl`` as in ``profile``, without the cost of its other columns."""
    partials = aggregate_zones_in_parts(
        partition_zones(zones, ["fullname_id"]),
        ["fullname_id"],
        incl_tsc=INCL_TSC,
        self_tsc=SELF_TSC,
    )
    with_names = repartition_if_large(
        join_known_names(partials.rows, texts, partials.n_rows),
        ["capture_id", "name"],
        partials.n_rows,
    )
    per_name = with_names.groupBy("capture_id", "name").agg(
        *sums("incl_tsc", "self_tsc")
    )
    share_cols = {
        "excl": share_of_elapsed("self_tsc"),
        "incl": share_of_elapsed("incl_tsc"),
    }
    return (
        lookup_join(per_name, partials.elapsed, CAPTURE_KEYS)
        .withColumns(share_cols)
        .select("capture_id", "name", *share_cols)
    )


def thread_profile(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Rank each thread's names by self time, with a running total that shows how concentrated the load is."""
    per_id = nesting.partial_self_times_with_size(
        zones.filter(f"{IS_FINISHED} AND {HAS_THREAD}"), ["thread_id", "fullname_id"]
    )
    per_name = nesting.merge_self_times(
        named(per_id.rows, texts, per_id.n_rows), ["thread_id", "name"], per_id.n_rows
    )
    running_aggs = {"position": position(), "running_self_tsc": running_sum("self_tsc")}

    def rank_names(df: DataFrame, skew: SkewProfile) -> DataFrame:
        return with_running_aggregates(
            skew.colocate(df),
            THREAD_KEYS,
            [desc("self_tsc"), "name"],
            skew,
            **running_aggs,
        )

    skew = measure_skew(texts, CAPTURE_KEYS, n_rows=max(per_id.n_rows, texts.count()))
    return skew.apart(rank_names, skew.computed_once(per_name))


def order_by_cost_desc(
    report: DataFrame, measure: str, *tie_breakers: str, n_rows: int = 0
) -> DataFrame:
    """Sort a report of about ``n_rows`` rows by capture, then by ``measure`` descending with nulls last."""
    return sort(report, ["capture_id", desc_nulls_last(measure), *tie_breakers], n_rows)


def _partial_profile_aggregates(
    zones: DataFrame, by_depth: bool = False, **cycle_measures: str
) -> PartialAggregates:
    """Compute partial aggregates per name id for ``compute_instance_stats``, plus any ``cycle_measures``, in one pass.

    Distinct starts are counted per name, but names are not resolved yet. A start that is unique within its capture
    counts once regardless of name, so only a ``shared_start`` has to be kept as a grouping key. The start of a zone
    that spans multiple slices is kept too, because its rows must match in all slices to be recognised as one parent.
    """
    start_window = "OVER (PARTITION BY capture_id, slice ORDER BY start_tsc)"
    is_shared = f"copies > 1 OR is_cut OR start_tsc IN (lag(start_tsc) {start_window}, lead(start_tsc) {start_window})"
    partitioned = partition_zones(zones, ["fullname_id"])
    return aggregate_zones_in_parts(
        partitioned.withColumn(
            "shared_start", expr(f"if({is_shared}, start_tsc, NULL)")
        ),
        ["fullname_id", "shared_start", *(["depth"] if by_depth else [])],
        **cycle_measures,
        num_parts="sum(n_calls + n_childless)",
        lone_starts="sum(if(start_tsc IS NOT NULL AND shared_start IS NULL, n_zones, 0))",
        thread="min(thread_id)",
        min_depth="min(depth)",
        max_depth="max(depth)",
    )


def _merge_partials_by_name(
    partials: PartialAggregates,
    texts: DataFrame,
    by_depth: bool = False,
    cycle_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge partials by name. Shared starts per name are unbounded, so they are counted per hash bucket first."""
    depth_keys = ["depth"] if by_depth else []
    keys = ["capture_id", "name", *depth_keys]
    measures = [
        *sums(*cycle_cols, "num_parts"),
        *columns(
            thread="min(thread)", min_depth="min(min_depth)", max_depth="max(max_depth)"
        ),
    ]
    n_buckets = max(estimate_num_partitions(texts.sparkSession, partials.n_rows), 1)
    bucketed = (
        _join_names_to_partials(partials, texts)
        .dropna(subset=depth_keys)
        .withColumn("lot", pmod(F.hash("shared_start"), n_buckets))
    )
    per_bucket = (
        repartition_if_large(bucketed, [*keys, "lot"], partials.n_rows)
        .groupBy(*keys, "lot")
        .agg(
            *measures,
            *columns(num_inst="sum(lone_starts) + count(DISTINCT shared_start)"),
        )
    )
    return (
        repartition_if_large(per_bucket, keys, partials.n_rows)
        .groupBy(*keys)
        .agg(*measures, *sums("num_inst"))
    )


def _join_names_to_partials(partials: PartialAggregates, texts: DataFrame) -> DataFrame:
    """Apply ``join_known_names``. Hot ids with many shared starts use a separate join, which Spark can split."""
    shared_starts = partials.swept.filter("shared_start IS NOT NULL")
    skew = measure_skew(
        shared_starts, ["capture_id", "fullname_id"], n_rows=partials.n_rows
    )
    joined = (
        materialise_sized(partials.joined, partials.n_rows)
        if skew.hot
        else partials.joined
    )
    regular_rows, hot_rows = skew.split(partials.settled.union(joined))
    with_names = join_known_names(regular_rows, texts, partials.n_rows)
    return (
        with_names
        if hot_rows is None
        else with_names.union(join_known_names(hot_rows, texts))
    )
