"""Queries on zone nesting, call trees and call graphs."""

from pyspark.sql import DataFrame, SparkSession

from spanlens.analysis import call_graph, call_tree, integrity, nesting
from spanlens.analysis.hot_path import find_hot_paths
from spanlens.jobs.derived_zones import repair_depths
from spanlens.sources.tables import Tables
from spanlens.workspace import new_staging_path


def zone_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone to its direct children.

    Captures do not record parent ids, so these pairs are the starting point for custom call tree analysis.
    """
    return nesting.join_children(Tables(spark, data_dir).zones)


def zone_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone with its self time, which excludes time spent in direct children.

    Use it to drill down from an expensive name in a profile to individual instances.
    """
    return nesting.compute_self_times(Tables(spark, data_dir).zones)


def nesting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, incomplete, inverted, orphaned, shared and overfull zones in each capture.

    Exclusive times assume valid nesting, so high counts mean that a capture's profile may be unreliable.
    """
    return integrity.nesting_audit(Tables(spark, data_dir).zones)


def depth_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the zones with depths recomputed from their intervals, and return the corrections.

    An incorrect depth prevents a zone from matching its parent. Profiles of the repaired copy avoid this error.
    """
    store = repair_depths(
        Tables(spark, data_dir).zones, new_staging_path(spark, "repaired-zones")
    )
    return store.read("corrections")


def call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return caller-callee name pairs with their call counts and durations.

    Use it to attribute the cost of a shared helper to its callers.
    """
    tables = Tables(spark, data_dir)
    return call_graph.compute_call_edges(tables.zones, tables.texts)


def call_graph_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names reachable from each name in the call graph, with the distance in calls.

    A reverse lookup gives the callers that would benefit from optimising a name.
    """
    tables = Tables(spark, data_dir)
    return call_graph.reach(tables.zones, tables.texts)


def recursion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of names that form cycles in the call graph.

    Their inclusive times are counted again at each recursion level and are not comparable with those of other names.
    """
    tables = Tables(spark, data_dir)
    return call_graph.find_recursion_groups(tables.zones, tables.texts)


def call_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return folded stacks with their inclusive and self cycles, for use in a flame graph."""
    tables = Tables(spark, data_dir)
    return call_tree.call_paths(tables.zones, tables.texts)


def subtree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the self-time profile of the call subtrees under "Think agents".

    This separates the cost of shared helpers within one feature from their cost elsewhere.
    """
    tables = Tables(spark, data_dir)
    return call_tree.compute_subtree_profile(
        tables.zones, tables.texts, focus="Think agents"
    )


def hot_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each thread's hot path by following the longest call at each level from its longest root zone.

    This is the quickest way to see where a thread's slowest top-level call spent its time.
    """
    tables = Tables(spark, data_dir)
    return find_hot_paths(tables.zones, tables.texts)
