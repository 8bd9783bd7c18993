"""Call stack reconstruction for flame graphs and subtree profiles.

A *node* is a distinct, complete zone with a non-negative duration. To form a tree, each node is assigned at most one
parent: among the nodes one level up that contain it, the one with the latest start, with ties broken by earliest end
and then smallest name id. A node without a parent is a root, regardless of its depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    col,
    desc,
    expr,
    reverse,
)

from spanlens.analysis.dictionary import join_known_names, with_decoded_text
from spanlens.analysis.tally import (
    LEVEL_KEYS,
    LEVEL_WINDOW_SPEC,
    partition_zones,
    explode_parent_child_roles,
)
from spanlens.functions.cycles import DURATION, IS_COMPLETE, HAS_NON_NEGATIVE_DURATION
from spanlens.functions.sql import columns, sums
from spanlens.operators.chains import follow_chains
from spanlens.operators.forests import merge_equal_paths
from spanlens.operators.intervals import containment_join, grid_flag
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import top_per_group
from spanlens.schemas import BOUND_COLUMNS, SPAN_KEYS, THREAD_KEYS
from spanlens.workspace import materialise


def build_call_stacks(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each node's ``duration_tsc`` and its call stack as ``names``, ordered from the node to its root.

    Most links are leaves, so they skip the ancestor traversal and are joined to their parent's stack afterwards.
    """
    links = build_parent_links(zones, texts)
    is_non_root_leaf = "is_leaf AND next IS NOT NULL"
    branches = follow_chains(links.filter(f"NOT ({is_non_root_leaf})"))
    leaves = links.filter(is_non_root_leaf).join(
        branches.selectExpr("node AS next", "trail AS callers"), "next"
    )
    stacks = branches.selectExpr("capture_id", "durations", "trail AS names").union(
        leaves.selectExpr("capture_id", "durations", "concat(trail, callers)")
    )
    return stacks.selectExpr(
        "capture_id", "explode(durations) AS duration_tsc", "names"
    )


def call_paths(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Sum inclusive and self cycles per folded stack (root first, semicolon-separated, ``?`` for unknown names)."""
    contributions = _self_time_contributions(
        build_call_stacks(zones, texts)
    ).withColumn("stack", array_join(reverse("names"), ";", "?"))
    return contributions.groupBy("capture_id", "stack").agg(
        *sums("n_nodes", "incl_tsc", "self_tsc")
    )


def compute_subtree_profile(
    zones: DataFrame, texts: DataFrame, focus: str
) -> DataFrame:
    """Sum self cycles per name over the subtrees rooted at ``focus``, counting each node once even under recursion.

    ``max_distance`` is the maximum number of calls between a node and its nearest focus node.
    """
    # Prune zones above each thread's outermost focus zone; they cannot affect the parent links below it.
    focus_zones = join_known_names(zones, texts.filter(col("content") == focus))
    focus_depths = materialise(
        focus_zones.groupBy(*THREAD_KEYS).agg(*columns(focus_depth="min(depth)"))
    )
    pruned_zones = (
        lookup_join(zones, focus_depths, THREAD_KEYS)
        .filter("depth >= focus_depth")
        .select(*SPAN_KEYS, "fullname_id")
    )
    return (
        _self_time_contributions(build_call_stacks(materialise(pruned_zones), texts))
        .withColumn("distance", array_position("names", focus) - 1)
        .filter("distance >= 0")
        .groupBy("capture_id", *columns(name="names[0]"))
        .agg(*sums("n_nodes", "self_tsc"), *columns(max_distance="int(max(distance))"))
    )


def build_parent_links(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``node`` id with its parent's id as ``next`` and its own name as a one-element ``trail``.

    Nodes found to share a stack within one task are merged into a single link that holds all their ``durations``.

    If the most recently started node one level up contains a child, it is that child's parent. A containment join is
    only needed for children where this check fails but an earlier node ends late enough to contain them.
    """
    # Give nodes with an unresolved parent a unique key so that they are never merged.
    keyed_nodes = _sweep_for_parents(_build_nodes(zones)).withColumn(
        "orphan", expr("if(grids IS NULL, NULL, node)")
    )
    merged = merge_equal_paths(
        keyed_nodes, ["capture_id", "fullname_id", "orphan"], "durations", "is_child"
    )
    nodes = materialise(
        with_decoded_text(merged.drop("orphan"), texts, "fullname_id", "name")
    )
    # A replica (``is_guest``) gets its own id in the slice it was copied to, but links must use the original's id.
    original_node_id = "max(if(is_guest, NULL, node)) OVER (PARTITION BY capture_id, thread_id, level, low, high, name_id)"
    candidates = (
        nodes.filter("NOT is_child")
        .withColumnsRenamed(
            {"start_tsc": "low", "end_tsc": "high", "fullname_id": "name_id"}
        )
        .select(*LEVEL_KEYS, "low", "high", "name_id", *columns(next=original_node_id))
    )
    unresolved = nodes.filter("grids IS NOT NULL").drop("next")
    pairs = containment_join(
        candidates, unresolved, LEVEL_KEYS, ("low", "high"), BOUND_COLUMNS, "grids"
    )
    resolved = top_per_group(
        pairs, ["node"], [desc("low"), "high", asc_nulls_last("name_id")], 1
    )
    link_columns = [
        "node",
        "next",
        "is_leaf",
        "capture_id",
        "durations",
        "array(name) AS trail",
    ]
    return (
        nodes.filter("is_child AND grids IS NULL")
        .selectExpr(*link_columns)
        .union(materialise(resolved.selectExpr(*link_columns)))
    )


def _build_nodes(zones: DataFrame) -> DataFrame:
    """Partition and deduplicate the valid zones, and assign each a unique ``node`` id."""
    partitioned = partition_zones(
        zones.filter(f"{IS_COMPLETE} AND {HAS_NON_NEGATIVE_DURATION}"), ["fullname_id"]
    )
    dedup_key = "start_tsc, depth, end_tsc, fullname_id"
    next_key = f"lead(struct({dedup_key})) OVER (PARTITION BY capture_id, thread_id, slice ORDER BY {dedup_key})"
    # The window sorts the nodes into a total order, so their ids are deterministic across task retries.
    return (
        partitioned.select("*", *columns(following=next_key))
        .filter(f"following IS DISTINCT FROM struct({dedup_key})")
        .select(*partitioned.columns, *columns(node="monotonically_increasing_id()"))
    )


def _sweep_for_parents(nodes: DataFrame) -> DataFrame:
    """Resolve parents with a sweep line.

    Every node gets a child row, with its parent as ``next`` or, if unresolved, the ``grids`` to search. Overlapping
    nodes also get a candidate parent row.
    """
    window_spec = f"{LEVEL_WINDOW_SPEC}, end_tsc DESC, fullname_id DESC NULLS FIRST"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    parent_columns = columns(
        latest=f"last(if(is_child, NULL, struct(node, end_tsc, is_guest))) IGNORE NULLS {running_window}",
        furthest_end=f"max(if(is_child, NULL, end_tsc)) {running_window}",
        all_grids=f"bit_or(if(is_child, NULL, {grid_flag(*BOUND_COLUMNS)})) {running_window}",
        next_start=f"lead(if(is_child, NULL, start_tsc)) IGNORE NULLS OVER ({window_spec})",
    )
    latest_is_parent = "end_tsc <= latest.end_tsc AND NOT latest.is_guest"
    needs_join = f"if(is_child, end_tsc <= furthest_end AND NOT ({latest_is_parent}), is_cut OR end_tsc >= next_start)"
    # Only the containment join needs these columns; nulling them elsewhere keeps the materialised table small.
    join_columns = {
        column: f"if(is_left_over, {column}, NULL)"
        for column in (*LEVEL_KEYS[1:], *BOUND_COLUMNS)
    }
    return (
        explode_parent_child_roles(nodes)
        .select("*", *parent_columns)
        .withColumn("is_left_over", expr(needs_join))
        .filter("is_child OR is_left_over")
        .select(
            *["capture_id", "node", "fullname_id", "is_child", "is_guest"],
            *columns(
                next=f"if({latest_is_parent}, latest.node, NULL)",
                grids="if(is_child AND is_left_over, all_grids, NULL)",
                durations=DURATION,
                **join_columns,
            ),
        )
    )


def _self_time_contributions(node_stacks: DataFrame) -> DataFrame:
    """Emit rows that add each node's duration to its own stack and subtract it from its parent's self time."""
    contributions = """
        stack(
            2,
            names, 1L, duration_tsc, duration_tsc,
            slice(names, 2, size(names)), 0L, 0L, -duration_tsc
        ) AS (names, n_nodes, incl_tsc, self_tsc)
    """
    return node_stacks.selectExpr("capture_id", contributions).filter("size(names) > 0")
