"""Traverse linked lists in a logarithmic number of joins using pointer doubling.

Each row has a unique ``node``, and points to the row whose ``node`` equals its ``next``. A chain ends at a null
pointer; dangling pointers and cycles are not allowed. Each iteration doubles the distance that a pointer spans.
``links`` is read several times, so pass a materialised DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, concat, desc, sort_array, struct

from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import top_per_group
from spanlens.workspace import materialise

# Groups of up to this many rows are traversed within a single array, which avoids iterative joins.
SMALL_GROUP_LINKS = 2_000


def follow_chains(links: DataFrame) -> DataFrame:
    """Extend each row's ``trail`` array with the trails of all subsequent rows in its chain.

    Each iteration rewrites only the rows that have not yet reached the end of their chain.
    """
    all_links = links
    while not (pending := links.filter("next IS NOT NULL")).isEmpty():
        successors = all_links.selectExpr(
            "node AS next", "next AS _beyond", "trail AS _further"
        )
        updates = {"trail": concat("trail", "_further"), "next": col("_beyond")}
        links = materialise(
            pending.join(successors, "next").withColumns(updates).select(*links.columns)
        )
        all_links = all_links.filter("next IS NULL").union(links)
    return all_links.drop("next")


def trace_chain_from_last(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows on the chain starting at each group's largest ``node``. Pointers must lead to smaller nodes."""
    large_groups = materialise(
        links.groupBy(*keys).count().filter(f"count > {SMALL_GROUP_LINKS}")
    )
    if large_groups.isEmpty():
        return _walk_in_arrays(links, keys)
    small, large = (
        lookup_join(links, large_groups, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _walk_in_arrays(small, keys).unionByName(
        _walk_by_doubling(materialise(large), keys)
    )


def _walk_in_arrays(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    link = struct(
        "node", *[column for column in links.columns if column not in (*keys, "node")]
    )
    merge_expr = "(chain, link) -> if(link.node = chain[0].next, array_prepend(chain, link), chain)"
    collected = links.groupBy(*keys).agg(
        sort_array(collect_list(link), asc=False).alias("links")
    )
    return collected.selectExpr(
        *keys, f"inline(aggregate(links, array(links[0]), {merge_expr}))"
    )


def _walk_by_doubling(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Traverse by pointer doubling: given the first 2^k nodes and 2^k-step pointers, one join finds the next 2^k."""
    node_keys = [*keys, "node"]
    visited = top_per_group(links, keys, [desc("node")], 1).select(*node_keys)
    jumps = links.filter("next IS NOT NULL").select(*node_keys, "next")
    while not jumps.isEmpty():
        visited = materialise(
            visited.union(jumps.join(visited, node_keys).select(*keys, "next"))
        )
        successors = jumps.selectExpr(*keys, "node AS next", "next AS _beyond")
        jumps = materialise(
            jumps.join(successors, [*keys, "next"]).selectExpr(
                *node_keys, "_beyond AS next"
            )
        )
    return links.join(visited, node_keys)
