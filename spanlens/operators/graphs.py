"""Reachability and cycle detection across many directed graphs.

Edges are distinct, non-null rows of the graph's ``keys``, a ``source`` and a ``target``. Small graphs are shuffled once
and searched within a single task. Large graphs are distributed across tasks, which requires joins in every iteration.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from spanlens.cluster import spread
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.shipping import distribute_library
from spanlens.workspace import materialise

# Graphs with at most this many edges are searched in a single task, avoiding iterative joins.
SMALL_GRAPH_EDGES = 2_000

Edges = Iterable[tuple[Hashable, Hashable]]


def shortest_hops(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum ``hops`` for each ``source`` and ``target`` connected by a path of one or more edges.

    ``edges`` is read several times, so pass a materialised DataFrame.
    """
    small_edges, large_edges = _split_by_graph_size(edges, keys)
    paths = _search_each_graph(
        small_edges, keys, _bfs_shortest_paths, "source", "target", "1 AS hops"
    )
    return (
        paths
        if large_edges is None
        else paths.unionByName(_hops_by_doubling(large_edges, keys))
    )


def strong_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` on a cycle with ``component``, the smallest node in its strongly connected component."""
    small_edges, large_edges = _split_by_graph_size(edges, keys)
    members = _search_each_graph(
        small_edges,
        keys,
        _find_component_members,
        "source AS node",
        "source AS component",
    )
    return (
        members
        if large_edges is None
        else members.unionByName(_components_by_peeling(large_edges, keys))
    )


def _split_by_graph_size(
    edges: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of small graphs, partitioned by graph, and the edges of large graphs, if any."""
    if not keys:
        return edges.limit(0), edges
    small_edges, large_edges = edges, None
    large_graphs = materialise(
        edges.groupBy(*keys).count().where(f"count > {SMALL_GRAPH_EDGES}")
    )
    if not large_graphs.isEmpty():
        small_edges = lookup_join(edges, large_graphs, keys, "left_anti")
        large_edges = materialise(lookup_join(edges, large_graphs, keys, "left_semi"))
    return spread(small_edges, keys, edges.count()), large_edges


def _search_each_graph(
    edges: DataFrame,
    keys: Sequence[str],
    search: Callable[[Edges], Iterator[tuple]],
    *like: str,
) -> DataFrame:
    """Run ``search`` on each graph and return its results with the graph's ``keys``.

    ``like`` holds SQL expressions over ``edges`` that define the names and types of the result columns.
    """
    distribute_library(edges.sparkSession)
    schema = edges.selectExpr(*keys, *like).schema
    arrow_schema = to_arrow_schema(schema)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs = (
            batch.slice(i, 1).to_pylist()[0].values()
            for batch in batches
            for i in range(len(batch))
        )
        results = (
            (*key, *row)
            for *key, sources, targets in graphs
            for row in search(zip(sources, targets))
        )
        while chunk := list(islice(results, 10_000)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    edge_lists = edges.groupBy(*keys).agg(
        *columns(edges="collect_list(struct(source, target))")
    )
    return edge_lists.select(*keys, "edges.source", "edges.target").mapInArrow(
        search_batches, schema
    )


def _bfs_shortest_paths(edges: Edges) -> Iterator[tuple[Hashable, Hashable, int]]:
    """Yield ``(source, target, hops)`` by running a breadth-first search from every source."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    for source, frontier in adjacency.items():
        visited, hops = set(), 1
        while frontier:
            yield from ((source, target, hops) for target in frontier)
            visited |= frontier
            frontier, hops = (
                set().union(*[adjacency.get(node, ()) for node in frontier]) - visited,
                hops + 1,
            )


def _find_component_members(edges: Edges) -> Iterator[tuple[Hashable, Hashable]]:
    reachable = defaultdict(set)
    for source, target, _ in _bfs_shortest_paths(edges):
        reachable[source].add(target)
    for node, descendants in reachable.items():
        if node in descendants:
            yield node, min(
                other for other in descendants if node in reachable.get(other, ())
            )


def _hops_by_doubling(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``shortest_hops`` for graphs of any size using path doubling.

    A shortest path of k+1 to 2k hops is a shortest path of exactly k hops followed by one of up to k. Each iteration
    therefore doubles the search radius and extends only the pairs on the frontier. ``edges`` is read in every iteration.
    """
    paths = edges.selectExpr(*keys, "source", "target", "1 AS hops")
    frontier, radius = paths, 1
    while not frontier.isEmpty():
        extensions = paths.selectExpr(
            *keys, "source AS via", "target", f"hops + {radius} AS hops"
        )
        new_paths = materialise(
            frontier.selectExpr(*keys, "source", "target AS via")
            .join(extensions, [*keys, "via"])
            .drop("via")
            .unionByName(paths)
            .groupBy(*keys, "source", "target")
            .agg(*columns(hops="min(hops)"))
            .where(f"hops > {radius}")
        )
        paths = paths.unionByName(new_paths)
        radius = 2 * radius
        frontier = new_paths.where(f"hops = {radius}")
    return paths


def _components_by_peeling(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``strong_components`` for graphs of any size by iteratively extracting components."""
    nodes_with_incoming = edges.selectExpr(*keys, "target AS source").distinct()
    nodes_with_outgoing = edges.selectExpr(*keys, "source AS target").distinct()
    trimmed_edges = lookup_join(
        lookup_join(edges, nodes_with_incoming, [*keys, "source"]),
        nodes_with_outgoing,
        [*keys, "target"],
    )
    members, remaining_edges = _peel_components(materialise(trimmed_edges), keys)
    while not remaining_edges.isEmpty():
        new_members, remaining_edges = _peel_components(remaining_edges, keys)
        members = members.unionByName(new_members)
    return members


def _peel_components(
    edges: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Extract some components in linear space; return their members and the edges that may belong to others.

    All nodes in a component share the same smallest descendant and smallest ancestor. When these are the same node,
    it becomes the component ID. An edge whose endpoints differ on either label cannot be part of a cycle.
    """
    bidirectional_edges = edges.selectExpr(
        *keys,
        "stack(2, true, source, target, false, target, source) AS (onward, node, via)",
    )
    labels_by_node = _label_min_reachable(
        bidirectional_edges, [*keys, "onward"]
    ).groupBy(*keys, "node")
    labels = labels_by_node.agg(
        *columns(
            ahead="min(if(onward, label, node))", behind="min(if(onward, node, label))"
        )
    )
    same_label_edges = materialise(
        edges.join(labels.withColumnRenamed("node", "source"), [*keys, "source"]).join(
            labels.withColumnRenamed("node", "target"),
            [*keys, "target", "ahead", "behind"],
        )
    )
    members = (
        same_label_edges.where("ahead = behind")
        .selectExpr(*keys, "source AS node", "ahead AS component")
        .distinct()
    )
    return members, same_label_edges.where("ahead != behind").select(
        *keys, "source", "target"
    )


def _label_min_reachable(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the smallest node reachable over ``node`` -> ``via`` edges, including itself."""
    labels = materialise(
        edges.groupBy(*keys, "node").agg(
            *columns(label="min(least(node, via))", changed="true")
        )
    )
    while not labels.where("changed").isEmpty():
        # Pointer jumping: a node also reaches its label, and this shortcut speeds up propagation along long paths.
        augmented_edges = edges.unionByName(
            labels.selectExpr(*keys, "node", "label AS via")
        )
        candidates = augmented_edges.join(
            labels.selectExpr(*keys, "node AS via", "label AS offer"), [*keys, "via"]
        )
        update_exprs = columns(
            label="least(min(label), min(offer))", changed="min(offer) < min(label)"
        )
        labels = materialise(
            candidates.unionByName(labels, allowMissingColumns=True)
            .groupBy(*keys, "node")
            .agg(*update_exprs)
        )
    return labels
