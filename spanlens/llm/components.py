"""Distributed connected components, using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from spanlens.functions.sql import columns
from spanlens.llm.batches import Batches, Columns, map_partitions, numbers
from spanlens.llm.corpus import settle
from spanlens.operators.joins import lookup_join

LINK_SCHEMA = "node long, parent long"

# Number of links a task contracts at once, using about 100 MB of memory.
LINKS_PER_TASK = 1_000_000


def find_component_roots(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``root`` (smallest node of the connected component) for every non-root ``node``.

    ``links`` has ``LINK_SCHEMA`` and should be materialised. Each link points from a node to a smaller parent. Each
    iteration partitions the links by node to union that node's parents, then points every link at its grandparent,
    halving all path lengths. Links are never partitioned by parent, so even the largest component spans many tasks.
    """
    n_links = links.count()
    while True:
        partitioned = links.repartition(n_links // links_per_task + 1, "node")
        stars = settle(
            map_partitions(partitioned, _contract_links, LINK_SCHEMA), n_links
        )
        # Converged once the graph is a star forest: every non-root node has exactly one parent and no children.
        endpoints_by_node = stars.selectExpr(
            "stack(2, node, 1, parent, 0) AS (node, is_child)"
        ).groupBy("node")
        degrees = endpoints_by_node.agg(
            *columns(n_parents="sum(is_child)", n_links="count(*)")
        )
        n_links, n_unconverged = degrees.selectExpr(
            "sum(n_parents)", "count_if(n_parents > 0 AND n_links > 1)"
        ).first()
        if not n_unconverged:
            return stars.withColumnRenamed("parent", "root")
        grandparents = stars.groupBy(*columns(parent="node")).agg(
            *columns(above="min(parent)")
        )
        links = lookup_join(stars, grandparents, ["parent"], "left").selectExpr(
            "node", "coalesce(above, parent) AS parent"
        )


def union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``parents`` maps every element to the minimum of its set."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def parents_to_links(nodes: np.ndarray, parents: np.ndarray) -> Columns:
    """Convert disjoint sets over the sorted ``nodes`` to ``LINK_SCHEMA`` columns, with one link per non-root node."""
    is_child = parents != np.arange(len(nodes))
    return {"node": nodes[is_child], "parent": nodes[parents[is_child]]}


def _contract_links(batches: Batches) -> Iterator[Columns]:
    if endpoints := [
        [numbers(batch["node"]), numbers(batch["parent"])] for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield parents_to_links(
            nodes, union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        )
