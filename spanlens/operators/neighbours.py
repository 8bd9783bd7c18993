"""Approximate and exact k-nearest-neighbour search over sparse unit vectors.

The approximate search builds a multi-level inverted-file index over all points. Each oversized cell samples some of its
points as pivots and assigns every point to its nearest few, until all cells are small enough to search. The number of
cells per point is capped, so the cost is linear in the number of points. Recall is then estimated by comparing a sample
against all points, and partitioning is repeated until the target recall is reached.

An exact search follows if requested, or if the target is not reached. A point's *bound* is the similarity of its
current k-th neighbour. Each axis has a posting list of the points that use it, sorted by weight and split into *tiles*;
a point probes every tile that could contain a better match. Tasks stay small, but the worst case compares all pairs.
"""

import logging
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit, xxhash64

from spanlens.cluster import get_shuffle_partitions
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join, union_all
from spanlens.operators.ordered import rank_table, top_per_group
from spanlens.shipping import distribute_library
from spanlens.workspace import materialise

log = logging.getLogger(__name__)

CELL_SIZE = 768
CELLS_PER_POINT = 6
MAX_PIVOTS = 256
POINTS_PER_SHARD = 4_096

# Recall is estimated after each partitioning round. This sample size is accurate to about one percent.
RECALL_SAMPLE_SIZE = 500
MAX_PARTITION_ROUNDS = 6

# Vectors are multiplied in dense blocks of this many axes.
AXES_PER_BLOCK = 1_024

# Tolerance applied to bounds so that floating-point error cannot exclude a neighbour.
_EPSILON = 1e-9

_POINT_COLUMNS = ["id", "axes", "weights"]
_ENTRIES_SQL = "inline(arrays_zip(axes, weights)) AS (axis, weight)"
_PAIRS_SCHEMA = "id bigint, neighbour_id bigint, similarity double"

# Number of pivots each point is assigned to at the first index levels; deeper levels use one.
OVERLAPS = (4, 3, 2)


def nearest_neighbours(
    points: DataFrame,
    k: int,
    seed: int = 0,
    cell_size: int = CELL_SIZE,
    least_recall: float = 1,
) -> DataFrame:
    """Return ``k`` nearest neighbours as ``neighbour_id`` for each point (``id``, ``axes``, ``weights``).

    ``least_recall`` is the approximate minimum fraction of results that are at least as similar as the true k-th
    neighbour. If it is 1, the search is exact, and ``seed`` and ``cell_size`` only affect tie-breaking.
    """
    distribute_library(points.sparkSession)
    # Only the first k + 1 copies of a vector are needed as candidates. The rest reuse the first copy's neighbours.
    hashed = points.withColumn("shape", xxhash64("axes", "weights"))
    candidates = materialise(top_per_group(hashed, ["shape"], ["id"], k + 1))
    top_k = _search_neighbours(
        candidates.select(_POINT_COLUMNS), k, seed, cell_size, least_recall
    )
    neighbours_by_hash = top_k.join(
        candidates.where("position = 1").select("id", "shape"), "id"
    ).select("shape", "neighbour_id")
    duplicate_neighbours = lookup_join(
        hashed.join(candidates, "id", "left_anti"), neighbours_by_hash, ["shape"]
    )
    return top_k.select("id", "neighbour_id").union(
        duplicate_neighbours.select("id", "neighbour_id")
    )


def _search_neighbours(
    points: DataFrame, k: int, seed: int, cell_size: int, least_recall: float
) -> DataFrame:
    # Start with fixed fallback neighbours, ranked last, so that points found only in small cells still get k results.
    fallback_ids = lit(
        [row.id for row in points.select("id").orderBy("id").limit(k + 1).collect()]
    )
    top_k = points.select(
        "id",
        explode(fallback_ids.cast("array<bigint>")).alias("neighbour_id"),
        lit(-np.inf),
    )
    n_points = points.count()
    is_approximate = n_points > cell_size and least_recall < 1
    ground_truth = _sample_exact_bounds(points, k, seed) if is_approximate else None
    for round_index in range(MAX_PARTITION_ROUNDS if is_approximate else 1):
        cells = _partition_into_cells(
            points, _assign_initial_cells(points, seed, round_index), cell_size
        )
        top_k = _keep_top_k(_search_cells(cells, k).union(top_k), k)
        if n_points <= cell_size or (
            is_approximate and _estimate_recall(top_k, ground_truth) >= least_recall
        ):
            return top_k
    log.info("searching the neighbours of %d points exactly", n_points)
    bounded_points = materialise(
        points.join(top_k.groupBy("id").agg(*columns(bound="min(similarity)")), "id")
    )
    return _keep_top_k(
        top_k.unionByName(
            _search_tiles(
                bounded_points, *_plan_visits(bounded_points, n_points, cell_size), k
            )
        ),
        k,
    )


def _sample_exact_bounds(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute the true k-th neighbour similarity for a sample of points, in one pass over all points."""
    sample = (
        points.orderBy(xxhash64("id", lit(seed)))
        .limit(RECALL_SAMPLE_SIZE)
        .toArrow()
        .to_pandas()
    )

    def search_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_top_k_pairs(sample, batch, k) for batch in batches if len(batch))

    repartitioned = points.repartition(
        get_shuffle_partitions(points.sparkSession), "id"
    )
    return (
        _keep_top_k(repartitioned.mapInPandas(search_batches, _PAIRS_SCHEMA), k)
        .groupBy("id")
        .agg(*columns(bound="min(similarity)"))
    )


def _estimate_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    recall = (
        neighbours.join(ground_truth, "id")
        .selectExpr(f"avg(int(similarity >= bound - {_EPSILON}))")
        .first()[0]
    )
    log.info("the measured recall of the neighbours is %.3f", recall)
    return recall


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.where("id != neighbour_id").groupBy("id", "neighbour_id")
    deduplicated = pairs.agg(*columns(similarity="max(similarity)"))
    return materialise(
        top_per_group(
            deduplicated, ["id"], [desc("similarity"), "neighbour_id"], k
        ).drop("position")
    )


def _build_probes(points: DataFrame) -> DataFrame:
    """Return the ``axis`` and weight range, ``low`` to ``high``, of each probe for a point.

    Any match that exceeds the point's ``bound`` falls in at least one of these ranges. Axes are selected by descending
    absolute weight until the residual norm is below the bound, since the remaining axes cannot contribute more than
    that norm. The ranges hold because two points' angles to an axis differ by at most the angle between the points.
    """
    entries = points.selectExpr("id", "bound", _ENTRIES_SQL)
    residual_norm = expr(
        "sqrt(sum(weight * weight) OVER (PARTITION BY id ORDER BY abs(weight), axis))"
    )
    probe_entries = entries.withColumn("rest", residual_norm).where(
        f"rest >= bound - {_EPSILON}"
    )
    angle = "acos(greatest(least(weight, 1), -1))"
    max_offset = f"acos(greatest(least(bound, 1) - {_EPSILON}, -1))"
    weight_range = columns(
        low=f"cos(least({angle} + {max_offset}, pi()))",
        high=f"cos(greatest({angle} - {max_offset}, 0))",
    )
    return probe_entries.select("id", "axis", *weight_range)


def _plan_visits(
    points: DataFrame, n_points: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of ``id`` and ``tile``: the members of each tile and the query points that probe it.

    Tiles with negative IDs together contain every point once. A point falls back to a full scan of these if that is
    cheaper, or if its bound is negative, in which case even points that share no axis with it can exceed the bound.
    """
    probes = materialise(_build_probes(points))
    entries = points.selectExpr("id", _ENTRIES_SQL)
    postings = rank_table(
        lookup_join(entries, probes.select("axis").distinct(), ["axis"]),
        ["axis", "weight", "id"],
    )
    members = materialise(
        postings.selectExpr(
            "id", "axis", "weight", f"(position - 1) div {tile_size:d} AS tile"
        )
    )
    tile_ranges = members.groupBy("axis", "tile").agg(
        *columns(lightest="min(weight)", heaviest="max(weight)")
    )
    matched_tiles = lookup_join(probes, tile_ranges, ["axis"]).where(
        f"heaviest >= low - {_EPSILON} AND lightest <= high + {_EPSILON}"
    )
    point_tiles = points.join(
        matched_tiles.groupBy("id").agg(*columns(tiles="collect_set(tile)")),
        "id",
        "left",
    )

    n_tiles = 1 + n_points // tile_size
    tiles_sql = (
        f"if(bound >= 0 AND size(tiles) < {n_tiles}, tiles, sequence(-{n_tiles}L, -1L))"
    )
    full_scan_members = points.selectExpr(
        "id", f"-1 - pmod(xxhash64(id), {n_tiles}) AS tile"
    )
    return members.select("id", "tile").union(full_scan_members), materialise(
        point_tiles.selectExpr("id", f"explode({tiles_sql}) tile")
    )


def _search_tiles(
    points: DataFrame, members: DataFrame, tile_probes: DataFrame, k: int
) -> DataFrame:
    """Return each query point's top ``k`` matches per tile, keeping only those above its bound.

    Query points are sharded, and each tile is replicated to all of its shards.
    """

    def search_tile(queries: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        queries = queries.sort_values("id")
        tile = tile.sort_values("id")
        query_ids = queries["id"].to_numpy()
        candidate_ids = tile["id"].to_numpy()
        bounds = queries["bound"].to_numpy()
        similarity = _dot_products(queries, tile)
        similarity[query_ids[:, None] == candidate_ids] = -np.inf
        improved_rows = np.flatnonzero(similarity.max(axis=1) > bounds)
        top_indices = np.argsort(-similarity[improved_rows], axis=1, kind="stable")[
            :, :k
        ]
        rows = np.repeat(improved_rows, top_indices.shape[1])
        top_indices = top_indices.ravel()
        matches = pd.DataFrame(
            {
                "id": query_ids[rows],
                "neighbour_id": candidate_ids[top_indices],
                "similarity": similarity[rows, top_indices],
            }
        )
        return matches[matches["similarity"] > bounds[rows]]

    shard_counts = tile_probes.groupBy("tile").agg(
        *columns(n_shards=f"1 + count(*) div {POINTS_PER_SHARD}")
    )
    shards = lookup_join(tile_probes, shard_counts, ["tile"]).selectExpr(
        "id", "tile", "pmod(xxhash64(id), n_shards) AS shard"
    )
    tile_points = lookup_join(members.distinct(), shard_counts, ["tile"]).join(
        points, "id"
    )
    replicated_tiles = tile_points.selectExpr(
        "tile AS visited",
        "explode(sequence(0L, n_shards - 1)) AS shard",
        *[f"{name} AS {name}" for name in _POINT_COLUMNS],
    )
    n_partitions = get_shuffle_partitions(points.sparkSession)
    grouped_queries = (
        shards.join(points, "id")
        .repartition(n_partitions, "tile", "shard")
        .groupBy("tile", "shard")
    )
    cogrouped = grouped_queries.cogroup(
        replicated_tiles.repartition(n_partitions, "visited", "shard").groupBy(
            "visited", "shard"
        )
    )
    return cogrouped.applyInPandas(search_tile, _PAIRS_SCHEMA)


def _assign_initial_cells(points: DataFrame, seed: int, round_index: int) -> DataFrame:
    """Return each ``id`` with its initial ``cell`` assignments for a partitioning round and its ``affinity`` to each.

    Very sparse, high-dimensional points share no axis with most pivots. Every second round therefore starts with one
    cell per axis and assigns each point to the axes where its absolute weight is largest.
    """
    if round_index % 2 == 0:
        return points.select(
            "id", *columns(cell=f"xxhash64({seed:d}, {round_index})", affinity="0D")
        )
    axes_by_weight = "sort_array(zip_with(weights, axes, (weight, axis) -> struct(abs(weight) AS affinity, axis)), false)"
    top_axes = points.selectExpr(
        "id", f"inline(slice({axes_by_weight}, 1, {CELLS_PER_POINT}))"
    )
    return top_axes.select(
        "id", *columns(cell=f"xxhash64({seed:d}, {round_index}, axis)"), "affinity"
    )


def _partition_into_cells(
    points: DataFrame, members: DataFrame, cell_size: int
) -> DataFrame:
    """Assign each point to its highest-affinity cells, splitting until no cell has more than ``cell_size`` points."""
    for overlap in chain(OVERLAPS, repeat(1)):
        oversized_cells = (
            members.groupBy("cell").count().where(f"count > {cell_size:d}")
        )
        if oversized_cells.isEmpty():
            return members.drop("affinity").join(points, "id")
        reassigned = _split_by_pivots(
            lookup_join(members, oversized_cells, ["cell"]).join(points, "id"),
            overlap,
            cell_size,
        )
        candidates = union_all(
            lookup_join(members, oversized_cells, ["cell"], "left_anti"), reassigned
        )
        members = materialise(
            top_per_group(
                candidates, ["id"], [desc("affinity"), "cell"], CELLS_PER_POINT
            )
        )
        members = members.drop("position")


def _split_by_pivots(points: DataFrame, overlap: int, cell_size: int) -> DataFrame:
    """Assign each point to its ``overlap`` nearest pivots. Cells are sharded, with pivots replicated to each shard."""

    def assign_to_pivots(shard: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if shard.empty:
            return shard[["id", "cell"]].assign(affinity=0.0)
        ids = shard["id"].to_numpy()
        cells = pivots["new_cell"].to_numpy()
        # Add jitter to break ties for points equidistant from all pivots, so that the cell still shrinks.
        jitter = (np.outer(ids | 1, cells) >> 40) * 1e-19
        similarity = _dot_products(shard, pivots) + jitter
        nearest = np.argsort(-similarity, axis=1)[:, :overlap]
        assignments = {
            "cell": cells[nearest].ravel(),
            "affinity": np.take_along_axis(similarity, nearest, 1).ravel(),
        }
        return pd.DataFrame({"id": np.repeat(ids, nearest.shape[1]), **assignments})

    n_shards = f"(1 + count div {POINTS_PER_SHARD})"
    n_partitions = get_shuffle_partitions(points.sparkSession)
    sampled = top_per_group(
        points.withColumn("new_cell", xxhash64("cell", "id")),
        ["cell"],
        ["new_cell"],
        MAX_PIVOTS,
    )
    pivots = sampled.where(
        f"position <= 1 + {3 * overlap} * count div {cell_size:d}"
    ).selectExpr(
        "cell AS old_cell",
        f"explode(sequence(0L, {n_shards} - 1)) AS shard",
        *["new_cell", "axes AS axes", "weights AS weights"],
    )
    shards = points.selectExpr(
        "cell", f"pmod(xxhash64(id), {n_shards}) AS shard", *_POINT_COLUMNS
    )
    grouped = shards.repartition(n_partitions, "cell", "shard").groupBy("cell", "shard")
    cogrouped = grouped.cogroup(
        pivots.repartition(n_partitions, "old_cell", "shard").groupBy(
            "old_cell", "shard"
        )
    )
    return cogrouped.applyInPandas(
        assign_to_pivots, "id bigint, cell bigint, affinity double"
    )


def _search_cells(cells: DataFrame, k: int) -> DataFrame:
    repartitioned = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    )
    return repartitioned.groupBy("cell").applyInPandas(
        lambda cell: _top_k_pairs(cell, cell, k), _PAIRS_SCHEMA
    )


def _top_k_pairs(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return the ``k`` most similar candidates for each query point, ranking self-matches last."""
    candidates = candidates.sort_values("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    similarity = _dot_products(queries, candidates)
    similarity[query_ids[:, None] == candidate_ids] = -np.inf
    top_indices = np.argpartition(-similarity, min(k, len(candidates)) - 1, axis=1)[
        :, :k
    ]
    matches = {
        "neighbour_id": candidate_ids[top_indices].ravel(),
        "similarity": np.take_along_axis(similarity, top_indices, 1).ravel(),
    }
    return pd.DataFrame({"id": np.repeat(query_ids, top_indices.shape[1]), **matches})


def _dot_products(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Compute pairwise dot products between ``left`` and ``right`` over their shared axes."""
    matrices = [_SparseEntries.of(points) for points in (left, right)]
    shared_axes = np.intersect1d(matrices[0].axes, matrices[1].axes)
    products = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_axes), AXES_PER_BLOCK):
        left_block, right_block = (
            matrix.dense(shared_axes[start : start + AXES_PER_BLOCK])
            for matrix in matrices
        )
        products += left_block @ right_block.T
    return products


class _SparseEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per point."""

    n_points: int
    rows: np.ndarray
    axes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, points: pd.DataFrame) -> Self:
        rows = np.repeat(np.arange(len(points)), points["axes"].map(len))
        return cls(
            len(points),
            rows,
            *(np.concatenate(points[name].to_numpy()) for name in ("axes", "weights")),
        )

    def dense(self, axes: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one row per point and one column per axis. ``axes`` must be sorted."""
        matrix = np.zeros((self.n_points, len(axes)))
        mask = np.isin(self.axes, axes)
        matrix[self.rows[mask], np.searchsorted(axes, self.axes[mask])] = self.weights[
            mask
        ]
        return matrix
