"""Tests that the generic operators match brute-force reference implementations."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from spanlens.operators import copies, intervals, neighbours, ordered
from spanlens.operators.chains import follow_chains
from spanlens.operators.graphs import shortest_hops, strong_components
from spanlens.operators.neighbours import nearest_neighbours
from spanlens.operators.skew import measure_skew
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows

# Integers at and around powers of two, to exercise cell boundaries and changes in grid level.
BOUNDARY_INTS = st.builds(
    lambda bits, offset: (1 << bits) + offset,
    st.sampled_from([0, 4, 12, 28, 36, 60]),
    st.integers(-2, 2),
)
INTERVALS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, None]),
        st.one_of(BOUNDARY_INTS, BOUNDARY_INTS.map(lambda n: -n)),
        BOUNDARY_INTS,
    ),
    min_size=30,
    max_size=60,
)


def expected_containment_pairs(outer: list[tuple], inner: list[tuple]) -> list[tuple]:
    non_null = [[row for row in side if None not in row] for side in (outer, inner)]
    return [
        (*o, *i[1:])
        for o in non_null[0]
        for i in non_null[1]
        if o[0] == i[0] and o[1] <= i[1] and i[2] <= o[2]
    ]


def run_containment_join(spark, outer: list[tuple], inner: list[tuple]):
    input_dfs = make_df(spark, "k int, a bigint, b bigint", outer), make_df(
        spark, "k int, c bigint, d bigint", inner
    )
    return intervals.containment_join(*input_dfs, ["k"], ("a", "b"), ("c", "d")).select(
        "k", "a", "b", "c", "d"
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(INTERVALS, INTERVALS)
def test_containment_join_matches_naive_range_join(spark, outer, inner):
    outer = [(key, start, start + length) for key, start, length in outer] + [
        (1, None, 5),
        (1, 5, None),
    ]
    inner = [(key, start, start + abs(length)) for key, start, length in inner] + [
        (1, None, 5),
        (1, 5, None),
    ]
    assert_same_rows(
        run_containment_join(spark, outer, inner),
        expected_containment_pairs(outer, inner),
    )


def test_containment_join_keeps_all_pairs_when_one_interval_contains_most_rows(spark):
    outer = [(1, -5, 10**6), (1, 40, 90)]
    inner = [(1, 10 * n, 10 * n + 5) for n in range(10_000)]
    assert_same_rows(
        run_containment_join(spark, outer, inner),
        expected_containment_pairs(outer, inner),
    )


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed rows: most have a null key, and about half of those are duplicates of one row."""
    rng = Random(1)
    random_rows = [
        (rng.choice([None, None, None, 1, 2]), rng.randrange(-50, 50))
        for _ in range(500)
    ]
    return [(None, 7)] * 300 + random_rows


def group_values_by_key(rows: list[tuple]) -> dict:
    return {
        key: sorted(value for _, value in group)
        for key, group in groupby(sorted(rows, key=str), lambda r: r[0])
    }


@pytest.fixture
def table_and_skew(spark, lopsided, small_hot_groups):
    df = make_df(spark, "k int, v bigint", lopsided).repartition(8)
    skew = measure_skew(df, ["k"])
    assert len(skew.hot) == 1
    return df, skew


def test_running_aggregates_carry_across_slices(table_and_skew, lopsided):
    df, skew = table_and_skew
    aggregates = {
        "place": ordered.position(),
        "total": ordered.running_sum("v"),
        "before": ordered.max_before("v"),
    }
    expected = [
        (key, value, i + 1, total, values[i - 1] if i else None, len(values))
        for key, values in group_values_by_key(lopsided).items()
        for i, (value, total) in enumerate(zip(values, accumulate(values)))
    ]
    assert_same_rows(
        ordered.with_running_aggregates(
            df, ["k"], ["v"], skew, **aggregates, n=ordered.group_total()
        ),
        expected,
    )


def test_percentiles_and_medians_with_hot_key(table_and_skew, lopsided):
    df, skew = table_and_skew
    groups = group_values_by_key(lopsided)

    def exact_percentile(key: int | None, percent: int) -> int:
        return groups[key][-(-len(groups[key]) * percent // 100) - 1]

    percentiles_df = ordered.percentiles(df, ["k"], "v", skew, low=1, high=95).drop(
        "mean"
    )
    assert_same_rows(
        percentiles_df,
        [
            (key, len(values), exact_percentile(key, 1), exact_percentile(key, 95))
            for key, values in groups.items()
        ],
    )
    medians_df = ordered.with_median(df, ["k"], "v", skew, "median")
    assert_same_rows(
        medians_df,
        [
            (key, value, len(groups[key]), exact_percentile(key, 50))
            for key, value in lopsided
        ],
    )


def test_rank_table_ranks_globally_across_partitions(spark, lopsided, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 13,
        }
    )
    df = make_df(spark, "k int, v bigint", lopsided).select("v").repartition(8)
    descending = sorted((value for _, value in lopsided), reverse=True)
    assert_same_rows(
        ordered.rank_table(df, [desc("v")]),
        zip(descending, range(1, len(lopsided) + 1)),
    )


def test_repeat_rows_explodes_large_counts_in_chunks(spark):
    counts = {
        "once": 1,
        "full": copies.COPIES_PER_CHUNK,
        "many": 3 * copies.COPIES_PER_CHUNK + 1,
    }
    repeated_df = copies.repeat_rows(
        make_df(spark, "label string, n bigint", counts.items()), "n"
    )
    assert Counter(label for (label,) in collect_rows(repeated_df)) == counts


def test_follow_chains_returns_full_path_to_root(spark):
    links = [(n, n - 1 if n else None, [n]) for n in range(11)] + [
        (20, None, [20]),
        (21, 1, [21]),
    ]
    paths_df = follow_chains(
        make_df(spark, "node int, next int, trail array<int>", links)
    )
    assert_same_rows(
        paths_df,
        [(n, list(range(n, -1, -1))) for n in range(11)]
        + [(20, [20]), (21, [21, 1, 0])],
    )


@pytest.fixture(scope="module")
def edges():
    """Return the edges of two random graphs and of a third with three chained cycles that lead to a sink node."""
    rng = Random(3)
    random_edges = {
        (graph, rng.randrange(14), rng.randrange(14))
        for graph in (1, 2)
        for _ in range(20)
    }
    chained_cycles = [
        (0, 1),
        (1, 0),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 3),
        (5, 6),
        (6, 6),
        (6, 7),
    ]
    return sorted(random_edges) + [(3, *edge) for edge in chained_cycles]


def compute_shortest_distances(edges: list[tuple]) -> dict[tuple, int]:
    distances, frontier, hops = {}, set(edges), 1
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            (g, a, d) for g, a, b in frontier for h, c, d in edges if (g, b) == (h, c)
        } - set(distances)
        hops += 1
    return distances


def test_shortest_hops(spark, edges):
    actual = shortest_hops(
        make_df(spark, "g int, source int, target int", edges), ["g"]
    )
    assert_same_rows(
        actual,
        [(*pair, hops) for pair, hops in compute_shortest_distances(edges).items()],
    )


def test_strong_components_group_mutually_reachable_nodes(spark, edges):
    reachable = compute_shortest_distances(edges)
    cycle_nodes = [(g, a) for g, a, b in reachable if a == b]
    expected = [
        (
            g,
            a,
            min(
                b
                for b in range(14)
                if (g, a, b) in reachable and (g, b, a) in reachable
            ),
        )
        for g, a in cycle_nodes
    ]
    edges_df = make_df(spark, "g int, source int, target int", edges)
    assert_same_rows(strong_components(edges_df, ["g"]), expected)


def test_nearest_neighbours_handles_clusters_duplicates_and_outliers(spark):
    rng = np.random.default_rng(5)
    clustered = rng.random((6, 24))[rng.integers(6, size=1400)] + 0.1 * rng.random(
        (1400, 24)
    )
    vectors = np.vstack([clustered, np.repeat(clustered[:1], 700, axis=0), np.eye(24)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sparse_rows = [
        (i, vector.nonzero()[0].tolist(), vector[vector != 0].tolist())
        for i, vector in enumerate(vectors)
    ]
    points_df = make_df(
        spark, "id bigint, axes array<int>, weights array<double>", sparse_rows
    )
    actual = collect_rows(nearest_neighbours(points_df, 5, cell_size=128))

    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -1)
    fifth_best = np.sort(similarity, axis=1)[:, -5]
    assert Counter(
        query for query, neighbour in set(actual) if query != neighbour
    ) == dict.fromkeys(range(len(vectors)), 5)
    assert (
        np.mean(
            [
                similarity[query, neighbour] >= fifth_best[query] - 1e-9
                for query, neighbour in actual
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "n_axes, n_used, least_weight",
    [(40, 4, 0.5), (1500, 100, 0.9), (5, 4, -1)],
    ids=["crowded axes", "no heavy axis", "signed weights"],
)
def test_nearest_neighbours_returns_exact_top_k(
    spark, monkeypatch, n_axes, n_used, least_weight
):
    monkeypatch.setattr(neighbours, "POINTS_PER_SHARD", 200)
    rng, vectors = np.random.default_rng(6), np.zeros((600, n_axes))
    for vector in vectors:
        vector[rng.choice(n_axes, n_used, replace=False)] = rng.uniform(
            least_weight, 1, n_used
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sparse_rows = [
        (i, vector.nonzero()[0].tolist(), vector[vector != 0].tolist())
        for i, vector in enumerate(vectors)
    ]
    points_df = make_df(
        spark, "id bigint, axes array<int>, weights array<double>", sparse_rows
    )
    actual = np.array(
        sorted(set(collect_rows(nearest_neighbours(points_df, 5, cell_size=32))))
    )

    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    assert np.sort(similarity[tuple(actual.T)].reshape(-1, 5)) == pytest.approx(
        np.sort(similarity)[:, -5:], abs=1e-9
    )
