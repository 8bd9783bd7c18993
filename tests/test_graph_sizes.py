"""Tests that small graphs skip the iterative algorithms and that results do not depend on the size threshold."""

import pytest
from pyspark.sql import DataFrame

from spanlens.operators import graphs

# Graph 1 is a 3-cycle with an outgoing edge to a node that has a self-loop. Graph 2 is a 2-cycle.
EDGES = [(1, *edge) for edge in ("bc", "cé", "éb", "ca", "aa")] + [
    (2, *edge) for edge in ("xy", "yx")
]


@pytest.fixture
def edges(spark) -> DataFrame:
    return spark.createDataFrame(EDGES, "graph bigint, source string, target string")


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    materialised_dfs = []
    original_materialise = graphs.materialise
    monkeypatch.setattr(
        graphs,
        "materialise",
        lambda df: materialised_dfs.append(df) or original_materialise(df),
    )
    return materialised_dfs


@pytest.mark.parametrize("most_edges", [0, 2, 5])
def test_strong_components_on_small_and_large_graphs(
    edges, written, monkeypatch, most_edges
):
    monkeypatch.setattr(graphs, "SMALL_GRAPH_EDGES", most_edges)
    members = sorted(map(tuple, graphs.strong_components(edges, ["graph"]).collect()))
    assert members == [
        (1, "a", "a"),
        (1, "b", "b"),
        (1, "c", "b"),
        (1, "é", "b"),
        (2, "x", "x"),
        (2, "y", "x"),
    ]
    assert (len(written) == 1) == (most_edges == 5)


@pytest.mark.parametrize("most_edges", [0, 2, 5])
def test_shortest_hops_on_small_and_large_graphs(
    edges, written, monkeypatch, most_edges
):
    monkeypatch.setattr(graphs, "SMALL_GRAPH_EDGES", most_edges)
    paths = graphs.shortest_hops(edges, ["graph"]).collect()
    expected = "1aa1 1ba2 1bb3 1bc1 1bé2 1ca1 1cb2 1cc3 1cé1 1éa3 1éb1 1éc2 1éé3 2xx2 2xy1 2yx1 2yy2"
    assert sorted("".join(map(str, path)) for path in paths) == expected.split()
    assert (len(written) == 1) == (most_edges == 5)
