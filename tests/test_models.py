"""Tests for the models, using brute-force references, held-out metrics and synthetic ground truth."""

from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from spanlens import schemas
from spanlens.models import anomalies, frame_cost, ridge, scenes, similarity
from spanlens.operators import neighbours
from spanlens.plans import learning
from spanlens.sources.tables import Tables
from tests.builders import dictionary, make_df, make_zone
from tests.compare import assert_same_rows, collect_rows


def pivot_by_template(zones: pd.DataFrame, agg_func: str) -> pd.DataFrame:
    templates = zones["name"].str.replace("[0-9]+", "#", regex=True)
    return (
        zones.groupby(["capture_id", templates])
        .tsc.agg(agg_func)
        .unstack(fill_value=0)
        .astype(float)
    )


def make_captures_df(spark, scene_by_capture: dict[int, str | None]):
    rows = [
        (capture_id, 1, "p", scene, None, datetime(2025, 1, 1))
        for capture_id, scene in scene_by_capture.items()
    ]
    return make_df(spark, schemas.CAPTURES, rows)


def test_approximate_search_returns_exact_cosine_similarities(
    spark, fleet_dir, named_zones
):
    tables = Tables(spark, fleet_dir)
    actual = sorted(
        collect_rows(
            similarity.similar_captures(tables.zones, tables.texts, cell_size=64)
        )
    )

    vectors = pivot_by_template(named_zones[named_zones.tsc > 0], "sum")
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    assert [row[:2] for row in actual] == [
        (capture_id, rank) for capture_id in unit_vectors.index for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        query != neighbour and score == pytest.approx(cosines.at[query, neighbour])
        for query, _, neighbour, score in actual
    )
    assert (
        np.mean(
            [
                score >= cosines[query].drop(query).nlargest(5).min() - 1e-6
                for query, _, _, score in actual
            ]
        )
        >= 0.95
    )


def make_zones_and_texts(spark, entries: list[tuple[int, int, int]]):
    """Build the zones and text dictionary DataFrames from (capture ID, template ID, duration) tuples."""
    zones = make_df(
        spark, "capture_id bigint, fullname_id bigint, end_tsc bigint", entries
    )
    name_expr = "translate(string(fullname_id), '0123456789', 'abcdefghij')"
    texts = zones.selectExpr(
        "capture_id", "fullname_id AS id", f"{name_expr} AS content"
    ).distinct()
    return zones.withColumn("start_tsc", lit(0)), texts


@pytest.mark.parametrize("cell_size", [48, 768])
def test_finds_neighbours_when_rare_templates_dominate_similarity(spark, cell_size):
    rng = np.random.default_rng(8)
    cycles = np.zeros((200, 2000), int)
    cycles[:, :500] = rng.integers(1, 10, (200, 500))
    for vector in cycles:
        vector[rng.choice(np.arange(500, 2000), 30, replace=False)] = rng.integers(
            500, 1000, 30
        )
    entries = np.column_stack([np.argwhere(cycles), cycles[cycles > 0]]).tolist()
    actual = collect_rows(
        similarity.similar_captures(
            *make_zones_and_texts(spark, entries), cell_size=cell_size
        )
    )

    unit_vectors = cycles / np.linalg.norm(cycles, axis=1, keepdims=True)
    fifth_best = np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -6]
    assert (
        len(actual) == 1000
        and np.mean(
            [score >= fifth_best[query] - 1e-6 for query, _, _, score in actual]
        )
        >= 0.95
    )


def test_meets_recall_target_across_many_cells_without_exact_search(spark, monkeypatch):
    monkeypatch.delattr(neighbours, "_plan_visits")
    rng = np.random.default_rng(4)
    workloads = rng.lognormal(6, 1, (40, 30)) * (rng.random((40, 30)) < 0.5)
    cycles = (
        workloads[rng.integers(40, size=3000)] * rng.lognormal(0, 0.3, (3000, 30))
    ).astype(int)
    entries = np.column_stack([np.argwhere(cycles), cycles[cycles > 0]]).tolist()
    actual = collect_rows(
        similarity.similar_captures(*make_zones_and_texts(spark, entries), cell_size=64)
    )

    unit_vectors = cycles / np.linalg.norm(cycles, axis=1, keepdims=True)
    fifth_best = np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -6]
    assert (
        len(actual) == 15_000
        and np.mean(
            [score >= fifth_best[query] - 1e-6 for query, _, _, score in actual]
        )
        >= 0.93
    )


def test_meets_recall_target_on_many_sparse_vectors_without_exact_search(
    spark, monkeypatch
):
    monkeypatch.delattr(neighbours, "_plan_visits")
    rng, n_points = np.random.default_rng(1), 16_000
    indices = np.sort([rng.choice(2000, 15, replace=False) for _ in range(n_points)])
    weights = rng.lognormal(0, 1, indices.shape)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    points_df = spark.createDataFrame(
        pa.table(
            {"id": range(n_points), "axes": list(indices), "weights": list(weights)}
        )
    )
    actual = (
        neighbours.nearest_neighbours(points_df, 5, least_recall=0.95)
        .toPandas()
        .groupby("id")
        .neighbour_id.unique()
    )
    assert len(actual) == n_points and set(actual.map(len)) == {5}

    def compute_recall(query: int) -> float:
        cosines = (
            np.bincount(indices[query], weights[query], 2000)[indices] * weights
        ).sum(axis=1)
        cosines[query] = -1
        return np.mean(cosines[actual[query]] >= np.sort(cosines)[-5] - 1e-9)

    assert np.mean([compute_recall(query) for query in range(0, n_points, 40)]) >= 0.95


def test_clustering_separates_workloads_that_differ_only_in_rare_templates(spark):
    common = [
        (capture_id, template, 1) for capture_id in range(30) for template in range(500)
    ]
    rare = [
        (capture_id, 500 + 300 * (capture_id % 5) + i, 1)
        for capture_id in range(30)
        for i in range(capture_id // 5, 300)
    ]
    actual = collect_rows(
        similarity.capture_clusters(*make_zones_and_texts(spark, common + rare))
    )
    assert {cluster for _, cluster, _ in actual} == set(range(5))
    assert len({(capture_id % 5, cluster) for capture_id, cluster, _ in actual}) == 5


def test_captures_are_assigned_to_nearest_centroid(spark, fleet_dir, named_zones):
    actual = (
        learning.capture_clusters(spark, fleet_dir)
        .toPandas()
        .set_index("capture_id")
        .sort_index()
    )
    counts = pivot_by_template(named_zones, "size")
    proportions = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    assert list(actual.index) == list(counts.index) and set(actual.cluster) == set(
        range(5)
    )
    centroids = np.array(
        [proportions[actual.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(proportions[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.cluster], abs=1e-7
    )
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-6)


def test_rare_workloads_get_separate_clusters_among_many_duplicates(spark):
    zones = make_df(
        spark,
        schemas.ZONES,
        [make_zone(min(n, 5), 0, 0, None, capture_id=n) for n in range(1, 200)],
    )
    actual = collect_rows(
        similarity.capture_clusters(zones, dictionary(spark, list("abcde"), range(200)))
    )
    assert {cluster for _, cluster, _ in actual} == set(range(5))
    assert max(distance for _, _, distance in actual) < 1e-7


def test_scene_classifier_is_accurate_without_label_leakage(spark, fleet_dir):
    predictions = learning.scene_classifier(spark, fleet_dir)
    assert scenes.accuracy(predictions).first().accuracy >= 0.85

    tables = Tables(spark, fleet_dir)
    relabelled_df = tables.captures.withColumn(
        "scene", expr("if(capture_id % 5 = 0, 'elsewhere', scene)")
    )
    new_predictions = scenes.predict_scenes(tables.zones, tables.texts, relabelled_df)
    assert_same_rows(
        new_predictions.where("fold = 0").drop("scene"),
        predictions.where("fold = 0").drop("scene"),
    )


def test_scene_is_predicted_only_when_other_folds_have_labels(spark):
    zones = make_df(
        spark,
        schemas.ZONES,
        [
            make_zone(1, 0, 0, 1, capture_id=5),
            make_zone(99, None, None, None, capture_id=-1),
        ],
    )
    captures = make_captures_df(spark, {5: "cave", -1: None, 7: "sea"})
    actual = scenes.predict_scenes(zones, dictionary(spark, ["a"], [5]), captures)
    assert_same_rows(actual, [(5, 0, "cave", None), (-1, 4, None, "cave")])


def test_frame_cost_model_beats_median_baseline(spark, fleet_dir):
    metrics = frame_cost.evaluate_predictions(
        learning.frame_cost_model(spark, fleet_dir)
    ).first()
    assert (
        metrics.n_frames > 2000 and metrics.model_error < 0.8 * metrics.baseline_error
    )


@pytest.mark.parametrize("coupled_axes", [3, ridge.COUPLED_AXES])
def test_sparse_ridge_regression_matches_dense_centred_regression(
    spark, monkeypatch, coupled_axes
):
    monkeypatch.setattr(ridge, "COUPLED_AXES", coupled_axes)
    rng, training_rows = np.random.default_rng(1), []
    counts = rng.poisson(
        rng.uniform(0, 1, (10, 1, 8)) * np.geomspace(3, 0.03, 8), (10, 33, 8)
    )
    lengths = (
        1000 * np.exp(counts @ rng.uniform(0, 0.2, 8) + rng.normal(0, 0.05, (10, 33)))
    ).astype(int)
    bounds = np.pad(lengths.cumsum(axis=1), ((0, 0), (1, 0)))
    ticks = make_df(
        spark,
        schemas.CLOCK_TICKS,
        [(capture_id, None, tsc) for (capture_id, _), tsc in np.ndenumerate(bounds)],
    )
    calls = np.repeat(np.argwhere(counts), counts[counts > 0], axis=0)
    zones = [
        make_zone(
            template + 1, 0, bounds[capture_id, frame_no], None, capture_id=capture_id
        )
        for capture_id, frame_no, template in calls
    ]

    def fit_spy(df, *args):
        training_rows.extend(df.where("scale = 1").collect())
        return ridge.fit_out_of_fold(df, *args)

    monkeypatch.setattr(frame_cost, "fit_out_of_fold", fit_spy)
    texts = dictionary(spark, list("abcdefgh"), range(10))
    actual = sorted(
        frame_cost.predict_frame_lengths(
            make_df(spark, schemas.ZONES, zones), texts, ticks
        ).collect()
    )
    assert sum(len(row.axes) for row in training_rows) == np.count_nonzero(counts)

    centred_counts = counts - counts.mean(axis=1, keepdims=True)
    targets = np.log(lengths / np.median(lengths, axis=1, keepdims=True)).clip(
        -0.7, 0.7
    )
    expected = []
    for capture_id in range(10):
        train_mask = np.arange(10) % 5 != capture_id % 5
        x = centred_counts[train_mask].reshape(-1, 8)
        y = targets[train_mask].ravel()
        coefficients = np.linalg.solve(
            x.T @ x + np.diag(frame_cost.RIDGE_PENALTY * (x * x).sum(axis=0) + 1),
            x.T @ y,
        )
        expected += np.exp(
            y.mean() + centred_counts[capture_id] @ coefficients
        ).tolist()
    assert [row.predicted_length for row in actual] == pytest.approx(expected, rel=2e-6)


def test_frame_prediction_falls_back_to_median_without_training_data(spark):
    ticks = make_df(
        spark, schemas.CLOCK_TICKS, [(1, None, tsc) for tsc in (0, 10, 10, 40, None)]
    )
    actual = frame_cost.predict_frame_lengths(
        make_df(spark, schemas.ZONES, []), dictionary(spark, []), ticks
    )
    assert_same_rows(actual, [(1, 0, 1, 1.0, 1.0), (1, 1, 1, 3.0, 1.0)])


def test_injected_anomalies_rank_first_and_are_attributed_to_correct_zone(spark):
    rng = Random(2)
    names = ["Draw", "Physics", "Audio", "Compile shader 7"]
    baseline_costs = {"cave": [600, 300, 100, 0], "sea": [200, 700, 100, 0]}
    scene_by_capture = {
        capture_id: "cave" if capture_id < 12 else "sea" for capture_id in range(24)
    }
    costs = {
        capture_id: baseline_costs[scene]
        for capture_id, scene in scene_by_capture.items()
    }
    costs |= {3: [600, 300, 100, 400], 15: [200, 700, 0, 0]}
    zones = [
        make_zone(
            name_id,
            0,
            0,
            int(cost * rng.uniform(0.9, 1.1)),
            capture_id=capture_id,
            thread_id=name_id,
        )
        for capture_id, zone_costs in (costs | {99: [400, 500, 100, 0]}).items()
        for name_id, cost in enumerate(zone_costs, start=1)
    ]
    texts = dictionary(spark, names, range(100))
    ranked_df = anomalies.rank_anomalies(
        make_df(spark, schemas.ZONES, zones),
        texts,
        make_captures_df(spark, scene_by_capture),
    )
    top_contributors = sorted(ranked_df.where("blame_no = 1").collect())
    assert [row.rank for row in top_contributors] == list(range(1, 26))
    attributions = [
        (row.capture_id, row.template, row.deviation > 0)
        for row in top_contributors[:2]
    ]
    assert attributions == [(3, "Compile shader #", True), (15, "Audio", False)]
    assert top_contributors[1].score > 3 * top_contributors[2].score
    assert {(row.peers, row.n_peers) for row in top_contributors} == {
        ("platform and scene", 12),
        ("fleet", 25),
    }
