"""Machine learning queries across captures. Predictive queries also persist and log their held-out scores."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spanlens.models import anomalies, frame_cost, scenes, similarity
from spanlens.sinks.store import Replace, Store
from spanlens.sources.tables import Tables
from spanlens.workspace import materialise, new_staging_path

log = logging.getLogger(__name__)


def similar_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each capture's five nearest neighbours by profile similarity.

    They are suitable baselines for a capture whose scene is unknown or mislabelled.
    """
    tables = Tables(spark, data_dir)
    return similarity.similar_captures(tables.zones, tables.texts)


def capture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the captures into five workload types.

    A capture near a centroid is a representative test case for its cluster, and one far from it is an outlier.
    """
    tables = Tables(spark, data_dir)
    return similarity.capture_clusters(tables.zones, tables.texts)


def scene_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's scene label and its out-of-fold prediction.

    Comparisons between runs depend on the scene, so use this to fill in missing labels and flag suspect ones.
    """
    tables = Tables(spark, data_dir)
    predictions = materialise(
        scenes.predict_scenes(tables.zones, tables.texts, tables.captures)
    )
    _log_scores(scenes.accuracy(predictions), new_staging_path(spark, "scene-scores"))
    return predictions


def frame_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's relative duration and the duration predicted from its zones.

    A long frame that matches its prediction had a heavy workload. One that far exceeds it stalled for another reason.
    """
    tables = Tables(spark, data_dir)
    predictions = materialise(
        frame_cost.predict_frame_lengths(tables.zones, tables.texts, tables.ticks)
    )
    _log_scores(
        frame_cost.evaluate_predictions(predictions),
        new_staging_path(spark, "frame-cost-scores"),
    )
    return predictions


def capture_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank captures by how anomalous their profile is, with the top three contributing zone templates for each."""
    tables = Tables(spark, data_dir)
    return anomalies.rank_anomalies(tables.zones, tables.texts, tables.captures)


def _log_scores(scores: DataFrame, output: str) -> None:
    store = Store(scores.sparkSession, output)
    store.commit({"scores": Replace(scores)})
    log.info(
        "held-out scores, stored in %s: %s",
        output,
        store.read("scores").first().asDict(),
    )
