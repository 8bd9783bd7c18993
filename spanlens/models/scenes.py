"""Classify captures by scene, to label unlabelled captures and detect mislabelled ones."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from spanlens.functions.sql import columns
from spanlens.models.features import (
    FeatureSpace,
    normalise_weights,
    predict_out_of_fold,
    template_weights,
    with_fold,
)
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import materialise

# Each capture's zone counts are normalised to this total, so that one very long run cannot dominate its scene.
ZONES_PER_CAPTURE = 500


def predict_scenes(
    zones: DataFrame, texts: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return the out-of-fold scene prediction for each capture in ``captures`` that has zones.

    The model is multinomial naive Bayes on normalised zone template counts. The prediction is null only if the other
    folds have no labels.
    """
    weights = materialise(template_weights(zones, texts, "n_zones"))
    feature_space = FeatureSpace.of(weights)
    vectors = feature_space.vectors(
        normalise_weights(weights, f"sum(weight) / {ZONES_PER_CAPTURE}"), CAPTURE_KEYS
    )
    captures_with_zones = captures.select("capture_id", "scene").join(
        zones.select("capture_id").distinct(), "capture_id"
    )
    return predict_out_of_fold(
        feature_space.as_features(
            with_fold(captures_with_zones).join(vectors, "capture_id", "left")
        ),
        _fit_predict,
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the held-out accuracy of ``predict_scenes`` over the labelled captures."""
    return predictions.agg(
        *columns(
            n_labelled="count(scene)", accuracy="avg(int(scene = predicted_scene))"
        )
    )


def _fit_predict(training: DataFrame, held_out: DataFrame) -> DataFrame:
    labelled = training.filter("scene IS NOT NULL")
    passthrough_cols = ["capture_id", "fold", "scene"]
    if labelled.isEmpty():
        return held_out.select(
            *passthrough_cols, *columns(predicted_scene="string(NULL)")
        )
    indexer = StringIndexer(
        inputCol="scene", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model, model = Pipeline(stages=[indexer, NaiveBayes()]).fit(labelled).stages
    predicted_scene = get(
        lit(list(indexer_model.labels)), col("prediction").cast("int")
    )
    return model.transform(held_out).select(
        *passthrough_cols, predicted_scene.alias("predicted_scene")
    )
