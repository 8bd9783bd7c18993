"""Predict a frame's duration from the zones it ran, to distinguish heavy frames from unexplained stutters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from spanlens.analysis.clock import detect_combined_skew
from spanlens.analysis.dictionary import with_template
from spanlens.analysis.frames import FRAME, frames_with_median, starting_in
from spanlens.functions.sql import columns, sums
from spanlens.models.features import N_FOLDS, FeatureSpace, with_fold
from spanlens.models.ridge import fit_out_of_fold
from spanlens.operators.joins import lookup_join, union_all
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import materialise

# Both limits apply to the log of the relative frame length. The model should not fit pauses and stutters, so training
# targets are clipped to between half and twice the median.
TRAINING_LIMIT = 0.7
PREDICTION_LIMIT = 10

RIDGE_PENALTY = 0.01


def predict_frame_lengths(
    zones: DataFrame, texts: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return each frame's length relative to its capture's median, along with the out-of-fold prediction.

    The model is a ridge regression of the log relative length on the number of zones per template that start in the
    frame, centred on the capture's mean. Durations are never used as features. Frame vectors stay sparse because the
    means are applied once per capture, in both the normal equations and the predictions.
    """
    frames = materialise(frames_with_median(ticks))
    frame_zones = starting_in(
        zones.select("capture_id", "start_tsc", "fullname_id"),
        frames,
        detect_combined_skew(zones, ticks),
    )
    counts = materialise(
        with_template(frame_zones, texts)
        .groupBy(*FRAME, "template")
        .agg(*columns(weight="count(*)"))
    )
    lengths = with_fold(frames).select(
        *FRAME, "fold", *columns(relative_length="frame_tsc / median_tsc")
    )
    targets = lengths.withColumn(
        "target", expr(_clamp("ln(relative_length)", TRAINING_LIMIT))
    )

    counts_with_cost = lookup_join(
        with_fold(counts), _fit_template_costs(counts, targets), ["fold", "template"]
    )
    costs = materialise(
        lookup_join(
            lengths,
            counts_with_cost.groupBy(*FRAME).agg(*columns(cost="sum(weight * cost)")),
            FRAME,
            "left",
        )
    )
    mean_costs = costs.groupBy("capture_id").agg(
        *columns(usual_cost="avg(coalesce(cost, 0))")
    )
    intercepts = targets.selectExpr(
        *[
            f"coalesce(avg(target) FILTER (WHERE fold != {fold}), 0)"
            for fold in range(N_FOLDS)
        ]
    )
    expected = lit(list(intercepts.first()))[col("fold")] + expr(
        "coalesce(cost, 0) - usual_cost"
    )
    # Floating-point sums depend on task completion order, so round to keep results reproducible.
    predicted = columns(
        predicted_length=f"exp({_clamp('round(expected, 6)', PREDICTION_LIMIT)})"
    )
    return (
        lookup_join(costs, mean_costs, CAPTURE_KEYS)
        .withColumn("expected", expected)
        .select(*lengths.columns, *predicted)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the held-out median absolute log error of the model and of a baseline that predicts the median frame."""
    return predictions.agg(
        *columns(
            n_frames="count(*)",
            model_error="percentile_approx(abs(ln(predicted_length / relative_length)), 0.5)",
            baseline_error="percentile_approx(abs(ln(relative_length)), 0.5)",
        )
    )


def _fit_template_costs(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``fold``, fit the marginal ``cost`` of one zone of each ``template`` on the other folds."""
    feature_space = FeatureSpace.of(counts)
    totals = counts.groupBy("capture_id", "template").agg(*sums("weight"))
    centring_terms = targets.groupBy("capture_id", "fold").agg(
        *columns(scale="-1 / count(*)", target="-avg(target)")
    )
    examples = lookup_join(
        feature_space.vectors(counts, FRAME), targets, FRAME
    ).withColumn("scale", lit(1.0))
    rows = union_all(
        examples,
        lookup_join(
            feature_space.vectors(totals, CAPTURE_KEYS), centring_terms, CAPTURE_KEYS
        ),
    )
    rows = materialise(rows.select("fold", "scale", "target", "axes", "weights"))

    costs = fit_out_of_fold(rows, feature_space.size, RIDGE_PENALTY)
    folds, feature_indices = np.indices(costs.shape, np.int32)
    cost_table = pa.table(
        {"fold": folds.ravel(), "axis": feature_indices.ravel(), "cost": costs.ravel()}
    )
    return (
        counts.sparkSession.createDataFrame(cost_table)
        .join(feature_space.numbers, "axis")
        .drop("axis")
    )


def _clamp(value: str, limit: float) -> str:
    return f"greatest(least({value}, {limit}), -{limit})"
