"""Feature vectors for captures and frames, built from zone *templates* (zone names with their numbers masked)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from spanlens.analysis.dictionary import with_template
from spanlens.analysis.profile import totals_by_id
from spanlens.cluster import run_in_parallel
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join, union_all
from spanlens.operators.ordered import rank_table
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import stage

N_FOLDS = 5


def template_weights(zones: DataFrame, texts: DataFrame, metric_col: str) -> DataFrame:
    """Sum ``n_zones`` or ``total_tsc`` per capture and template as ``weight``, keeping only positive weights."""
    per_template = with_template(totals_by_id(zones), texts).groupBy(
        "capture_id", "template"
    )
    return per_template.agg(*columns(weight=f"double(sum({metric_col}))")).filter(
        "weight > 0"
    )


def normalise_weights(weights: DataFrame, norm_expr: str) -> DataFrame:
    """Divide each capture's weights by the aggregate ``norm_expr``, such as ``sum(weight)``."""
    norms = weights.groupBy("capture_id").agg(*columns(norm=norm_expr))
    return (
        lookup_join(weights, norms, CAPTURE_KEYS)
        .withColumn("weight", expr("weight / norm"))
        .drop("norm")
    )


@dataclass(frozen=True)
class FeatureSpace:
    """A vector space of ``size`` dimensions. ``numbers`` maps each ``template`` to its feature index, ``axis``."""

    numbers: DataFrame
    size: int

    @classmethod
    def of(cls, weights: DataFrame) -> Self:
        ranked = rank_table(weights.select("template").distinct(), ["template"])
        return cls(
            ranked.selectExpr("template", "int(position - 1) AS axis"),
            max(ranked.count(), 1),
        )

    def vectors(self, weights: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build one sparse vector per value of ``keys``, as sorted indices (``axes``) and values (``weights``).

        The input has one row per vector entry, with ``template`` and ``weight`` columns.
        """
        entries = columns(
            entries="sort_array(collect_list(struct(axis, double(weight) AS weight)))"
        )
        collected = (
            lookup_join(weights, self.numbers, ["template"])
            .groupBy(*keys)
            .agg(*entries)
        )
        return collected.select(
            *keys, *columns(axes="entries.axis", weights="entries.weight")
        )

    def as_features(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` with its vectors as a Spark ML ``features`` column. Null vectors become zero vectors.

        Spark SQL has no expression that builds a sparse vector, so this writes a struct with the ``VectorUDT`` layout
        to Parquet and reads it back as a vector.
        """
        entries = (
            "coalesce(axes, array()) AS indices, coalesce(weights, array()) AS values"
        )
        vector_struct = f"struct(0Y AS type, {self.size} AS size, {entries})"
        staging_path = stage(
            df.withColumn("features", expr(vector_struct)).drop("axes", "weights")
        )
        schema = StructType(
            [*df.drop("axes", "weights").schema, StructField("features", VectorUDT())]
        )
        return df.sparkSession.read.schema(schema).parquet(staging_path)


def with_fold(df: DataFrame) -> DataFrame:
    """Add a cross-validation ``fold`` column derived from ``capture_id``."""
    return df.withColumn("fold", expr(f"int(pmod(capture_id, {N_FOLDS}))"))


def predict_out_of_fold(
    df: DataFrame, predict: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Union ``predict(training, held_out)`` over all folds, so that no row is scored by a model trained on it."""
    splits = [
        (df.filter(f"fold != {fold}"), df.filter(f"fold = {fold}"))
        for fold in range(N_FOLDS)
    ]
    return union_all(
        *run_in_parallel(
            df.sparkSession, [partial(predict, *split) for split in splits]
        )
    )
