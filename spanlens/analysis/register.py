"""Look up capture metadata: the platform, build and scene on which each capture was recorded."""

from pyspark.sql import DataFrame

from spanlens.operators.joins import lookup_join
from spanlens.schemas import CAPTURE_KEYS


def with_capture_columns(
    df: DataFrame, captures: DataFrame, *column_names: str
) -> DataFrame:
    """Left join the given metadata columns from ``captures``. They are null for captures missing from that table."""
    return lookup_join(
        df, captures.select(*CAPTURE_KEYS, *column_names), CAPTURE_KEYS, "left"
    )
