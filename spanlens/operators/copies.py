"""Explode rows with a count column into repeated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spanlens.cluster import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def repeat_rows(
    df: DataFrame, count_col: str, costly: DataFrame | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks. Counts must be positive.

    Separating large counts from small ones reads ``df`` twice, so pass a materialised DataFrame. A few extra rows that
    are expensive to compute can be passed as ``costly``; they are read once and always repartitioned.
    """
    large = df.filter(f"{count_col} > {COPIES_PER_CHUNK}")
    chunks = (
        (large if costly is None else large.unionByName(costly))
        .withColumn(
            "_done", expr(f"explode(sequence(0L, {count_col} - 1, {COPIES_PER_CHUNK}))")
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(count_col, expr(f"least({count_col} - _done, {COPIES_PER_CHUNK})"))
        .drop("_done")
    )
    bounded = df.filter(f"{count_col} <= {COPIES_PER_CHUNK}").unionByName(chunks)
    return bounded.withColumn(
        "_copy", expr(f"explode(sequence(1L, {count_col}))")
    ).drop(count_col, "_copy")
