"""Union helpers and joins that are compatible with Spark's skew join optimisation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality, keeping the key columns of ``df``.

    Adaptive query execution broadcasts ``lookup_df`` if its runtime size allows and otherwise splits skewed
    partitions. It will not split a join that shares its shuffle with an upstream or downstream aggregation, which is
    how a plain join on ``capture_id`` is planned. A null-safe comparison hashes different expressions than a grouping
    does, so this join gets its own shuffles.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
