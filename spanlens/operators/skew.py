"""Detect data skew: groups that are too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnull, xxhash64

from spanlens.cluster import (
    get_shuffle_partitions,
    spread,
    estimate_num_partitions,
    with_scaled_shuffle_partitions,
)
from spanlens.workspace import materialise

# Session config key: groups at or below this row count are never worth slicing.
HOT_GROUP_ROWS = "spark.spanlens.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Number of slices per task when splitting a table's hot groups.
SLICES_PER_TASK = 4

# Maximum number of tasks to balance work across. This bounds the keys and samples collected to the driver.
MAX_BALANCED_TASKS = 8_192


@dataclass(frozen=True)
class SkewProfile:
    """A table's ``hot`` groups, stored as hashes of their ``keys``, with their total row count and first-key values.

    The profile also applies to finer-grained groupings of the table, and to derived tables that retain the keys.
    ``n_rows`` is the table's total row count, if provided. ``only_hot`` means non-hot groups are already filtered out.
    """

    keys: tuple[str, ...]
    hot: tuple[int, ...] = ()
    hot_rows: int = 0
    first_key_values: tuple[object, ...] = ()
    n_rows: int = 0
    only_hot: bool = False

    def times(self, factor: int) -> Self:
        """Return a copy of the profile with its row counts multiplied by ``factor``."""
        return replace(
            self, hot_rows=self.hot_rows * factor, n_rows=self.n_rows * factor
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into non-hot and hot DataFrames. The second is ``None`` if there are no hot groups."""
        if not self.hot:
            return rows, None
        if self.only_hot:
            return rows.limit(0), rows
        is_hot = f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hot)})"
        # Unlike the hash filter, this predicate is pushed down to the Parquet scan, which skips other keys' row groups.
        pushdown_filter = col(self.keys[0]).isin(*self.first_key_values) | isnull(
            self.keys[0]
        )
        return rows.filter(f"NOT {is_hot}"), rows.filter(pushdown_filter).filter(is_hot)

    def apart(self, transform: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
        """Run ``transform(*dfs, skew)`` separately on the non-hot and hot groups, and union the results.

        ``transform`` must process each group independently. Splitting once, rather than at every step, avoids
        reshuffling the non-hot groups for each step.
        """
        non_hot_dfs, hot_dfs = zip(*map(self.split, dfs))
        non_hot_result = transform(
            *non_hot_dfs, SkewProfile(self.keys, n_rows=self.n_rows - self.hot_rows)
        )
        return (
            non_hot_result.unionByName(
                transform(*hot_dfs, replace(self, only_hot=True))
            )
            if self.hot
            else non_hot_result
        )

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition by the keys unless a group is hot, so later windows over finer groupings need no shuffle."""
        return rows if self.hot else spread(rows, self.keys, self.n_rows)

    def computed_once(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` if there are hot groups, since splitting would otherwise compute them twice."""
        return materialise(rows) if self.hot else rows


def slice_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the number of slices for hot groups, sized for the session's shuffle partitions and ``n_rows`` rows."""
    return SLICES_PER_TASK * min(
        max(get_shuffle_partitions(spark), estimate_num_partitions(spark, n_rows)),
        MAX_BALANCED_TASKS,
    )


def measure_skew(
    rows: DataFrame,
    keys: Sequence[str],
    tolerated_slices: int = SLICES_PER_TASK,
    floor: int | None = None,
    n_rows: int = 0,
    size: str = "count(*)",
) -> SkewProfile:
    """Eagerly count the rows in each group and return a profile of the hot groups.

    A group is hot if it exceeds both ``floor`` rows and ``tolerated_slices`` equal-sized slices of the table. These
    default to the session's threshold and one task's share. Hot groups cannot outnumber slices, which bounds what is
    collected to the driver. Passing ``n_rows`` keeps the slice size from growing with the table. If ``rows`` is
    pre-aggregated, pass both ``n_rows`` and ``size``, the SQL expression that sums the counts.
    """
    spark = rows.sparkSession
    if floor is None:
        floor = int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))
    max_hot_groups = slice_count(spark, n_rows) // tolerated_slices
    group_counts = with_scaled_shuffle_partitions(
        rows.groupBy(*keys).agg(expr(size).alias("count")), n_rows
    )
    candidates = group_counts.filter(f"count > {floor}").select(
        xxhash64(*keys), keys[0], "count"
    )
    largest_groups = candidates.orderBy(desc("count")).limit(max_hot_groups).collect()
    hot_threshold = (n_rows or rows.count()) / max_hot_groups if largest_groups else 0
    hot_groups = [group for group in largest_groups if group["count"] > hot_threshold]
    first_key_values = tuple({group[keys[0]] for group in hot_groups} - {None})
    hot_rows = sum(group["count"] for group in hot_groups)
    return SkewProfile(
        tuple(keys),
        tuple(group[0] for group in hot_groups),
        hot_rows,
        first_key_values,
        n_rows,
    )
