"""Zone duration statistics. These reports only use named zones with a non-negative duration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from spanlens.analysis.clock import HAS_POSITIVE_RATE
from spanlens.analysis.dictionary import named, join_names_with_values
from spanlens.analysis.register import with_capture_columns
from spanlens.functions.cycles import (
    DURATION,
    HAS_NON_NEGATIVE_DURATION,
    to_milliseconds,
)
from spanlens.functions.integers import floor_to_power_of_two, difference_as_double
from spanlens.functions.sql import columns
from spanlens.operators.ordered import percentiles, top_distinct_per_group, with_median
from spanlens.operators.skew import measure_skew
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import materialise


def with_valid_duration(zones: DataFrame) -> DataFrame:
    """Filter to zones with a non-negative duration and add it as ``duration_tsc``."""
    return zones.filter(HAS_NON_NEGATIVE_DURATION).withColumn(
        "duration_tsc", expr(DURATION)
    )


def compute_exact_percentiles(
    zones: DataFrame, texts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute p50, p95, p99 and max duration per name in milliseconds, over all captures with a positive rate."""
    with_rates = join_names_with_values(
        with_valid_duration(zones), texts, rates.filter(HAS_POSITIVE_RATE), "inner"
    )
    durations_ms = materialise(
        with_rates.select("name", to_milliseconds("duration_tsc").alias("ms"))
    )
    skew = measure_skew(durations_ms, ["name"])
    report = percentiles(
        durations_ms, ["name"], "ms", skew, p50_ms=50, p95_ms=95, p99_ms=99, max_ms=100
    )
    return report.withColumnRenamed("n", "n_zones").drop("mean")


def compute_duration_histogram(
    zones: DataFrame, texts: DataFrame, captures: DataFrame
) -> DataFrame:
    """Compute a duration histogram per platform and name, using power-of-two buckets."""
    per_id = (
        with_valid_duration(zones)
        .groupBy(
            "capture_id",
            "fullname_id",
            floor_to_power_of_two("duration_tsc").alias("from_tsc"),
        )
        .agg(*columns(n_zones="count(*)", total_tsc="sum(duration_tsc)"))
    )
    return (
        with_capture_columns(named(per_id, texts), captures, "platform")
        .groupBy("platform", "name", "from_tsc")
        .agg(
            *columns(
                n_zones="sum(n_zones)",
                n_captures="count(DISTINCT capture_id)",
                total_tsc="sum(total_tsc)",
            )
        )
    )


def find_slowest_instances(
    zones: DataFrame, texts: DataFrame, captures: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the ``limit`` slowest distinct instances per platform and name, to identify captures to inspect."""
    group_keys = ["platform", "name"]
    instance_columns = ["capture_id", "thread_id", "start_tsc", "duration_tsc"]
    order_by = [
        desc("duration_tsc"),
        "capture_id",
        "start_tsc",
        asc_nulls_last("thread_id"),
    ]
    instances = join_names_with_values(
        with_valid_duration(zones), texts, captures.select("capture_id", "platform")
    ).select(*group_keys, *instance_columns)
    return top_distinct_per_group(instances, group_keys, order_by, limit).select(
        *group_keys, "position", *instance_columns
    )


def find_duration_outliers(
    zones: DataFrame, texts: DataFrame, factor: float = 10, min_zones: int = 10
) -> DataFrame:
    """Return zones more than ``factor`` median absolute deviations above the median for their capture and name."""
    group_keys = ["capture_id", "name"]
    skew = measure_skew(zones, CAPTURE_KEYS)
    instances = named(with_valid_duration(zones), texts).select(
        *group_keys, "thread_id", "start_tsc", "duration_tsc"
    )
    deviations = (
        with_median(instances, group_keys, "duration_tsc", skew, "median_tsc")
        .filter(f"n >= {min_zones:d}")
        .withColumn("deviation", expr("abs(duration_tsc - median_tsc)"))
    )
    return (
        with_median(deviations, group_keys, "deviation", skew, "mad_tsc")
        .filter(
            f"duration_tsc - median_tsc > CAST(mad_tsc AS DECIMAL(20, 0)) * {float(factor)}"
        )
        .select(*instances.columns, "median_tsc", "mad_tsc")
    )


def compute_duration_trends(
    zones: DataFrame, texts: DataFrame, min_zones: int = 30
) -> DataFrame:
    """Fit a linear duration trend per capture and name, to detect gradual slowdowns such as leaks or backlogs.

    ``growth_tsc`` is the increase in the least-squares fit of duration on start time between the name's first and last
    start, and ``correlation`` is the Pearson coefficient. Names with fewer than ``min_zones`` zones or only one
    distinct start are excluded.
    """
    # Measure starts relative to each name's first start to avoid precision loss on large counters.
    per_id = (
        with_valid_duration(zones)
        .groupBy("capture_id", "fullname_id")
        .agg(*columns(origin="min(start_tsc)"))
    )
    origins = (
        named(per_id, texts)
        .groupBy("capture_id", *columns(content="name"))
        .agg(*columns(origin="min(origin)"))
    )
    points = join_names_with_values(
        with_valid_duration(zones), texts, origins
    ).withColumn("x", difference_as_double("start_tsc", "origin"))
    covariance = "covar_pop(x, duration_tsc)"
    correlation = f"try_divide({covariance}, sqrt(var_pop(x) * var_pop(duration_tsc)))"
    fits = points.groupBy("capture_id", "name").agg(
        *columns(
            n_zones="count(*)",
            mean_tsc="avg(duration_tsc)",
            growth_tsc=f"try_divide({covariance}, var_pop(x)) * nullif(max(x) - min(x), 0)",
            correlation=f"if(min(duration_tsc) < max(duration_tsc), {correlation}, NULL)",
        )
    )
    return fits.filter(f"n_zones >= {min_zones:d} AND growth_tsc IS NOT NULL")
