"""Compare captures by decoded zone name: across the fleet, between runs and between builds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, struct

from spanlens.analysis.clock import with_positive_rate
from spanlens.analysis.dictionary import named
from spanlens.analysis.durations import with_valid_duration
from spanlens.analysis.profile import self_time_by_name, compute_time_shares
from spanlens.analysis.register import with_capture_columns
from spanlens.cluster import repartition_if_large
from spanlens.functions.cycles import to_milliseconds
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import (
    max_before,
    percentiles,
    with_running_aggregates,
    top_per_group,
)
from spanlens.operators.skew import measure_skew
from spanlens.schemas import CAPTURE_KEYS
from spanlens.workspace import materialise_if_large, materialise_sized


def fleet_profile(
    zones: DataFrame, texts: DataFrame, rates: DataFrame, captures: DataFrame
) -> DataFrame:
    """Roll up time in milliseconds over all captures by name (level 0), then platform (1), then build (2)."""
    per_capture = with_positive_rate(self_time_by_name(zones, texts), rates)
    keys = ["name", "platform", "build_no"]
    subtotals = (
        with_capture_columns(per_capture, captures, "platform", "build_no")
        .withColumns(
            {
                "incl_ms": to_milliseconds("incl_tsc"),
                "self_ms": to_milliseconds("self_tsc"),
            }
        )
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(
            *columns(
                level="int(2 - grouping(platform) - grouping(build_no))",
                n_captures="count(*)",
                n_zones="sum(n_zones)",
                incl_ms="sum(incl_ms)",
                self_ms="sum(self_ms)",
            )
        )
    )
    return subtotals.select(
        "level", *keys, "n_captures", "n_zones", "incl_ms", "self_ms"
    )


def capture_diff(zones: DataFrame, texts: DataFrame, captures: DataFrame) -> DataFrame:
    """Compare each capture's exclusive time shares with the previous profiled run of the same scene and platform."""
    series_keys = ["platform", "scene"]
    valid_captures = captures.dropna(subset=[*series_keys, "started_at"]).select(
        "capture_id", *series_keys, "started_at"
    )
    shares = materialise_sized(_exclusive_shares(zones, texts), texts.count())
    runs = valid_captures.join(shares.select("capture_id").distinct(), "capture_id")
    previous = max_before("struct(started_at, capture_id)")
    with_previous = with_running_aggregates(
        runs,
        series_keys,
        ["started_at", "capture_id"],
        measure_skew(valid_captures, series_keys),
        previous=previous,
    )
    pair_members = with_previous.filter("previous IS NOT NULL").selectExpr(
        "capture_id AS current_id",
        "previous.capture_id AS previous_id",
        "explode(array(capture_id, previous.capture_id)) AS capture_id",
    )
    pair_keys = ["current_id", "previous_id", "name"]
    paired = (
        repartition_if_large(
            shares.join(pair_members, "capture_id"), pair_keys, 2 * shares.count()
        )
        .groupBy(*pair_keys)
        .agg(
            *columns(
                excl_before="max(if(capture_id = previous_id, excl, NULL))",
                excl_after="max(if(capture_id = current_id, excl, NULL))",
            )
        )
    )
    return paired.withColumnRenamed("current_id", "capture_id").select(
        "*",
        *columns(
            excl_change="coalesce(excl_after, 0) - coalesce(excl_before, 0)",
            presence="if(excl_before IS NULL, 'added', if(excl_after IS NULL, 'removed', 'both'))",
        ),
    )


def build_regressions(
    zones: DataFrame, texts: DataFrame, captures: DataFrame
) -> DataFrame:
    """Compute Welch's t-statistic for each name's exclusive share between consecutive builds. Positive is slower."""
    observations = lookup_join(
        _exclusive_shares(zones, texts),
        captures.select("capture_id", "build_no").dropna(),
        CAPTURE_KEYS,
    )
    # Merging partial variances introduces floating-point error, but the test needs exactly zero for constant values.
    variance = "CASE WHEN min(excl) < max(excl) THEN var_samp(excl) WHEN count(*) > 1 THEN 0 END"
    build_stats = observations.groupBy("name", "build_no").agg(
        *columns(n="count(*)", mean="avg(excl)", variance=variance)
    )
    # Each name has one row per build, so window partitions stay small regardless of the number of captures.
    previous_stats = lag(struct("build_no", "n", "mean", "variance")).over(
        Window.partitionBy("name").orderBy("build_no")
    )
    t_scores = (
        build_stats.withColumn("before", previous_stats)
        .filter("before IS NOT NULL")
        .select(
            "name",
            "build_no",
            *columns(
                previous_build_no="before.build_no",
                n_before="before.n",
                n_after="n",
                mean_before="before.mean",
                mean_after="mean",
                t_score="try_divide(mean - before.mean, sqrt(variance / n + before.variance / before.n))",
            ),
        )
    )
    # The number of dictionary entries is an upper bound on the number of observations.
    return materialise_if_large(t_scores, texts.count())


def build_change_points(
    zones: DataFrame, texts: DataFrame, captures: DataFrame
) -> DataFrame:
    """For each platform and name, find the build that best splits per-capture median durations into two segments."""
    durations = named(with_valid_duration(zones), texts)
    medians = percentiles(
        durations,
        ["capture_id", "name"],
        "duration_tsc",
        measure_skew(zones, CAPTURE_KEYS),
        median=50,
    )
    build_stats = (
        lookup_join(
            medians,
            captures.select("capture_id", "platform", "build_no").dropna(),
            CAPTURE_KEYS,
        )
        .groupBy("platform", "name", "build_no")
        .agg(*columns(n="count(*)", tsc="sum(CAST(median AS DECIMAL(20, 0)))"))
    )
    # Each (platform, name) has one row per build, so window partitions stay small.
    window_prefix = "PARTITION BY platform, name ORDER BY build_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    preceding_window = f"OVER ({window_prefix} 1 PRECEDING)"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    splits = build_stats.select(
        "platform",
        "name",
        "build_no",
        *columns(
            n_before=f"sum(n) {preceding_window}",
            n_after=f"sum(n) {full_window} - sum(n) {preceding_window}",
            tsc_before=f"sum(tsc) {preceding_window}",
            tsc_after=f"sum(tsc) {full_window} - sum(tsc) {preceding_window}",
        ),
    ).filter("n_before IS NOT NULL")
    # n_before * n_after * (difference of the means)^2, rearranged so the subtraction is exact and ties are preserved.
    split_score = expr(
        "pow(double(tsc_after * n_before - tsc_before * n_after), 2) / (double(n_before) * n_after)"
    )
    best_splits = top_per_group(
        splits, ["platform", "name"], [split_score.desc(), "build_no"], 1
    )
    means = columns(
        mean_before_tsc="double(tsc_before) / n_before",
        mean_after_tsc="double(tsc_after) / n_after",
    )
    return best_splits.select(
        "platform", "name", "build_no", "n_before", "n_after", *means
    )


def _exclusive_shares(zones: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        compute_time_shares(zones, texts)
        .drop("incl")
        .filter("name IS NOT NULL AND excl IS NOT NULL")
    )
