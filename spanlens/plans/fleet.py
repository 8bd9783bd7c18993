"""Queries that aggregate or compare multiple captures."""

from pyspark.sql import DataFrame, SparkSession

from spanlens.analysis import clock, comparison, crashes, durations, estimates
from spanlens.jobs.derived_zones import write_sample
from spanlens.sources.tables import Tables
from spanlens.workspace import new_staging_path


def fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fleet-wide self-time profile in milliseconds, with subtotals by platform and build.

    Use it to estimate what an optimisation would save across all runs rather than in a single capture.
    """
    tables = Tables(spark, data_dir)
    clock_rates = clock.compute_clock_rates(tables.ticks, tables.sessions)
    return comparison.fleet_profile(
        tables.zones, tables.texts, clock_rates, tables.captures
    )


def capture_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each capture's profile against the previous run with the same scene and platform.

    Because the runs are comparable, a large difference points to a code or content change between them.
    """
    tables = Tables(spark, data_dir)
    return comparison.capture_diff(tables.zones, tables.texts, tables.captures)


def build_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each name's share of time between consecutive builds.

    The t-score distinguishes real changes from run-to-run noise.
    """
    tables = Tables(spark, data_dir)
    return comparison.build_regressions(tables.zones, tables.texts, tables.captures)


def build_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the build with the largest shift in each name's typical duration, per platform.

    Use it to trace a regression that was noticed late back to a single build.
    """
    tables = Tables(spark, data_dir)
    return comparison.build_change_points(tables.zones, tables.texts, tables.captures)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail duration percentiles of each name, in milliseconds."""
    tables = Tables(spark, data_dir)
    clock_rates = clock.compute_clock_rates(tables.ticks, tables.sessions)
    return durations.compute_exact_percentiles(tables.zones, tables.texts, clock_rates)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a duration histogram per name and platform, with power-of-two buckets.

    A bimodal distribution reveals separate fast and slow paths that a percentile would hide.
    """
    tables = Tables(spark, data_dir)
    return durations.compute_duration_histogram(
        tables.zones, tables.texts, tables.captures
    )


def slowest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest instances per name and platform.

    Each row identifies the capture and the instance's position in it.
    """
    tables = Tables(spark, data_dir)
    return durations.find_slowest_instances(tables.zones, tables.texts, tables.captures)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that ran much longer than is typical for their name within their capture."""
    tables = Tables(spark, data_dir)
    return durations.find_duration_outliers(tables.zones, tables.texts)


def duration_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each name slows down between the start and end of a capture."""
    tables = Tables(spark, data_dir)
    return durations.compute_duration_trends(tables.zones, tables.texts)


def crash_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the zones that were still open when captures ended abruptly, per platform."""
    tables = Tables(spark, data_dir)
    return crashes.crash_sites(
        tables.zones, tables.texts, tables.ticks, tables.captures
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail duration quantiles per platform and name.

    Quantile sketches avoid the sort that exact percentiles require, so this suits frequent refreshes.
    """
    tables = Tables(spark, data_dir)
    return estimates.estimate_duration_quantiles(
        tables.zones, tables.texts, tables.captures
    )


def approx_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names and instances, per build and overall.

    A jump between builds means that instrumentation was added, or that names now contain runtime values.
    """
    tables = Tables(spark, data_dir)
    return estimates.estimate_instance_counts(
        tables.zones, tables.texts, tables.captures
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that account for at least 0.5% of all zones.

    Removing or downsampling these zones gives the largest reduction in capture size and profiler overhead.
    """
    tables = Tables(spark, data_dir)
    return estimates.find_frequent_names(tables.zones, tables.texts)


def sampled_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the zones, and use it to estimate the totals per name.

    The sample is persisted as a table for cheap exploratory analysis.
    """
    tables = Tables(spark, data_dir)
    store = write_sample(tables.zones, tables.texts, new_staging_path(spark, "sample"))
    return estimates.estimate_totals_from_sample(store.read("zones"), tables.texts)
