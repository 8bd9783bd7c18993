"""Queries that break down the time spent in each capture."""

from pyspark.sql import DataFrame, SparkSession

from spanlens.analysis import hotspots, profile, threads
from spanlens.jobs.backfill import backfill_profiles
from spanlens.sources.tables import Tables
from spanlens.workspace import new_staging_path


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exclusive and inclusive time per capture and name, in parts per 100,000, sorted by descending cost.

    Start with this report: exclusive time separates code that is slow itself from code that only calls slow code.
    """
    tables = Tables(spark, data_dir)
    profile_df = profile.profile(tables.zones, tables.texts)
    return profile.order_by_cost_desc(
        profile_df, "excl", "name", n_rows=tables.texts.count()
    )


def zone_profile_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile per name and depth, so that each recursion level is reported separately."""
    tables = Tables(spark, data_dir)
    profile_df = profile.profile(tables.zones, tables.texts, by_depth=True)
    return profile.order_by_cost_desc(
        profile_df, "excl", "name", "min_depth", n_rows=tables.texts.count()
    )


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inclusive raw cycles per capture and name, sorted by descending cost.

    No call tree is needed, so this is the cheapest overview of a capture.
    """
    tables = Tables(spark, data_dir)
    return profile.order_by_cost_desc(
        profile.totals(tables.zones, tables.texts), "time", "fullname"
    )


def zone_totals_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inclusive raw cycles per name id, overall and per depth, without joining the dictionary.

    Unlike the reports by name, this includes every zone even if the dictionary is missing or incomplete.
    """
    return profile.totals_by_id_and_depth(Tables(spark, data_dir).zones)


def capture_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed cycles of each capture.

    Profiles are normalised by this value so that runs of different lengths can be compared.
    """
    return profile.elapsed(Tables(spark, data_dir).zones)


def zone_instance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instance count, part count and depth range of each name.

    The counts distinguish one long call from many short ones. A wide depth range suggests recursion or invalid nesting.
    """
    tables = Tables(spark, data_dir)
    return profile.compute_instance_stats(tables.zones, tables.texts)


def thread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the names in each thread by self time, with a running total.

    The running total shows how many names account for most of a thread's work.
    """
    tables = Tables(spark, data_dir)
    return profile.thread_profile(tables.zones, tables.texts)


def recursion_free_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inclusive cycles per name without double-counting recursive or overlapping zones.

    Plain totals count a recursive name once per level; this reports the time that threads actually spent in it.
    """
    tables = Tables(spark, data_dir)
    return threads.recursion_free_totals(tables.zones, tables.texts)


def name_template_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals by name template, grouping names that differ only in their numeric values.

    Many individually cheap names such as "Draw batch 17" can add up to the largest cost in a capture.
    """
    tables = Tables(spark, data_dir)
    return profile.template_totals(tables.zones, tables.texts)


def source_line_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten source lines by self time in each capture.

    The same name can be used at several source locations, and this identifies the expensive ones.
    """
    tables = Tables(spark, data_dir)
    return hotspots.find_hottest_lines(tables.zones, tables.texts)


def source_folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up self time through the source folder hierarchy.

    Folders usually correspond to subsystems and teams, so this attributes time to their performance budgets.
    """
    tables = Tables(spark, data_dir)
    return hotspots.roll_up_by_folder(tables.zones, tables.texts)


def profile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored profile table for all upload dates, and return it.

    Dashboards can then read profiles without scanning the zones, and a day with late uploads can be reprocessed alone.
    """
    tables = Tables(spark, data_dir)
    store = backfill_profiles(
        tables.zones,
        tables.texts,
        tables.captures,
        new_staging_path(spark, "daily-profiles"),
    )
    return store.read("profiles")
