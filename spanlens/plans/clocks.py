"""Queries that calibrate the cycle counter and convert zone timestamps to wall-clock time."""

from pyspark.sql import DataFrame, SparkSession

from spanlens.analysis import clock, tiles
from spanlens.sources.tables import Tables


def clock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each capture's cycles per second from its two middle clock samples.

    Zones are timed in cycles, so every report in seconds or milliseconds depends on this rate.
    """
    tables = Tables(spark, data_dir)
    return clock.compute_clock_rates(tables.ticks, tables.sessions)


def clock_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each capture's cycles per second to all of its clock samples.

    A large difference from ``clock_rate`` means that the two samples it uses are unrepresentative.
    """
    tables = Tables(spark, data_dir)
    return clock.fit_clock_rates(tables.ticks, tables.sessions)


def clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between the two clocks of each capture.

    If the counter stalls or its rate varies widely, prefer ``interpolated_timeline`` to a single rate.
    """
    return clock.measure_clock_drift(Tables(spark, data_dir).ticks)


def zone_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone with its name, start time in seconds and duration in milliseconds."""
    tables = Tables(spark, data_dir)
    return clock.build_timeline(
        tables.zones,
        tables.texts,
        clock.compute_clock_rates(tables.ticks, tables.sessions),
    )


def interpolated_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's start and end in seconds, interpolated from the surrounding clock samples.

    The result stays accurate when the counter frequency changes during a run, for example under power saving.
    """
    tables = Tables(spark, data_dir)
    return clock.interpolated_timeline(tables.zones, tables.ticks, tables.sessions)


def timeline_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each capture into 32 time tiles and return the dominant name per thread, depth and tile.

    A viewer can render an overview from this small result without loading the zones.
    """
    tables = Tables(spark, data_dir)
    return tiles.find_dominant_names(tables.zones, tables.texts)
