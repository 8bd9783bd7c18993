"""Queries that replay a stored table through a streaming job and return the final output table."""

from pyspark.sql import DataFrame, SparkSession

from spanlens.sinks.store import Store
from spanlens.sources.tables import Tables
from spanlens.streaming import files, frames, zones
from spanlens.streaming.sources import replay
from spanlens.workspace import new_staging_path


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals per name from each capture's latest valid file."""
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "live-capture-totals")
    files.keep_capture_totals(
        _replay_table(tables, "capture_files"), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("totals")


def stream_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per capture and name."""
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "live-totals")
    zones.maintain_totals(
        _replay_table(tables, "zones"), tables.texts, output_path
    ).awaitTermination()
    return Store(spark, output_path).read("totals")


def stream_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute inclusive and exclusive cycles per capture and name.

    Zones arrive as they close, children before parents, so each micro-batch also corrects previously stored results.
    """
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "live-profile")
    zones.maintain_profile(
        _replay_table(tables, "zones"), tables.texts, output_path
    ).awaitTermination()
    return Store(spark, output_path).read("profile")


def stream_zone_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the zone stream.

    Producer retries deliver duplicate rows, which every report would otherwise double-count.
    """
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "distinct-zones")
    zones.keep_distinct(_replay_table(tables, "zones"), output_path).awaitTermination()
    return Store(spark, output_path).read("zones")


def stream_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each thread's activity into windows of 100 million cycles."""
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "live-windows")
    zones.maintain_window_load(
        _replay_table(tables, "zones"), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("windows")


def stream_thread_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each thread's activity into bursts separated by gaps of over a million cycles."""
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "live-bursts")
    zones.maintain_bursts(
        _replay_table(tables, "zones"), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("bursts")


def stream_slow_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for frames longer than 25 ms.

    A late-arriving clock sample initially looks like a slow frame, so alerts can be retracted.
    """
    tables = Tables(spark, data_dir)
    output_path = new_staging_path(spark, "live-alerts")
    frames.maintain_slow_frame_alerts(
        _replay_table(tables, "clock_ticks"), tables.sessions, output_path
    ).awaitTermination()
    return Store(spark, output_path).read("alerts")


def _replay_table(tables: Tables, name: str) -> DataFrame:
    return replay(tables.read(name), tables.path(name))
