"""Locate crash sites in truncated captures. Zones that are open during a crash have no end timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from spanlens.analysis.dictionary import with_decoded_text
from spanlens.analysis.register import with_capture_columns
from spanlens.functions.cycles import HAS_THREAD
from spanlens.functions.names import template
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import (
    running_max,
    with_running_aggregates,
    top_distinct_per_group,
)
from spanlens.operators.skew import measure_skew
from spanlens.schemas import CAPTURE_KEYS, LANE_KEYS, THREAD_KEYS
from spanlens.workspace import materialise


def find_unclosed_zones(zones: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the ``start_tsc``, ``depth`` and ``fullname_id`` of each thread's innermost unclosed zone.

    End events can also be lost mid-run, so a zone without one is treated as closed if its thread later starts or ends
    a zone at the same or a shallower depth, or if the capture continues for a full frame after the thread's last
    event. Of the remaining zones, the innermost is the one with the latest start, with ties broken by greatest depth.
    A null depth is treated as deepest.
    """
    last_open = "max(if(end_tsc IS NULL AND start_tsc IS NOT NULL, struct(start_tsc, fullname_id), NULL))"
    per_depth = zones.filter(HAS_THREAD).groupBy(*LANE_KEYS)
    lanes = materialise(
        per_depth.agg(
            *columns(last_event="max(greatest(start_tsc, end_tsc))", open=last_open)
        )
    )
    depth_order = [asc_nulls_last("depth")]
    with_latest_event = with_running_aggregates(
        lanes,
        THREAD_KEYS,
        depth_order,
        measure_skew(lanes, THREAD_KEYS),
        moved_on=running_max("last_event"),
    )
    crash_site = "if(open.start_tsc = moved_on, struct(open.start_tsc, depth IS NULL, depth, open.fullname_id), NULL)"
    threads = with_latest_event.groupBy(*THREAD_KEYS).agg(
        *columns(site=f"max({crash_site})", last_event="max(last_event)")
    )

    frame_boundaries = ticks.filter("tsc IS NOT NULL").select("capture_id", "tsc")
    last_frame_starts = top_distinct_per_group(
        frame_boundaries, CAPTURE_KEYS, [desc("tsc")], 2
    ).filter("position = 2")
    with_last_frame = lookup_join(
        threads.filter("site IS NOT NULL"), last_frame_starts, CAPTURE_KEYS, "left"
    )
    interrupted_threads = with_last_frame.filter("tsc IS NULL OR tsc <= last_event")
    return interrupted_threads.select(
        *THREAD_KEYS, "site.start_tsc", "site.depth", "site.fullname_id"
    )


def crash_sites(
    zones: DataFrame, texts: DataFrame, ticks: DataFrame, captures: DataFrame
) -> DataFrame:
    """Count the results of ``find_unclosed_zones`` per platform and zone template, with the affected build range.

    ``example_id`` is the smallest affected capture id.
    """
    sites = with_decoded_text(
        find_unclosed_zones(zones, ticks), texts, "fullname_id", "name"
    )
    return (
        with_capture_columns(sites, captures, "platform", "build_no")
        .groupBy("platform", template("name").alias("template"))
        .agg(
            *columns(
                n_threads="count(*)",
                n_captures="count(DISTINCT capture_id)",
                first_build_no="min(build_no)",
                last_build_no="max(build_no)",
                example_id="min(capture_id)",
            )
        )
    )
