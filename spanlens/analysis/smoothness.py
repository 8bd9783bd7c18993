"""Frame smoothness across all captures: frame budget overruns and the zones correlated with stutters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from spanlens.analysis.clock import detect_combined_skew, with_positive_rate
from spanlens.analysis.dictionary import with_template
from spanlens.analysis.frames import (
    FRAME,
    frames,
    frames_with_median,
    is_slow,
    starting_in,
)
from spanlens.analysis.register import with_capture_columns
from spanlens.functions.cycles import to_milliseconds
from spanlens.functions.sql import columns
from spanlens.workspace import materialise


def compute_frame_budget_overruns(
    ticks: DataFrame, rates: DataFrame, captures: DataFrame, budget_ms: float = 20
) -> DataFrame:
    """Count the frames that exceed ``budget_ms`` and sum their overrun, per platform and build.

    Captures without a positive clock rate are excluded.
    """
    frame_times = with_positive_rate(frames(ticks), rates).withColumn(
        "ms", to_milliseconds("frame_tsc")
    )
    overrun = f"greatest(ms - {float(budget_ms)}, 0)"
    per_capture = frame_times.groupBy("capture_id").agg(
        *columns(
            n="count(*)",
            n_late=f"count_if({overrun} > 0)",
            overrun_ms=f"sum({overrun})",
            worst_ms="max(ms)",
        )
    )
    return (
        with_capture_columns(per_capture, captures, "platform", "build_no")
        .groupBy("platform", "build_no")
        .agg(
            *columns(
                n_captures="count(*)",
                n_smooth_captures="count_if(n_late = 0)",
                n_frames="sum(n)",
                n_late_frames="sum(n_late)",
                late_share="sum(n_late) / sum(n)",
                overrun_ms="sum(overrun_ms)",
                worst_ms="max(worst_ms)",
            )
        )
    )


def find_stutter_suspects(
    zones: DataFrame, texts: DataFrame, ticks: DataFrame, factor: float = 2
) -> DataFrame:
    """Compute each zone template's ``lift``: the slow share of frames in which it starts, relative to all frames.

    A ``lift`` well above 1 indicates intermittent work, such as garbage collection, that should be spread over frames.
    It is null if there are no slow frames.
    """
    flagged_frames = materialise(
        frames_with_median(ticks).withColumn("is_slow", is_slow(factor))
    )
    zone_starts = zones.select("capture_id", "start_tsc", "fullname_id")
    starts_with_frame = starting_in(
        zone_starts, flagged_frames, detect_combined_skew(zones, ticks), "is_slow"
    )
    per_template = (
        with_template(starts_with_frame, texts)
        .select(*FRAME, "is_slow", "template")
        .distinct()
        .groupBy("template")
        .agg(
            *columns(
                n_frames="count(*)",
                n_slow_frames="count_if(is_slow)",
                slow_share="avg(int(is_slow))",
            )
        )
    )
    baseline_share = flagged_frames.agg(expr("avg(int(is_slow))")).scalar()
    return per_template.withColumn("lift", try_divide("slow_share", baseline_share))
