"""Convert cycle counters to wall-clock time.

A capture samples two clocks at every frame boundary: ``tick``, whose rate it reports, and ``tsc``, the cycle counter
used to time zones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, struct, try_divide, when

from spanlens.analysis.dictionary import with_decoded_text
from spanlens.functions.cycles import DURATION, to_milliseconds, to_seconds
from spanlens.functions.integers import difference_as_double
from spanlens.functions.sql import columns
from spanlens.operators.as_of import as_of
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import (
    group_total,
    max_before,
    position,
    with_running_aggregates,
)
from spanlens.operators.skew import SkewProfile, measure_skew
from spanlens.schemas import CAPTURE_KEYS

TIMELINE_COLUMNS = ("name", "thread_id", "start_s", "duration_ms", "depth")

IS_SAMPLE = "tick IS NOT NULL AND tsc IS NOT NULL"
HAS_POSITIVE_RATE = "clocks_per_second > 0"

_UNIQUE_TICK_RATE = (
    "if(min(ticks_per_second) = max(ticks_per_second), min(ticks_per_second), NULL)"
)
_MIN_TSC = f"{-(2**63)}L"


def get_tick_rates(sessions: DataFrame) -> DataFrame:
    """Return each capture's ``ticks_per_second``, or null if the reported rates are missing or conflicting."""
    return sessions.groupBy("capture_id").agg(
        *columns(ticks_per_second=_UNIQUE_TICK_RATE)
    )


def compute_clock_rates(
    ticks: DataFrame, sessions: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Compute each capture's ``clocks_per_second`` from its two middle samples in tick order.

    For n rows, these are at zero-based positions n div 2 and n div 2 + 1. The rate is null if there are fewer than
    three rows, the pair contains a null or equal ticks, or the capture has no unique tick rate.
    """
    ranked = with_running_aggregates(
        ticks,
        CAPTURE_KEYS,
        ["tick", "tsc"],
        skew or measure_skew(ticks, CAPTURE_KEYS),
        position=position(),
        n=group_total(),
        previous=max_before("struct(tick, tsc)"),
    )
    slope = try_divide(
        difference_as_double("tsc", "previous.tsc"),
        difference_as_double("tick", "previous.tick"),
    )
    return (
        ranked.filter("position = least(n div 2 + 2, n)")
        .select("capture_id", when(expr("n >= 3"), slope).alias("clocks_per_tick"))
        .unionByName(sessions, allowMissingColumns=True)
        .groupBy("capture_id")
        .agg(*columns(clocks_per_second=f"max(clocks_per_tick) * {_UNIQUE_TICK_RATE}"))
    )


def with_positive_rate(
    rows: DataFrame, rates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``clocks_per_second`` onto ``rows`` for captures with a positive clock rate."""
    return lookup_join(rows, rates.filter(HAS_POSITIVE_RATE), CAPTURE_KEYS, how)


def build_timeline(zones: DataFrame, texts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each zone's name, start in seconds since the counter's origin, and duration in milliseconds.

    Zones with no name, end or usable rate are kept, with nulls in the affected columns.
    """
    with_rates = lookup_join(
        with_decoded_text(zones, texts, "fullname_id", "name"),
        rates,
        CAPTURE_KEYS,
        "left",
    )
    time_columns = {
        "start_s": to_seconds("start_tsc"),
        "duration_ms": to_milliseconds(DURATION),
    }
    return with_rates.withColumns(time_columns).select("capture_id", *TIMELINE_COLUMNS)


def detect_combined_skew(zones: DataFrame, ticks: DataFrame) -> SkewProfile:
    """Detect skewed captures in the union of zones and clock samples."""
    return measure_skew(
        zones.select(*CAPTURE_KEYS).union(ticks.select(*CAPTURE_KEYS)), CAPTURE_KEYS
    )


def build_clock_segments(ticks: DataFrame, skew: SkewProfile) -> DataFrame:
    """Add ``position`` and the ``previous`` sample in counter order, dropping each capture's first sample.

    Samples are deduplicated by counter value, keeping the smallest tick.
    """
    samples = (
        ticks.filter(IS_SAMPLE)
        .groupBy("capture_id", "tsc")
        .agg(*columns(tick="min(tick)"))
    )
    with_previous = with_running_aggregates(
        samples,
        CAPTURE_KEYS,
        ["tsc"],
        skew,
        position=position(),
        previous=max_before("struct(tsc, tick)"),
    )
    return with_previous.filter("position > 1")


def interpolated_timeline(
    zones: DataFrame, ticks: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Convert each zone's start and end to seconds by linear interpolation between the surrounding samples.

    Unlike a single rate, this accounts for clock drift. Values outside the sampled range are extrapolated from the
    first or last segment.
    """
    segment_struct = struct(
        *columns(
            since=f"if(position = 2, {_MIN_TSC}, previous.tsc)",
            tsc="previous.tsc",
            tick="previous.tick",
        ),
        difference_as_double("tick", "previous.tick").alias("ticks"),
        difference_as_double("tsc", "previous.tsc").alias("cycles"),
        "ticks_per_second",
    )
    segments = lookup_join(
        build_clock_segments(ticks, measure_skew(ticks, CAPTURE_KEYS)),
        get_tick_rates(sessions),
        CAPTURE_KEYS,
    )
    zone_columns = ["capture_id", "thread_id", "fullname_id", "start_tsc", "end_tsc"]
    with_segments = as_of(
        zones.select(*zone_columns),
        segments.withColumn("mark", segment_struct),
        CAPTURE_KEYS,
        detect_combined_skew(zones, ticks),
        start_line="start_tsc",
        end_line="end_tsc",
    )

    def interpolate_seconds(bound: str) -> Column:
        segment = col(f"{bound}_line")
        tick = (
            segment["tick"]
            + difference_as_double(f"{bound}_tsc", f"{bound}_line.tsc")
            * segment["ticks"]
            / segment["cycles"]
        )
        return try_divide(tick, segment["ticks_per_second"]).alias(f"{bound}_s")

    return with_segments.select(
        *zone_columns, interpolate_seconds("start"), interpolate_seconds("end")
    )


def measure_clock_drift(ticks: DataFrame) -> DataFrame:
    """Measure drift between the two clocks across consecutive samples, to show how reliable one calibration is.

    Counts the steps in which the counter stalls or the tick clock freezes or runs backward, and reports the minimum,
    lower median and maximum cycles per tick over the remaining steps.
    """
    skew = measure_skew(ticks, CAPTURE_KEYS)
    with_previous = with_running_aggregates(
        _distinct_samples(ticks),
        CAPTURE_KEYS,
        ["tsc", "tick"],
        skew,
        previous=max_before("struct(tsc, tick)"),
    )
    steps = with_previous.select(
        "capture_id",
        difference_as_double("tsc", "previous.tsc").alias("cycles"),
        difference_as_double("tick", "previous.tick").alias("ticks"),
    ).withColumn("ratio", expr("if(cycles > 0 AND ticks > 0, cycles / ticks, NULL)"))
    ranked = with_running_aggregates(
        steps,
        CAPTURE_KEYS,
        [asc_nulls_last("ratio")],
        skew,
        position=position(),
        n=group_total("int(ratio IS NOT NULL)"),
    )
    return ranked.groupBy("capture_id").agg(
        *columns(
            n_steps="count(cycles)",
            n_stalled="count_if(cycles = 0)",
            n_frozen="count_if(ticks = 0)",
            n_backward="count_if(ticks < 0)",
            min_ratio="min(ratio)",
            median_ratio="max(if(position = (n + 1) div 2, ratio, NULL))",
            max_ratio="max(ratio)",
        )
    )


def fit_clock_rates(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate clock rates by least-squares regression of counter on tick over all distinct samples.

    This is more stable than a two-sample estimate. Each capture's minimum is first subtracted exactly from both clocks
    to avoid precision loss on large counters.
    """
    origins = (
        ticks.filter(IS_SAMPLE)
        .groupBy("capture_id")
        .agg(*columns(tick_0="min(tick)", tsc_0="min(tsc)"))
    )
    points = lookup_join(
        _distinct_samples(ticks), origins, CAPTURE_KEYS, "left"
    ).withColumns(
        {
            "x": difference_as_double("tick", "tick_0"),
            "y": difference_as_double("tsc", "tsc_0"),
        }
    )
    fits = points.groupBy("capture_id").agg(
        *columns(
            n_samples="count(x)",
            clocks_per_tick="try_divide(covar_pop(x, y), var_pop(x))",
            r_squared="try_divide(pow(covar_pop(x, y), 2), var_pop(x) * var_pop(y))",
        )
    )
    return lookup_join(fits, get_tick_rates(sessions), CAPTURE_KEYS, "left").select(
        "capture_id",
        "n_samples",
        "clocks_per_tick",
        *columns(
            clocks_per_second="clocks_per_tick * ticks_per_second",
            r_squared="if(r_squared > 1, 1, r_squared)",
        ),
    )


def _distinct_samples(ticks: DataFrame) -> DataFrame:
    """Deduplicate samples. Rows missing either clock collapse to one null sample so their capture is retained."""
    masked_columns = columns(
        tick=f"if({IS_SAMPLE}, tick, NULL)", tsc=f"if({IS_SAMPLE}, tsc, NULL)"
    )
    return ticks.select("capture_id", *masked_columns).distinct()
