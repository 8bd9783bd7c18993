"""Generate slow-frame alerts from a stream of clock samples."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spanlens.analysis import clock
from spanlens.functions.cycles import to_milliseconds
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join, union_all
from spanlens.operators.skew import measure_skew
from spanlens.schemas import BOUND_COLUMNS, CAPTURE_KEYS
from spanlens.sinks.layout import PartitionLayout
from spanlens.sinks.store import Append, Change
from spanlens.streaming.runner import MicroBatch, start
from spanlens.workspace import materialise

_PERIOD_KEY = ("capture_id", "period")


def maintain_slow_frame_alerts(
    ticks: DataFrame,
    sessions: DataFrame,
    output: str,
    limit_ms: float = 25,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``alerts`` table: frames that took longer than ``limit_ms`` according to the tick clock.

    Each batch recomputes the frames of the periods it has samples in and retracts their previous alerts, so a late
    sample that fills a gap clears its alert. Only those periods are read from ``samples``. Frames that span periods,
    however long, are derived from the ``periods`` table, which stores the first and last sample of each period.
    """
    tick_rates = clock.get_tick_rates(sessions).filter("ticks_per_second > 0")

    def process_batch(batch: MicroBatch) -> dict[str, Change]:
        store, layout = batch.store, batch.store.layout
        new_samples = batch.rows.filter(clock.IS_SAMPLE)
        period_col = columns(period=layout.period("tsc"))
        # Bitwise NOT reverses the tsc order, so min() also finds the last sample and breaks ties by lowest tick.
        bound_cols = columns(
            first="struct(tsc, tick)", last="struct(~tsc AS turned, tick)"
        )
        period_bounds = new_samples.select("capture_id", *period_col, *bound_cols)
        affected_periods = materialise(period_bounds.select(*_PERIOD_KEY).distinct())

        period_start = f"shiftleft(period, {layout.period_bits})"
        range_cols = columns(
            tick="0L",
            tsc=f"explode(array({period_start}, {period_start} + {(1 << layout.period_bits) - 1}))",
        )
        stored_samples = batch.near(
            "samples", affected_periods.select("capture_id", *range_cols), ["tsc"]
        ).select("*", *period_col)
        boundary_samples = batch.touched(
            store.read("periods", period_bounds, layout.buckets(affected_periods))
        ).selectExpr(
            "capture_id",
            "stack(2, first.tick, first.tsc, last.tick, ~last.turned) AS (tick, tsc)",
        )
        samples = materialise(
            union_all(
                new_samples,
                lookup_join(
                    stored_samples, affected_periods, _PERIOD_KEY, "left_semi"
                ).drop("period"),
                boundary_samples,
            )
        )
        alerts = _filter_affected_frames(
            _find_slow_frames(samples, tick_rates, limit_ms), affected_periods, layout
        )
        existing_alerts = batch.touched(
            store.read("alerts", alerts, layout.near(new_samples, ["tsc"]))
        )
        retracted_keys = materialise(
            _filter_affected_frames(existing_alerts, affected_periods, layout).select(
                "capture_id", *BOUND_COLUMNS
            )
        )
        return {
            "samples": Append(new_samples, layout.by_time("tsc")),
            "periods": batch.accumulate(
                "periods", period_bounds, _PERIOD_KEY, first="min", last="min"
            ),
            "alerts": store.upsert(
                "alerts", alerts, retracted_keys, layout.by_time(*BOUND_COLUMNS)
            ),
        }

    return start(ticks, output, process_batch, every)


def _find_slow_frames(
    samples: DataFrame, tick_rates: DataFrame, limit_ms: float
) -> DataFrame:
    elapsed_ticks = "CAST(tick AS DECIMAL(20, 0)) - previous.tick"
    return (
        lookup_join(
            clock.build_clock_segments(samples, measure_skew(samples, CAPTURE_KEYS)),
            tick_rates,
            CAPTURE_KEYS,
        )
        .filter(
            f"({elapsed_ticks}) * 1000 > CAST(ticks_per_second AS DECIMAL(20, 0)) * {float(limit_ms)}"
        )
        .select(
            "capture_id",
            *columns(start_tsc="previous.tsc", end_tsc="tsc"),
            to_milliseconds(elapsed_ticks, "ticks_per_second").alias("frame_ms"),
        )
    )


def _filter_affected_frames(
    frames: DataFrame, affected_periods: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Keep the frames within ``affected_periods``, plus all frames of the same captures that span multiple periods."""
    start_period, end_period = map(layout.period, BOUND_COLUMNS)
    with_period = frames.selectExpr(
        "*", f"if({start_period} = {end_period}, {start_period}, NULL) AS period"
    )
    return lookup_join(
        with_period,
        union_all(affected_periods, affected_periods.select("capture_id")),
        _PERIOD_KEY,
        "left_semi",
    ).drop("period")
