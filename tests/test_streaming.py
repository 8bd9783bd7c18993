"""Tests for streaming jobs, run one micro-batch at a time with late data, failures and restarts."""

import re
from itertools import count, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spanlens import schemas
from spanlens.operators import pruning
from spanlens.sinks.store import Append, Store
from spanlens.streaming import files, frames, runner, zones
from spanlens.streaming.sources import read_parquet_stream
from tests.builders import (
    make_arrow_table,
    make_capture_bytes,
    dictionary,
    make_df,
    make_upload,
    make_zone,
)
from tests.compare import assert_same_rows
from tests.reads import track_rows_read
from tests.stops import Stopped, stop_before_commit


@pytest.fixture(autouse=True)
def short_periods(configure):
    """Use 16-cycle periods so that even small inputs fill several partitions and cross partition boundaries."""
    configure(
        {
            "spark.spanlens.layout.period_bits": 4,
            "spark.spanlens.layout.bucket_captures": 2,
        }
    )


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that write a batch, run the job until it catches up and return its output table.

    The first attempt at the second batch is interrupted just before its commit, which must leave the store unchanged.
    """

    def make_feeder(schema, job, table):
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        batch_ids = count()
        input_dir.mkdir()

        def run_job() -> None:
            job(
                read_parquet_stream(spark, input_dir, schema, files_per_batch=1),
                output_dir,
            ).awaitTermination()

        def run_batch(*rows):
            if rows:
                pq.write_table(
                    make_arrow_table(schema, rows),
                    input_dir / f"{(batch_id := next(batch_ids))}.parquet",
                )
                if batch_id == 1:
                    with pytest.raises(
                        StreamingQueryException, match="Stopped"
                    ), stop_before_commit():
                        run_job()
                    assert Store(spark, output_dir).version == 1
            run_job()
            return Store(spark, output_dir).read(table).drop("capture_id")

        return run_batch

    return make_feeder


def test_totals_count_each_batch_exactly_once_on_failure_before_or_after_commit(
    spark, feeder, monkeypatch
):
    def commit_and_stop(*args: object, original_commit=Store.commit) -> None:
        original_commit(*args)
        raise Stopped

    texts_df = dictionary(spark, ["A", None])
    run_batch = feeder(
        schemas.ZONES,
        lambda stream, output: zones.maintain_totals(stream, texts_df, output),
        "totals",
    )
    run_batch(make_zone(1, 0, 0, 10), make_zone(2, 0, 0, None))
    assert_same_rows(
        run_batch(make_zone(1, 0, 0, 30)), [("A", 2, 40, 30), (None, 1, None, None)]
    )

    with pytest.raises(StreamingQueryException), monkeypatch.context() as patch:
        patch.setattr(Store, "commit", commit_and_stop)
        run_batch(make_zone(2, 0, 5, 1))
    assert_same_rows(run_batch(), [("A", 2, 40, 30), (None, 2, -4, -4)])


def test_profile_is_corrected_for_late_parents_and_late_children(
    spark, feeder, monkeypatch
):
    monkeypatch.setattr(pruning, "MOST_LISTED_CAPTURES", 0)
    texts_df = dictionary(spark, ["Parent", "Child"])
    run_batch = feeder(
        schemas.ZONES,
        lambda stream, output: zones.maintain_profile(stream, texts_df, output),
        "profile",
    )
    assert_same_rows(run_batch(make_zone(2, 1, 10, 20)), [("Child", 10, 10)])
    assert_same_rows(
        run_batch(make_zone(1, 0, 0, 100)), [("Child", 10, 10), ("Parent", 100, 90)]
    )
    assert_same_rows(
        run_batch(make_zone(2, 1, 10, 20), make_zone(9, 1, 50, 55)),
        [("Child", 20, 20), ("Parent", 100, 75)],
    )


def test_windows_include_late_zones(feeder):
    run_batch = feeder(
        schemas.ZONES,
        lambda stream, output: zones.maintain_window_load(stream, output, 10),
        "windows",
    )
    run_batch(make_zone(1, 0, 0, 5), make_zone(1, 0, 20, 21))
    run_batch(make_zone(1, 1, 20, 29))
    assert_same_rows(
        run_batch(make_zone(1, 0, 7, 9)), [(1, 0, 2, 7, 5, 0), (1, 20, 2, 1, 9, 1)]
    )


@pytest.mark.parametrize(
    "most_listed, pushed",
    [(10, "EqualTo(capture_id,7)"), (0, "LessThanOrEqual(capture_id,7)")],
)
def test_state_scans_push_down_filters_and_prune_partitions(
    spark, tmp_path, capsys, configure, monkeypatch, most_listed, pushed
):
    monkeypatch.setattr(pruning, "MOST_LISTED_CAPTURES", most_listed)
    configure({"spark.sql.maxMetadataStringLength": 2000})
    schema = "capture_id bigint, start_tsc bigint, end_tsc bigint"
    state = Store(spark, tmp_path)
    rows = [
        (7, 0, 5),
        (7, 90, 99),
        (6, 100, 101),
        (8, 100, 101),
        (7, 90, 100),
        (7, 111, 120),
        (7, 110, 110),
    ]
    state.commit(
        {
            "t": Append(
                make_df(spark, schema, rows),
                state.layout.by_time(*schemas.BOUND_COLUMNS),
            )
        }
    )
    batch_df = make_df(spark, schema, [(7, 103, 107)])

    pruned_df = runner.MicroBatch(batch_df, state).near(
        "t", batch_df, schemas.BOUND_COLUMNS, margin=3
    )
    pruned_df.explain()
    (pushed_filters,) = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
    assert (
        pushed in pushed_filters and "GreaterThanOrEqual(end_tsc,100)" in pushed_filters
    )
    assert {file.split("/")[-2] for file in pruned_df.inputFiles()} == {
        "partition=3-6",
        "partition=3-across",
    }
    assert_same_rows(pruned_df, [(7, 90, 100), (7, 110, 110)])


@pytest.mark.parametrize("most_listed", [10, 0])
def test_state_pruning_reads_batch_once_and_leaves_nothing_cached(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(pruning, "MOST_LISTED_CAPTURES", most_listed)
    schema = "capture_id bigint, start_tsc bigint"
    state = Store(spark, tmp_path)
    matching_rows = [(7, None), (7, -(2**63)), (7, 100), (9, 2**63 - 1), (5, None)]
    other_rows = [(7, 500), (6, 100), (8, None)]
    state.commit(
        {
            "t": Append(
                make_df(spark, schema, [*matching_rows, *other_rows]),
                state.layout.by_time("start_tsc"),
            )
        }
    )
    batch_df, n_rows_read = track_rows_read(make_df(spark, schema, matching_rows * 2))
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    runner.advance(
        runner.MicroBatch(batch_df, state),
        lambda batch: {"u": Append(batch.near("t", batch_df, ["start_tsc"]))},
    )
    assert_same_rows(state.read("u"), matching_rows)
    assert n_rows_read.value == len(matching_rows) * 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_empty_batch_matches_no_state_rows(spark, tmp_path):
    df = make_df(spark, "capture_id bigint, start_tsc bigint", [(7, None), (7, 100)])
    state = Store(spark, tmp_path)
    state.commit({"t": Append(df, state.layout.by_time("start_tsc"))})
    assert (
        runner.MicroBatch(df.limit(0), state)
        .near("t", df.limit(0), ["start_tsc"])
        .isEmpty()
    )


def test_deduplicates_within_and_across_batches(feeder):
    run_batch = feeder(schemas.ZONES, zones.keep_distinct, "zones")
    null_zone = make_zone(None, None, None, None)
    assert run_batch(null_zone, null_zone).count() == 1
    assert (
        run_batch(
            null_zone, null_zone | {"flags": 1}, null_zone | {"capture_id": 2}
        ).count()
        == 3
    )


def test_late_zone_merges_two_bursts(feeder):
    run_batch = feeder(
        schemas.ZONES,
        lambda stream, output: zones.maintain_bursts(stream, output, 10),
        "bursts",
    )
    initial_bursts_df = run_batch(
        make_zone(1, 0, 0, 10), make_zone(1, 0, 40, 50), make_zone(1, 0, 61, 70)
    )
    assert_same_rows(initial_bursts_df, [(1, 0, 10, 1), (1, 40, 50, 1), (1, 61, 70, 1)])
    assert_same_rows(
        run_batch(make_zone(1, 0, 20, 30)), [(1, 0, 50, 3), (1, 61, 70, 1)]
    )


def test_late_sample_that_splits_slow_frame_retracts_alert(spark, feeder):
    sessions_df = make_df(spark, schemas.SESSION_INFO, [(1, 1000)])
    run_batch = feeder(
        schemas.CLOCK_TICKS,
        lambda stream, output: frames.maintain_slow_frame_alerts(
            stream, sessions_df, output
        ),
        "alerts",
    )
    alerts_df = run_batch(*[(1, tick, tick * 10) for tick in (0, 30, 80, 120)])
    assert_same_rows(alerts_df, [(0, 300, 30.0), (300, 800, 50.0), (800, 1200, 40.0)])
    assert_same_rows(run_batch((1, 55, 550)), [(0, 300, 30.0), (800, 1200, 40.0)])


def test_alerts_handle_out_of_order_samples_and_read_only_affected_periods(
    spark, feeder, monkeypatch
):
    rng = Random(3)
    sessions_df = make_df(spark, schemas.SESSION_INFO, [(1, 1000)])
    run_batch = feeder(
        schemas.CLOCK_TICKS,
        lambda stream, output: frames.maintain_slow_frame_alerts(
            stream, sessions_df, output
        ),
        "alerts",
    )
    state_reads = []
    original_near = runner.MicroBatch.near

    def record_state_read(*args):
        state_reads.append([row.tsc for row in original_near(*args).collect()])
        return original_near(*args)

    monkeypatch.setattr(runner.MicroBatch, "near", record_state_read)
    min_tick_by_tsc = {}
    for tsc_values in (
        rng.choices(range(-900, 900), k=300),
        rng.choices(range(-900, 900), k=60),
        [37, 805],
    ):
        samples = [(1, 5 * tsc + rng.randrange(9), tsc) for tsc in tsc_values]
        for _, tick, tsc in samples:
            min_tick_by_tsc[tsc] = min(tick, min_tick_by_tsc.get(tsc, tick))
        spans = [
            (start, end, float(min_tick_by_tsc[end] - min_tick_by_tsc[start]))
            for start, end in pairwise(sorted(min_tick_by_tsc))
        ]
        assert_same_rows(run_batch(*samples), [span for span in spans if span[2] > 25])
    assert state_reads[-1] and {tsc // 16 for tsc in state_reads[-1]} <= {
        37 // 16,
        805 // 16,
    }


def test_only_newer_valid_file_replaces_capture(feeder):
    def make_payload(name: str) -> bytes:
        return make_capture_bytes([make_zone(1, 0, 0, 5)], [name])

    run_batch = feeder(schemas.CAPTURE_FILES, files.keep_capture_totals, "totals")
    run_batch(make_upload(1, make_payload("first"), 7, hour=5))
    assert_same_rows(
        run_batch(
            make_upload(2, make_payload("older"), 7, hour=1),
            make_upload(3, None, 7, hour=9),
        ),
        [(1, "first", 5)],
    )
    assert_same_rows(
        run_batch(make_upload(4, make_payload("newer"), 7, hour=5)), [(4, "newer", 5)]
    )
