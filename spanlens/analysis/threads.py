"""Thread utilisation, concurrency and lock contention.

Zones are treated as half-open intervals here, regardless of depth or name. Time covered by nested, overlapping or
duplicate zones of a thread is counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, struct

from spanlens.analysis.dictionary import named
from spanlens.analysis.profile import elapsed
from spanlens.functions.cycles import (
    DURATION,
    HAS_THREAD,
    HAS_NON_NEGATIVE_DURATION,
    HAS_POSITIVE_DURATION,
)
from spanlens.functions.sql import columns
from spanlens.operators.as_of import as_of
from spanlens.operators.coverage import compute_occupancy, sweep_intervals
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import max_before, position, with_running_aggregates
from spanlens.operators.skew import measure_skew
from spanlens.schemas import CAPTURE_KEYS, THREAD_KEYS
from spanlens.workspace import materialise

LOCK_KEYS = ("capture_id", "lock_ptr")


def compute_utilisation(zones: DataFrame) -> DataFrame:
    """Compute each thread's busy cycles, idle gaps between zones, and busy share of the capture's elapsed time."""
    busy_intervals = _select_busy_intervals(zones)
    per_thread = sweep_intervals(
        busy_intervals, THREAD_KEYS, measure_skew(busy_intervals, THREAD_KEYS)
    ).groupBy(*THREAD_KEYS)
    thread_stats = per_thread.agg(
        *columns(
            busy_tsc="sum(new_tsc)",
            n_gaps="count_if(gap_tsc > 0)",
            longest_gap_tsc="greatest(max(gap_tsc), 0)",
        )
    )
    shares = lookup_join(thread_stats, elapsed(zones), CAPTURE_KEYS).withColumn(
        "busy_share", expr("busy_tsc / elapsed_tsc")
    )
    return shares.drop("elapsed_tsc")


def compute_concurrency(zones: DataFrame) -> DataFrame:
    """Compute the total cycles and longest contiguous interval for each number of concurrently busy threads."""
    occupancy = compute_occupancy(
        _select_busy_intervals(zones),
        CAPTURE_KEYS,
        "thread_id",
        measure_skew(zones, CAPTURE_KEYS),
    )
    return occupancy.groupBy("capture_id", *columns(n_busy="n_active")).agg(
        *columns(total_tsc="sum(length_tsc)", longest_tsc="max(length_tsc)")
    )


def compute_lock_contention(zones: DataFrame) -> DataFrame:
    """Compute the cycles each lock was held or awaited by at least one thread (used) and at least two (contended)."""
    lock_intervals = _select_busy_intervals(zones.filter("lock_ptr != 0"), "lock_ptr")
    lock_counts = lock_intervals.groupBy(*LOCK_KEYS).agg(
        *columns(n_zones="count(*)", n_threads="count(DISTINCT thread_id)")
    )
    occupancy = compute_occupancy(
        lock_intervals, LOCK_KEYS, "thread_id", measure_skew(lock_intervals, LOCK_KEYS)
    )
    contention = occupancy.groupBy(*LOCK_KEYS).agg(
        *columns(
            used_tsc="sum(if(n_active >= 1, length_tsc, 0))",
            contended_tsc="sum(if(n_active >= 2, length_tsc, 0))",
            peak_threads="max(n_active)",
        )
    )
    return lock_counts.join(contention, list(LOCK_KEYS))


def compute_lock_waits(zones: DataFrame) -> DataFrame:
    """Compute the number and duration of waits per lock, holder thread and waiting thread.

    Locks are treated as FIFO: of the threads active on a lock, the earliest to arrive holds it and the others wait. A
    wait that spans multiple holders counts once for each, with the cycles that overlap its hold. A thread's nested and
    duplicate zones count once.
    """
    lock_intervals = _select_busy_intervals(zones.filter("lock_ptr != 0"), "lock_ptr")
    skew = measure_skew(lock_intervals, LOCK_KEYS)
    requests = sweep_intervals(
        skew.colocate(lock_intervals), [*LOCK_KEYS, "thread_id"], skew
    ).filter("new_tsc > 0")
    requests = requests.select(
        *LOCK_KEYS, "thread_id", *columns(start_tsc="end_tsc - new_tsc"), "end_tsc"
    )
    arrival_order = ["start_tsc", "end_tsc", "thread_id"]
    queued = materialise(
        with_running_aggregates(
            skew.computed_once(requests),
            LOCK_KEYS,
            arrival_order,
            skew,
            freed=max_before("end_tsc"),
        )
    )

    holds = queued.selectExpr(
        *LOCK_KEYS,
        "thread_id AS holder_id",
        "greatest(start_tsc, freed) AS since",
        "end_tsc AS till",
    )
    numbered_holds = materialise(
        with_running_aggregates(
            holds.filter("since < till"), LOCK_KEYS, ["since"], skew, turn=position()
        )
    )
    waits = queued.filter("freed > start_tsc").withColumn(
        "end_tsc", least("end_tsc", "freed")
    )
    hold_starts = numbered_holds.withColumn("mark", struct("since", "turn"))
    waits_per_hold = as_of(
        waits, hold_starts, LOCK_KEYS, skew, earliest="start_tsc", latest="end_tsc - 1"
    ).withColumn("turn", expr("explode(sequence(earliest.turn, latest.turn))"))
    overlap = "least(end_tsc, till) - greatest(start_tsc, since)"
    return (
        lookup_join(waits_per_hold, numbered_holds, [*LOCK_KEYS, "turn"])
        .groupBy(*LOCK_KEYS, "holder_id", *columns(waiter_id="thread_id"))
        .agg(
            *columns(
                n_waits="count(*)",
                waited_tsc=f"sum({overlap})",
                longest_tsc=f"max({overlap})",
            )
        )
    )


def recursion_free_totals(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute each name's summed duration and ``covered_tsc``, which counts recursion and overlap on a thread once."""
    valid_zones = zones.filter(f"{HAS_NON_NEGATIVE_DURATION} AND {HAS_THREAD}")
    intervals = named(valid_zones, texts).select(
        *THREAD_KEYS, "name", "start_tsc", "end_tsc"
    )
    coverage = sweep_intervals(
        intervals, [*THREAD_KEYS, "name"], measure_skew(valid_zones, THREAD_KEYS)
    )
    return coverage.groupBy("capture_id", "name").agg(
        *columns(summed_tsc=f"sum({DURATION})", covered_tsc="sum(new_tsc)")
    )


def _select_busy_intervals(zones: DataFrame, *extra_cols: str) -> DataFrame:
    return zones.filter(f"{HAS_POSITIVE_DURATION} AND {HAS_THREAD}").select(
        *THREAD_KEYS, "start_tsc", "end_tsc", *extra_cols
    )
