"""Zone durations, and conversions from cycles to wall time or to a share of a capture's elapsed time."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Zone duration in cycles: negative if the zone ends before it starts, null if it is unfinished.
DURATION = "(end_tsc - start_tsc)"

# Filter predicates that determine which zones a report includes.
IS_FINISHED = "start_tsc IS NOT NULL AND end_tsc IS NOT NULL"
HAS_THREAD = "thread_id IS NOT NULL"
IS_COMPLETE = f"{IS_FINISHED} AND {HAS_THREAD} AND depth IS NOT NULL"
HAS_NON_NEGATIVE_DURATION = "start_tsc <= end_tsc"
HAS_POSITIVE_DURATION = "start_tsc < end_tsc"

# Fixed-point scale for profiles: this value represents 100% of the capture's elapsed time.
PROFILE_SCALE = 100_000


def share_of_elapsed(cycles: str, elapsed: str = "elapsed_tsc") -> Column:
    """Convert cycles to parts per 100,000 of ``elapsed``, exact and truncated toward zero; null if ``elapsed`` is 0."""
    return expr(
        f"CAST({cycles} AS DECIMAL(20, 0)) * {PROFILE_SCALE} div nullif({elapsed}, 0)"
    )


def to_seconds(count: str, frequency: str = "clocks_per_second") -> Column:
    """Convert a cycle or tick count to seconds. Returns null if the frequency is null or zero."""
    return expr(f"try_divide(double({count}), {frequency})")


def to_milliseconds(count: str, frequency: str = "clocks_per_second") -> Column:
    """Convert a cycle or tick count to milliseconds. Returns null if the frequency is null or zero."""
    return expr(f"try_divide(double({count}) * 1000, {frequency})")
