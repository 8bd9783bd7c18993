"""Backfill the profiles table by upload day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, explode, lit

from spanlens.analysis.profile import compute_time_shares
from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.operators.pruning import CaptureFilter
from spanlens.schemas import CAPTURE_KEYS, SPAN_KEYS
from spanlens.sinks.store import Replace, Store
from spanlens.workspace import materialise, temporary_stages

# None represents captures that are missing from the captures table.
Day = date | None

_UNLISTED = "unlisted"


@temporary_stages()
def backfill_profiles(
    zones: DataFrame,
    texts: DataFrame,
    captures: DataFrame,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
    include_unlisted: bool | None = None,
    recompute: bool = False,
    days_per_commit: int = 31,
) -> Store:
    """Write profiles for the captures uploaded from ``first_day`` to ``last_day`` to the ``profiles`` table.

    Days are committed in batches, each together with its checkpoint entries in ``finished_days``. A restart skips the
    days listed there. With ``recompute``, finished days in the range are reprocessed and their rows overwritten.
    Captures missing from ``captures`` have a null upload day. By default they are included only if no date range is
    given; ``include_unlisted`` overrides this.
    """
    store = Store(zones.sparkSession, output)
    uploads = captures.select("capture_id", *columns(upload_day="to_date(uploaded_at)"))
    days: list[Day] = sorted(
        day
        for day in _collect_upload_days(uploads) - {None}
        if first_day <= day <= last_day
    )
    if include_unlisted or (
        include_unlisted is None and (first_day, last_day) == (date.min, date.max)
    ):
        days.append(None)
    finished_days = (
        _collect_upload_days(store.read("finished_days"))
        if "finished_days" in store
        else set()
    )
    if recompute:
        days += [
            day for day in finished_days - {None, *days} if first_day <= day <= last_day
        ]
    else:
        days = [day for day in days if day not in finished_days]

    for start in range(0, len(days), days_per_commit):
        batch_days = days[start : start + days_per_commit]
        batch_captures = _select_captures_for_days(batch_days, zones, uploads)
        capture_filter = CaptureFilter.of(batch_captures)
        batch_zones = capture_filter(zones.select(*SPAN_KEYS, "fullname_id"))
        # Profiling reads the zones twice. That is cheap for a pruned scan, but a join is worth materializing.
        shares = compute_time_shares(
            batch_zones if capture_filter.chosen is None else materialise(batch_zones),
            capture_filter(texts),
        )
        profiles = lookup_join(shares, batch_captures, CAPTURE_KEYS).select(
            "upload_day", *shares.columns
        )
        finished_days |= set(batch_days)
        finished_days_df = store.spark.range(1, numPartitions=1).select(
            explode(_to_date_array(list(finished_days))).alias("upload_day")
        )
        partition_expr = f"coalesce(string(upload_day), '{_UNLISTED}')"
        partitions = [str(day or _UNLISTED) for day in batch_days]
        store.commit(
            {
                "profiles": Replace(profiles, partition_expr, partitions),
                "finished_days": Replace(finished_days_df),
            }
        )
    return store


def _collect_upload_days(df: DataFrame) -> set[Day]:
    """Collect the distinct upload days to the driver. The result is small: at most one value per calendar day."""
    return {day for (day,) in df.select("upload_day").distinct().collect()}


def _to_date_array(days: Sequence[Day]) -> Column:
    return lit([day and day.isoformat() for day in days]).cast("array<date>")


def _select_captures_for_days(
    days: Sequence[Day], zones: DataFrame, uploads: DataFrame
) -> DataFrame:
    listed_captures = uploads.filter(
        array_contains(_to_date_array(days), col("upload_day"))
    )
    if None not in days:
        return listed_captures
    unlisted_captures = (
        zones.select("capture_id")
        .distinct()
        .join(uploads, "capture_id", "left")
        .filter("upload_day IS NULL")
    )
    return materialise(listed_captures.unionByName(unlisted_captures))
