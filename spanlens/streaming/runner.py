"""Write a stream to a ``Store`` with exactly-once semantics.

Zones arrive when they close, sometimes much later, and none may be dropped as late data, so no watermark could ever
evict executor state. These jobs keep their state in stored tables instead, partitioned by capture and time. Each
micro-batch reads the affected partitions, appends to or overwrites them, and commits the changes together with its
batch id. A batch that is redelivered after a restart is skipped if its id is already committed.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, pairwise, starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc
from pyspark.sql.streaming import StreamingQuery

from spanlens.functions.sql import columns, sums
from spanlens.operators.pruning import CaptureFilter
from spanlens.sinks.layout import get_partition_names
from spanlens.sinks.store import Change, Replace, Store
from spanlens.workspace import materialise, stage, temporary_stages

# On top of partition pruning, state is filtered by time for the captures with the most rows in a batch. These limit
# the number of such captures and the number of time ranges for each.
MAX_TIME_FILTERED_CAPTURES = 32
MAX_TIME_RANGES = 4


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch: its ``rows``, the ``store`` before they are applied, and ``cleanup`` callbacks to run after."""

    rows: DataFrame
    store: Store
    cleanup: ExitStack = field(default_factory=ExitStack)

    @cached_property
    def touched(self) -> CaptureFilter:
        """A filter that restricts a table to the captures in this batch."""
        return CaptureFilter.of(self.rows)

    def near(
        self, table: str, new_rows: DataFrame, time_cols: Sequence[str], margin: int = 0
    ) -> DataFrame:
        """Return a superset of the stored rows within ``margin`` cycles of any of ``new_rows`` in the same capture.

        The table has the columns of ``new_rows`` and is partitioned by ``time_cols``, which bound a row's time range.
        """
        if table not in self.store:
            return new_rows.limit(0)
        period_stats = self._outline(new_rows, time_cols)
        stored_rows = self.store.read(
            table,
            partitions=self.store.layout.near(
                period_stats, ["earliest", "latest"], margin
            ),
        )
        return CaptureFilter.of(period_stats)(stored_rows).filter(
            self._is_near(period_stats, time_cols, margin)
        )

    def accumulate(
        self,
        table: str,
        new_rows: DataFrame,
        keys: Sequence[str],
        *time_cols: str,
        **aggregations: str,
    ) -> Replace:
        """Return a change that rewrites the affected partitions, aggregating ``new_rows`` and stored rows by ``keys``.

        ``aggregations`` maps each measure to its aggregate function. The table is partitioned by capture, and by
        ``time_cols`` if given.
        """

        def aggregate(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*keys).agg(
                *columns(
                    **{name: f"{func}({name})" for name, func in aggregations.items()}
                )
            )

        new_rows = materialise(aggregate(new_rows))
        partition_by = (
            self.store.layout.by_time(*time_cols)
            if time_cols
            else self.store.layout.by_capture
        )
        partitions = get_partition_names(new_rows, partition_by)
        return Replace(
            aggregate(
                new_rows.unionByName(self.store.read(table, new_rows, partitions))
            ),
            partition_by,
            partitions,
        )

    def _outline(self, new_rows: DataFrame, time_cols: Sequence[str]) -> DataFrame:
        """Return the row count ``n`` and the ``earliest`` and ``latest`` time per capture and ``period``.

        These statistics are enough to prune by partition, capture and time range, so one scan serves all three.
        """
        least, greatest = (
            f"{func}({time_cols[0]}, {time_cols[-1]})" for func in ("least", "greatest")
        )
        by_period = new_rows.groupBy(
            "capture_id", *columns(period=self.store.layout.period(time_cols[0]))
        )
        period_stats = by_period.agg(
            *columns(n="count(*)", earliest=f"min({least})", latest=f"max({greatest})")
        ).persist()
        self.cleanup.callback(period_stats.unpersist)
        return period_stats

    def _is_near(
        self, period_stats: DataFrame, time_cols: Sequence[str], margin: int
    ) -> str:
        """Build a time range predicate from simple comparisons, so that it can be pushed down to the Parquet scan.

        Each capture's new rows are split into ranges at the widest gaps, so a late row does not widen the other ranges.
        """

        def build_overlap_predicate(range_start: int, range_end: int) -> str:
            lower_bound = " OR ".join(
                f"{col} >= {max(range_start - margin, -(2**63))}L" for col in time_cols
            )
            upper_bound = " OR ".join(
                f"{col} <= {min(range_end + margin, 2**63 - 1)}L" for col in time_cols
            )
            return f"({lower_bound}) AND ({upper_bound})"

        # Bucket the periods with a modulo to limit how much is collected to the driver.
        by_bucket = period_stats.dropna().groupBy(
            "capture_id", *columns(cell="pmod(period, 1021)")
        )
        bucket_ranges = by_bucket.agg(
            *sums("n"), *columns(stretch="struct(min(earliest), max(latest))")
        )
        capture_ranges = bucket_ranges.groupBy("capture_id").agg(
            *sums("n"), collect_list("stretch")
        )
        conditions = [
            f"(capture_id != {capture_id}L OR {time_cols[0]} IS NULL OR {' OR '.join(starmap(build_overlap_predicate, _coalesce_ranges(ranges)))})"
            for capture_id, _, ranges in capture_ranges.orderBy(desc("n")).take(
                MAX_TIME_FILTERED_CAPTURES
            )
        ]
        return " AND ".join(conditions) or "true"


BatchHandler = Callable[[MicroBatch], Mapping[str, Change]]


def start(
    stream: DataFrame, output: str, step: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Apply ``step`` to each micro-batch and commit its changes to the ``Store`` at ``output``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as "1 minute".
    Its checkpoint is also stored under ``output``, so a restarted query resumes where it left off.
    """
    store = Store(stream.sparkSession, output)

    @temporary_stages()
    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if store.batch_id is not None and batch_id < store.batch_id:
            raise RuntimeError(
                f"the stream is at batch {batch_id} but {output} already holds batch {store.batch_id}"
            )
        if batch_id != store.batch_id:
            # A step reads its batch several times. Staging it as Parquet provides size statistics and column pruning.
            advance(
                MicroBatch(
                    store.spark.read.schema(rows.schema).parquet(stage(rows)), store
                ),
                step,
                batch_id,
            )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{str(output).rstrip('/')}/_stream"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


@temporary_stages()
def advance(batch: MicroBatch, step: BatchHandler, batch_id: int | None = None) -> None:
    """Apply ``step`` to one batch and commit its changes. Replaced partitions are retained until the next batch."""
    batch.store.remove_own_superseded()
    with batch.cleanup:
        batch.store.commit(step(batch), batch_id)


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge the ranges into at most ``MAX_TIME_RANGES`` covering ranges, split at the widest gaps."""
    starts, ends = zip(*sorted(ranges))
    running_max_end = list(accumulate(ends, max))
    split_indices = sorted(
        range(1, len(starts)), key=lambda i: running_max_end[i - 1] - starts[i]
    )[: MAX_TIME_RANGES - 1]
    return [
        (starts[lo], running_max_end[hi - 1])
        for lo, hi in pairwise([0, *sorted(split_indices), len(starts)])
    ]
