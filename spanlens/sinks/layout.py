"""Partitioning scheme for stored tables: by capture bucket and, for some tables, also by time."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# Partition expression for a table with a single partition.
SINGLE_PARTITION_EXPR = "'all'"

# The initial load uses at most max(MIN_BUCKETS, row count // BUCKET_ROWS) buckets.
MIN_BUCKETS = 32
BUCKET_ROWS = 1_000_000


@dataclass(frozen=True)
class PartitionLayout:
    """Assigns ranges of ``bucket_captures`` consecutive ids round-robin to ``n_buckets``, so captures that arrive and
    expire together tend to be co-located. Periods of ``2 ** period_bits`` cycles are likewise assigned to ``n_slots``.

    Round-robin assignment bounds the partition count regardless of the id and counter values.
    """

    bucket_captures: int = 32
    n_buckets: int = 4_096
    period_bits: int = 38
    n_slots: int = 8

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Return the layout for new stores. Each field is configurable via ``spark.spanlens.layout.<field>``."""
        return cls(
            *(
                int(spark.conf.get(f"spark.spanlens.layout.{f.name}", str(f.default)))
                for f in fields(cls)
            )
        )

    def fitted(self, df: DataFrame) -> Self:
        """Return this layout with id ranges wide enough to avoid writing ``df`` as thousands of small files.

        A range size set in the session config is preserved. So is the bucket count, leaving room for later captures.
        """
        if df.sparkSession.conf.get("spark.spanlens.layout.bucket_captures", None):
            return self
        id_ranges_df = df.selectExpr(
            f"capture_id div {self.bucket_captures} AS run"
        ).distinct()
        doublings_expr = f"explode(sequence(0, {63 - self.bucket_captures.bit_length()})) AS doublings"
        candidate_ranges_df = id_ranges_df.selectExpr("run", doublings_expr).selectExpr(
            "doublings", "run div shiftleft(1L, doublings)"
        )
        max_buckets = max(MIN_BUCKETS, df.count() // BUCKET_ROWS)
        range_counts = (
            candidate_ranges_df.distinct().groupBy("doublings").count().collect()
        )
        valid_shifts = [
            shift for shift, n_ranges in range_counts if n_ranges <= max_buckets
        ]
        return replace(
            self, bucket_captures=self.bucket_captures << min(valid_shifts, default=0)
        )

    @property
    def by_capture(self) -> str:
        """SQL expression that partitions rows by capture bucket."""
        return f"string(pmod(capture_id div {self.bucket_captures}, {self.n_buckets}))"

    def by_time(self, *time_cols: str) -> str:
        """Return SQL that partitions rows by capture and ``time_cols``. Rows not within one period go to ``across``."""
        first_period = self.period(time_cols[0])
        last_period = self.period(time_cols[-1])
        return f"concat({self.by_capture}, '-', if({first_period} = {last_period}, string(pmod({first_period}, {self.n_slots})), 'across'))"

    def period(self, time_expr: str) -> str:
        """Return SQL for the index of the period that contains ``time_expr``."""
        return f"shiftright({time_expr}, {self.period_bits})"

    def buckets(self, df: DataFrame) -> set[str]:
        """Return the ``by_capture`` partitions for the captures in ``df``."""
        return get_partition_names(df, self.by_capture)

    def near(
        self, df: DataFrame, time_cols: Sequence[str], margin: int = 0
    ) -> set[str]:
        """Return the ``by_time`` partitions that may have rows within ``margin`` cycles of ``time_cols`` in ``df``."""
        min_time, max_time = (
            f"{sql_func}({time_cols[0]}, {time_cols[-1]})"
            for sql_func in ("least", "greatest")
        )
        first_period = self.period(
            f"coalesce(try_subtract({min_time}, {margin:d}), {min_time})"
        )
        last_period = self.period(
            f"coalesce(try_add({max_time}, {margin:d}), {max_time})"
        )
        period_ranges_df = df.selectExpr(
            f"{self.by_capture} AS bucket",
            f"{first_period} AS first",
            f"{last_period} AS last",
        ).distinct()
        periods_expr = (
            f"coalesce(sequence(first, least(last, first + {self.n_slots})), array())"
        )
        slots_expr = f"array_append(transform({periods_expr}, period -> string(pmod(period, {self.n_slots}))), 'across')"
        return get_partition_names(
            period_ranges_df.selectExpr("bucket", f"explode({slots_expr}) AS slot"),
            "concat(bucket, '-', slot)",
        )


def get_partition_names(df: DataFrame, partition_by: str) -> set[str]:
    """Return the distinct values of the ``partition_by`` expression over ``df``."""
    return {name for (name,) in df.selectExpr(partition_by).distinct().collect()}
