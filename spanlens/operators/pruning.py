"""Filter a table to selected captures using predicates that are pushed down to the Parquet scan."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from spanlens.functions.sql import columns
from spanlens.operators.joins import lookup_join
from spanlens.schemas import CAPTURE_KEYS

# Up to this many captures use an IN list. Larger sets use at most ID_RANGES range predicates followed by a semi-join.
MOST_LISTED_CAPTURES = 2_000
ID_RANGES = 64


@dataclass(frozen=True)
class CaptureFilter:
    """A pushdown predicate ``condition`` and, if it can match extra captures, the exact keys in ``chosen``."""

    condition: str
    chosen: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Build a filter for the captures that appear in ``rows``."""
        captures = rows.select(*CAPTURE_KEYS).distinct()
        id_literals = [
            f"{capture_id}L"
            for (capture_id,) in captures.limit(MOST_LISTED_CAPTURES + 1).collect()
        ]
        if len(id_literals) <= MOST_LISTED_CAPTURES:
            return cls(f"capture_id IN ({', '.join(id_literals) or 'NULL'})")
        min_max_exprs = columns(first="min(capture_id)", last="max(capture_id)")
        min_id, max_id = captures.agg(*min_max_exprs).first()
        buckets = captures.groupBy(
            *columns(cell=f"capture_id div {(max_id - min_id) // ID_RANGES + 1}L")
        ).agg(*min_max_exprs)
        range_predicates = [
            f"capture_id BETWEEN {bucket.first}L AND {bucket.last}L"
            for bucket in buckets.collect()
        ]
        return cls(" OR ".join(range_predicates), captures)

    def __call__(self, table: DataFrame) -> DataFrame:
        filtered = table.filter(self.condition)
        return (
            filtered
            if self.chosen is None
            else lookup_join(filtered, self.chosen, CAPTURE_KEYS, "left_semi")
        )
