"""An exact interval containment join implemented as an equi-join.

Joining on the keys alone and filtering every pair by range is quadratic in the number of rows per key. A single bin
width does not help either when one key has both microsecond-long and hour-long intervals. Instead, each outer interval
is indexed in a grid that matches its length:

* The grids have cells of 2^4, 2^8, 2^12, ... cycles. An outer interval is assigned to the finest grid whose cells are
  longer than the interval, so it overlaps one or two cells. Each cell thus overlaps fewer than twenty disjoint intervals.
* An inner interval probes one cell per grid: the one containing its start.

Every matching pair is produced exactly once. A long interval may still contain most rows of its key, so add a time
bucket to the join keys if they can be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spanlens.cluster import repartition_if_large

# Each grid's cells are 2 ** bits wide. The last grid accepts intervals of any length.
GRID_BITS = (*range(4, 61, 4), 63)

ALL_GRIDS = "-1L"

Bounds = tuple[str, str]


def containment_join(
    outer: DataFrame,
    inner: DataFrame,
    keys: Sequence[str],
    outer_bounds: Bounds,
    inner_bounds: Bounds,
    grid_mask: str = ALL_GRIDS,
    n_rows: int = 0,
) -> DataFrame:
    """Join each ``inner`` row to every ``outer`` row with the same ``keys`` whose closed interval contains it.

    The bounds name each side's low and high columns, both ``bigint``. Inner intervals must not be inverted; inverted
    outer intervals match nothing, and nulls never match. Only ``keys`` may appear on both sides, and their types
    must match.

    ``grid_mask`` can name a bitmask column that limits which grids an inner row probes. It must include the
    ``grid_flag`` of every outer interval that contains the row. If the keys are not skewed, pass the row count of both
    sides as ``n_rows`` to scale the number of tasks with the input size.
    """
    inner_keys = {key: f"_inner_{key}" for key in keys}
    probes = _assign_probe_cells(
        inner, keys, *inner_bounds, grid_mask
    ).withColumnsRenamed(inner_keys)
    # Cell IDs are hashes and can collide, so compare the keys too. Equality predicates would become part of the sort
    # key, and Spark sorts on a single long several times faster.
    key_conditions = [
        f"{key} <= {alias} AND {key} >= {alias}" for key, alias in inner_keys.items()
    ]
    containment_condition = f"{outer_bounds[0]} <= {inner_bounds[0]} AND {inner_bounds[1]} <= {outer_bounds[1]}"
    probes, indexed = (
        repartition_if_large(side, ["_cell"], n_rows)
        for side in (probes, _index_intervals(outer, keys, *outer_bounds))
    )
    pairs = probes.join(indexed, "_cell").filter(
        " AND ".join([containment_condition, *key_conditions])
    )
    return pairs.drop("_cell", *inner_keys.values())


def grid_flag(low: str, high: str) -> str:
    """Return a SQL expression for the bit flag that identifies an outer interval's grid."""
    return f"shiftleft(1L, {_grid_bits_sql(low, high)})"


def _grid_bits_sql(low: str, high: str) -> str:
    when_clauses = " ".join(
        f"WHEN {high} - {low} < {1 << bits}L THEN {bits}" for bits in GRID_BITS[:-1]
    )
    return f"CASE {when_clauses} ELSE {GRID_BITS[-1]} END"


def _cell(keys: Sequence[str], cell_index: str) -> str:
    return f"xxhash64({', '.join(keys)}, _bits, {cell_index}) AS _cell"


def _index_intervals(
    outer: DataFrame, keys: Sequence[str], low: str, high: str
) -> DataFrame:
    """Explode each interval into one row per cell that it overlaps in its grid."""
    cell_indices = f"sequence(shiftright({low}, _bits), shiftright(greatest({low}, {high}), _bits))"
    return (
        outer.selectExpr("*", f"{_grid_bits_sql(low, high)} AS _bits")
        .selectExpr("*", f"explode({cell_indices}) AS _number")
        .selectExpr(_cell(keys, "_number"), *outer.columns)
    )


def _assign_probe_cells(
    inner: DataFrame, keys: Sequence[str], low: str, high: str, grid_mask: str
) -> DataFrame:
    """Assign each interval to its starting cell in every grid in ``grid_mask`` that is coarse enough to hold it."""
    return (
        inner.selectExpr("*", f"explode(array{GRID_BITS}) AS _bits")
        .filter(
            f"bit_get({grid_mask}, _bits) = 1 AND _bits >= {_grid_bits_sql(low, high)}"
        )
        .selectExpr(_cell(keys, f"shiftright({low}, _bits)"), *inner.columns)
    )
