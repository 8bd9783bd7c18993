"""A downsampled timeline that a viewer can render without loading a capture's zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spanlens.analysis.dictionary import named, join_names_with_values
from spanlens.functions.cycles import IS_COMPLETE, HAS_POSITIVE_DURATION
from spanlens.functions.sql import columns
from spanlens.schemas import LANE_KEYS


def find_dominant_names(
    zones: DataFrame, texts: DataFrame, n_tiles: int = 32
) -> DataFrame:
    """Bucket each capture's named zones into ``n_tiles`` equal-width tiles and find the name with the most cycles in each.

    Returns one row per thread, depth and tile that a zone overlaps. Ties are broken by name, ascending.
    """
    valid_zones = zones.filter(f"{IS_COMPLETE} AND {HAS_POSITIVE_DURATION}")
    name_bounds = valid_zones.groupBy("capture_id", "fullname_id").agg(
        *columns(first="min(start_tsc)", last="max(end_tsc)")
    )
    grid_aggs = columns(
        origin="min(first)", width=f"(max(last) - min(first) - 1) div {n_tiles:d} + 1"
    )
    tile_grids = named(name_bounds, texts).groupBy("capture_id").agg(*grid_aggs)

    tile_no_expr = "explode(sequence(int((start_tsc - origin) div width), int((end_tsc - 1 - origin) div width)))"
    overlap_expr = "least(end_tsc - origin, (tile_no + 1) * width) - greatest(start_tsc - origin, tile_no * width)"
    return (
        join_names_with_values(valid_zones, texts, tile_grids)
        .withColumn("tile_no", expr(tile_no_expr))
        .groupBy(*LANE_KEYS, "tile_no", "name")
        .agg(*columns(n_zones="count(*)", name_tsc=f"sum({overlap_expr})"))
        .groupBy(*LANE_KEYS, "tile_no")
        .agg(
            *columns(
                n_zones="sum(n_zones)",
                dominant="min(struct(-name_tsc, name, name_tsc))",
            )
        )
        .select(*LANE_KEYS, "tile_no", "n_zones", "dominant.name", "dominant.name_tsc")
    )
