"""Aggregate self time by source code location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, posexplode

from spanlens.analysis.dictionary import with_decoded_text
from spanlens.analysis.nesting import (
    merge_self_times,
    partial_self_times,
    partial_self_times_with_size,
)
from spanlens.functions.cycles import IS_FINISHED
from spanlens.functions.names import enclosing_folders
from spanlens.operators.ordered import top_per_group
from spanlens.schemas import CAPTURE_KEYS


def find_hottest_lines(
    zones: DataFrame, texts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` source lines by self time in each capture. An unknown folder or file is null."""
    location_cols = ["folder", "file_name", "line"]
    per_id = partial_self_times(
        zones.filter(IS_FINISHED), ["path_id", "filename_id", "line"]
    )
    decoded = with_decoded_text(
        with_decoded_text(per_id, texts, "path_id", "folder"),
        texts,
        "filename_id",
        "file_name",
    )
    order = [desc("self_tsc"), *map(asc_nulls_last, location_cols)]
    top_lines = top_per_group(
        merge_self_times(decoded, location_cols), CAPTURE_KEYS, order, limit
    )
    return top_lines.select(
        "capture_id", "position", *location_cols, "n_zones", "self_tsc"
    )


def roll_up_by_folder(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Sum self time per source folder, including subfolders. The row with an empty folder is the capture's total."""
    per_id = partial_self_times_with_size(zones.filter(IS_FINISHED), ["path_id"])
    per_path = with_decoded_text(
        per_id.rows, texts, "path_id", "path", n_rows=per_id.n_rows
    )
    exploded = per_path.select(
        "*", posexplode(enclosing_folders("path")).alias("level", "folder")
    )
    return merge_self_times(exploded, ["folder", "level"], per_id.n_rows).drop(
        "incl_tsc"
    )
