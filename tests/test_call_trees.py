"""Tests for hot path analysis on synthetic captures with known results."""

from spanlens import schemas
from spanlens.analysis import hot_path
from spanlens.sources.tables import Tables
from tests.builders import dictionary, make_df, make_zone
from tests.compare import assert_matches_reference_sql, assert_same_rows


def test_hot_path_is_exact_when_candidates_exceed_shortlist_size(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    assert_matches_reference_sql(
        hot_path.find_hot_paths(tables.zones, tables.texts, shortlist=1),
        "hot_path",
        awkward_dir,
    )


def test_hot_path_handles_depth_beyond_levels_per_pass(spark):
    n_levels = hot_path.LEVELS_PER_PASS + 10
    zones_df = make_df(
        spark,
        schemas.ZONES,
        [make_zone(1, depth, depth, 5000 - depth) for depth in range(n_levels)],
    )
    actual_df = hot_path.find_hot_paths(
        zones_df, dictionary(spark, ["Descend"])
    ).select("depth")
    assert_same_rows(actual_df, [(depth,) for depth in range(n_levels)])
