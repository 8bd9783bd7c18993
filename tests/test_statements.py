"""Tests that every query expressible in plain SQL matches its reference SQL on data with edge cases and skewed keys."""

import pytest

from spanlens.plans import statements
from spanlens.plans.catalog import all_queries
from tests.compare import assert_matches_reference_sql


@pytest.mark.parametrize("name", statements.names())
def test_query_matches_reference_sql(spark, awkward_dir, small_hot_groups, name):
    assert_matches_reference_sql(
        all_queries()[name](spark, awkward_dir), name, awkward_dir
    )
