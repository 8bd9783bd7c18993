"""Tests that nodes with identical call stacks are merged before any stack is shuffled."""

import pytest

from spanlens import schemas
from spanlens.analysis import call_tree
from spanlens.operators.forests import merge_equal_paths
from tests.builders import dictionary, make_df, make_zone
from tests.compare import assert_same_rows

LINK_SCHEMA = "node bigint, next bigint, label bigint, cost bigint, is_link boolean"


def test_repeated_calls_are_merged_into_one_link(spark):
    calls = [
        make_zone(depth + 1, depth, start + depth, start + 9 - depth)
        for start in range(0, 1_000, 10)
        for depth in range(3)
    ]
    zones = make_df(spark, schemas.ZONES, calls)
    texts = dictionary(spark, ["a", "b", "c"])
    assert call_tree.build_parent_links(zones, texts).count() == 3
    expected = [
        (1, "a", 100, 900, 200),
        (1, "a;b", 100, 700, 200),
        (1, "a;b;c", 100, 500, 500),
    ]
    assert_same_rows(call_tree.call_paths(zones, texts), expected)


def test_nodes_are_merged_only_if_paths_to_root_match(spark):
    labels_by_root = {10: [1, 2, 2, 2, 2], 20: [1, 2, 2], 30: [None, 2, 2, 2, 2]}
    links = [
        (root + depth, root + depth - 1 if depth else None, label, root, True)
        for root, labels in labels_by_root.items()
        for depth, label in enumerate(labels)
    ]
    node_refs = [(node, None, None, None, False) for node in (22, 34, 99)]
    merged_df = merge_equal_paths(
        make_df(spark, LINK_SCHEMA, links + node_refs).coalesce(1),
        ["label"],
        "cost",
        "is_link",
    )
    assert_same_rows(
        merged_df.filter("NOT is_link").select("node"), [(12,), (34,), (99,)]
    )
    expected = [
        (10, None, [10, 20]),
        (11, 10, [10, 20]),
        (12, 11, [10, 20]),
        (13, 12, [10]),
        (14, 13, [10]),
    ]
    expected += [
        (node, node - 1 if node > 30 else None, [30]) for node in range(30, 35)
    ]
    assert_same_rows(
        merged_df.filter("is_link").select("node", "next", "cost"), expected
    )
    assert_same_rows(merged_df.filter("is_leaf").select("node"), [(14,)])


def test_handles_partition_with_only_node_references(spark):
    df = make_df(spark, LINK_SCHEMA, [(1, None, None, None, False)])
    assert_same_rows(
        merge_equal_paths(df, ["label"], "cost", "is_link").select("node"), [(1,)]
    )


def test_raises_if_parent_is_in_another_partition(spark):
    with pytest.raises(Exception, match="different partitions"):
        merge_equal_paths(
            make_df(spark, LINK_SCHEMA, [(2, 1, 1, 1, True)]),
            ["label"],
            "cost",
            "is_link",
        ).collect()
