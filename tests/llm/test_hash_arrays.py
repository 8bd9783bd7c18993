"""Test lookups in sorted hash arrays against the expected key-value mappings."""

import numpy as np
import pyarrow as pa
import pytest

from spanlens.filesystem import HadoopFolder
from spanlens.llm import hash_arrays
from spanlens.llm.batches import map_partitions, numbers
from spanlens.llm.hash_arrays import HashArrays
from tests.compare import assert_same_rows


@pytest.mark.parametrize("is_mounted", [True, False])
def test_tasks_find_exactly_the_stored_keys_across_shards(
    spark, monkeypatch, is_mounted
):
    monkeypatch.setattr(hash_arrays, "SHARD_ROWS", 100)
    monkeypatch.setattr(HadoopFolder, "is_mounted", lambda folder: is_mounted)
    key_expr = f"CASE id WHEN 0 THEN {-(2**63)}L WHEN 2 THEN {2**63 - 1}L ELSE xxhash64(id) END AS key"
    lookup_keys = spark.range(2000).selectExpr("id", key_expr)
    table = HashArrays.write(
        lookup_keys.filter("id % 2 = 0").selectExpr("key", "id AS value"),
        most_rows=1000,
    )

    def look_up_values(batches):
        return (
            {"id": batch["id"], "value": table.get(numbers(batch["key"]), value=-1)[0]}
            for batch in batches
        )

    actual = map_partitions(lookup_keys, look_up_values, "id long, value long")
    assert_same_rows(actual, [(i, -1 if i % 2 else i) for i in range(2000)])


def test_supports_array_columns_and_empty_tables(spark):
    df = spark.range(3).selectExpr("id AS key", "array_repeat('x', int(id)) AS marks")
    ((key_indices, matched_rows),) = HashArrays.write(df, 3).rows(np.array([7, 2, 0]))
    assert dict(
        zip(key_indices.tolist(), pa.table(matched_rows)["marks"].to_pylist())
    ) == {1: ["x", "x"], 2: []}
    assert list(HashArrays.write(df.limit(0), 0).rows(np.array([7]))) == []


def test_range_lookup_spans_shard_boundaries(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "SHARD_ROWS", 5)
    table = HashArrays.write(
        spark.range(-4, 6, 2).selectExpr("id AS key", "10 * id AS value"), most_rows=5
    )
    actual = zip(
        *(
            column.tolist()
            for column in table.following(np.array([-3, 4, 5, -8]), 4, "value")
        )
    )
    assert sorted(actual) == [(0, 1, -20), (0, 3, 0), (1, 0, 40)]
