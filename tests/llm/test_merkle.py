"""Test Merkle manifests and inclusion proofs against a recursive reference implementation."""

import re

import pytest
from pyspark.sql.functions import size

from spanlens.llm import merkle
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows, generate_prose

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_edge_case_documents() -> list[tuple]:
    text_rows = make_edge_case_rows(generate_prose(1, 400_000), "-", "1:-")
    rows = [
        (doc_id, "wéb", "en", text and len(text) or None, text)
        for doc_id, text in text_rows
    ]
    edge_case_langs = [None, None, "", "Zu", "￿", "🙂", "🙂", "🙂"]
    return [
        *rows,
        *[(100 - i, None, lang, -i, "a") for i, lang in enumerate(edge_case_langs)],
    ]


@pytest.mark.parametrize("arity", [2, 3])
def test_root_subroots_and_proofs_match_brute_force(spark, small_hot_groups, arity):
    rows = make_edge_case_documents()
    manifest = merkle.build_manifest(make_df(spark, SCHEMA, rows), arity=arity)
    root, expected = brute_force.manifest(rows, arity)
    assert manifest.root == root
    assert_same_rows(
        manifest.subroots(), {(row[2], subroot) for row, subroot, _ in expected}
    )

    results = (
        manifest.verify(manifest.proofs())
        .withColumn("digest", merkle.proof_digest())
        .collect()
    )
    proofs = [
        (*row[:3], [(step.left.hex(), step.right.hex()) for step in row.proof])
        for row in results
    ]
    assert_same_rows(
        proofs,
        [
            (row[0], brute_force.leaf(row), subroot, proof)
            for row, subroot, proof in expected
        ],
    )
    assert all(
        row.verified and row.digest == brute_force.digest(*sum(proof_row[3], ()))
        for row, proof_row in zip(results, proofs)
    )


def test_audit_flags_only_modified_and_added_rows(spark, capsys):
    rows = [
        (1, "a", "en", 2, "bc"),
        *[(2, "a", "en", 0, "")] * 2,
        (3, None, "de", 1, "x"),
        (None, "a", "de", 1, "y"),
    ]
    # Simulated corruption: truncated text, an empty string replaced by null, null replaced by a dash, and a new row.
    corrupted_rows = [
        (1, "a", "en", 2, "b"),
        (2, "a", "en", 0, None),
        (3, "-", "de", 1, "x"),
        (9, "a", "fr", 1, "z"),
    ]
    audit_df = merkle.build_manifest(make_df(spark, SCHEMA, rows)).audit(
        make_df(spark, SCHEMA, [*rows, *corrupted_rows])
    )
    assert_same_rows(
        audit_df, [(row[0], row in rows) for row in (*rows, *corrupted_rows)]
    )
    audit_df.explain()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_stored_manifest_verifies_rows_and_detects_missing_and_duplicate_rows(
    spark, tmp_path
):
    rows = [
        *[(doc_id, "a", "en", 1, "x") for doc_id in range(4)],
        *[(None, None, None, None, None)] * 2,
    ]
    root, expected = brute_force.manifest(rows, 3)
    merkle.build_manifest(make_df(spark, SCHEMA, rows), arity=3).write(tmp_path)
    stored_manifest = merkle.read(spark, tmp_path, root)
    verified_df = stored_manifest.verify(stored_manifest.proofs()).select(
        "doc_id", "subroot", "verified"
    )
    assert_same_rows(
        verified_df, [(row[0], subroot, True) for row, subroot, _ in expected]
    )
    assert stored_manifest.differences(make_df(spark, SCHEMA, rows)).isEmpty()

    # Simulated corruption: row 0 is missing, row 1 duplicated, row 3 modified, and one of the two all-null rows dropped.
    corrupted_df = make_df(
        spark, SCHEMA, [rows[1], rows[1], rows[2], (3, "a", "en", 1, "y"), rows[4]]
    )
    assert_same_rows(
        stored_manifest.differences(corrupted_df).drop("leaf"),
        [(0, 1, 0), (1, 1, 2), (3, 1, 0), (3, 0, 1), (None, 2, 1)],
    )
    with pytest.raises(ValueError, match="has the root"):
        merkle.read(spark, tmp_path, merkle.EMPTY_ROOT)


def test_empty_manifest_round_trips(spark, tmp_path):
    merkle.build_manifest(make_df(spark, SCHEMA, [])).write(tmp_path)
    assert merkle.read(spark, tmp_path, merkle.EMPTY_ROOT).proofs().isEmpty()


def test_single_row_hash_is_root_and_empty_input_has_empty_root(spark):
    row = (1, None, None, None, None)
    manifest = merkle.build_manifest(make_df(spark, SCHEMA, [row]))
    assert manifest.root == brute_force.digest("1:1----")
    assert_same_rows(
        manifest.verify(manifest.proofs()).select("subroot", size("proof"), "verified"),
        [(manifest.root, 0, True)],
    )
    assert merkle.build_manifest(make_df(spark, SCHEMA, [])).root == merkle.EMPTY_ROOT
    with pytest.raises(ValueError, match="two children"):
        merkle.build_manifest(make_df(spark, SCHEMA, [row]), arity=1)
