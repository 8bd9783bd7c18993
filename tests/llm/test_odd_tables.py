"""Test that every operator handles empty input and input columns whose names collide with its own."""

import pytest
from pyspark.sql.functions import lit

from spanlens.llm import (
    decontamination,
    language,
    licences,
    line_dedup,
    merkle,
    packing,
    quality,
    queries,
    repeats,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from spanlens.llm.tokens import get_tokenizer_path
from spanlens.workspace import new_staging_path
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows

CONFLICTING_COLUMNS = """
    carried text_hash _other_doc_id n_words kept spans item_ids keep_bitmap fingerprint root place position queue ids
    sections counts start copies routes fold notice folder licence origin tag leaf tree index n proof features score
    vote label toxic
""".split()


def round_trip(docs):
    output_dir = new_staging_path(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(queries.BYTE_TOKENIZER), block_ids=64
    )
    return token_files.read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "licences": licences.scan,
    "packing": lambda docs: packing.pack(
        docs, get_tokenizer_path(queries.BYTE_TOKENIZER)
    ).filter("start = 0"),
    "line_dedup": line_dedup.drop_shared_lines,
    "decontamination": lambda docs: decontamination.find_leaks(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "token_counts": lambda docs: token_counts.count_by_section(
        token_counts.with_prose_sections(docs),
        get_tokenizer_path(queries.BYTE_TOKENIZER),
    ).filter("start = 0"),
    "token_files": round_trip,
    "quality": quality.clean,
    "simhash": simhash.near_duplicates,
    "language": lambda docs: language.identify_languages(
        docs, language.train_identifier(docs)
    ),
    "repeats": repeats.remove_repeats,
    "toxicity": lambda docs: toxicity.score(
        docs,
        toxicity.train(
            docs,
            docs.selectExpr("doc_id", "doc_id % 2 AS toxic"),
            toxicity.TrainingConfig(n_trees=2),
        ),
    ),
    "merkle": lambda docs: merkle.build_manifest(
        docs, ["doc_id", "text", "leaf"], arity=8
    ).proofs(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_handles_empty_input(spark, name):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows).withColumns(
        {
            column: lit("x")
            for column in [*CONFLICTING_COLUMNS, "lang", "source", "path"]
        }
    )
    result_df = OPERATORS[name](docs)
    empty_result_df = OPERATORS[name](docs.filter("text = 'absent'"))
    assert_same_rows(result_df.select("doc_id"), [row[:1] for row in rows])
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.count() == 0


def test_preserves_passthrough_columns_unless_they_collide_with_output_columns(spark):
    docs = make_documents_df(
        spark, [(1, "a b", "mine", [1.5])], "KEPT string, `a.b` array<double>"
    )
    (row,) = quality.clean(docs, carry=["a.b", "KEPT"]).collect()
    assert (row["a.b"], row.kept) == ([1.5], False) and "KEPT" not in row.asDict()
    assert quality.clean(docs, carry=[]).first().n_words == 2
