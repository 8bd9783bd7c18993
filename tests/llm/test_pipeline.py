"""Test the pipeline on a synthetic corpus containing one targeted case per stage."""

import pytest

import corpus_pipeline
from spanlens.workspace import materialise
from tests.builders import make_df
from tests.llm.samples import (
    NON_ENGLISH_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

EXTRA_COLUMNS_SCHEMA = (
    "lang string, source string, n_chars long, kept string, n_hit string, others string"
)
FOOTER = "Thanks for reading, and come again."


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_prose(50, 25)
    texts = {
        1: f"Home | News | Sport\n{generate_prose(1, 300)}\n{FOOTER}",
        2: f"{generate_prose(2, 300)}\n{FOOTER}",
        3: generate_prose(3, 300).replace(" ", "### "),
        4: generate_prose(4, 300),
        5: generate_prose(4, 300).replace("\n", " "),
        6: f"{generate_prose(6, 300)} {benchmark_text.replace(' ', ', ')}",
        7: None,
        None: generate_prose(8, 5000),
    }
    rows = [
        (doc_id, text, None, f"s{doc_id}", -1, "a", "b", "c")
        for doc_id, text in [*texts.items(), (2, texts[2])]
    ]
    make_documents_df(spark, rows, EXTRA_COLUMNS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_applies_its_filter_and_preserves_schema(spark, planted_dir):
    input_df = docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_df.dtypes
        doc_ids_per_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert doc_ids_per_stage == [
        [0, 1, 2, 2, 4, 5, 6],
        [0, 1, 2, 2, 4, 5, 6],
        [0, 1, 2, 4, 6],
        [0, 1, 2, 4],
    ]

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert (rows_by_id[1].text, rows_by_id[2].text) == (
        f"{generate_prose(1, 300)}\n{FOOTER}",
        generate_prose(2, 300),
    )
    assert all(
        row[2:] == (None, f"s{row.doc_id}", len(row.text), "a", "b", "c")
        for row in rows_by_id.values()
    )


def test_packs_all_tokens_of_retained_documents(spark, planted_dir):
    pieces_by_doc = (
        corpus_pipeline.run(spark, planted_dir)
        .toPandas()
        .fillna({"doc_id": 0})
        .groupby("doc_id")
    )
    assert list(pieces_by_doc.groups) == [
        0,
        1,
        2,
        4,
    ] and pieces_by_doc.length.sum().equals(pieces_by_doc.doc_tokens.max())


def test_non_english_prose_passes_every_filter_unchanged(spark, planted_dir):
    docs = make_documents_df(spark, enumerate(NON_ENGLISH_TEXTS))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, planted_dir))
    assert sorted(docs.collect()) == list(enumerate(NON_ENGLISH_TEXTS))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_null_and_very_long_texts_in_isolation(
    spark, planted_dir, name, stage
):
    docs = make_documents_df(
        spark,
        [(*row, None) for row in make_edge_case_rows(generate_prose(1, 400_000))],
        "source string",
    )
    result_df = materialise(stage(spark, materialise(docs), planted_dir))
    long_text_rows, null_text_rows = (
        result_df.where(f"doc_id = {doc_id}").collect() for doc_id in (0, 1)
    )
    if name == "packing":
        assert sum(piece.length for piece in long_text_rows) == long_text_rows[
            0
        ].doc_tokens and [piece.length for piece in null_text_rows] == [1]
    else:
        assert [row.text for row in long_text_rows] == [generate_prose(1, 400_000)]
        assert [row.text or "" for row in null_text_rows] == (
            [] if name == "quality_rules" else [""]
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, [], EXTRA_COLUMNS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "item_id long, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    corpus_pipeline.write_training_sequences(
        spark, str(tmp_path), str(tmp_path / "sequences")
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).count() == 0
