"""Tests for word-by-word encoding and token counts against full-text tokenization."""

from collections import Counter
from random import Random
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, models

from spanlens.llm import packing, queries, token_counts, token_files, tokens
from spanlens.llm.texts import TextBatch
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

TEXT_FRAGMENTS = [*"  \n\n\t\u00a0\u2003\u0301'aéΣ1!,.", "'s", "The", "<|endoftext|>"]


def generate_random_texts(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]


def assert_matches_tokenizer(
    encoder: tokens.Encoder, path: str, texts: list[str | None]
) -> None:
    batch = TextBatch.of(pa.array(texts, pa.string()))
    char_offset = 0
    actual = encoder.encode(batch)
    spans = tokens.encode_with_spans(path, batch).spans
    expected_encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for text, expected, start, end in zip(
        texts, expected_encodings, actual.offsets, actual.offsets[1:]
    ):
        assert actual.ids[start:end].tolist() == expected.ids
        assert list(map(tuple, spans[start:end] - char_offset)) == expected.offsets
        char_offset += len(text or "")


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_cached_encoding_matches_tokenizer_after_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BITS", 9)
    path = tokens.get_tokenizer_path(name)
    encoder = tokens.Encoder(path)
    assert tokens.is_wordwise(tokens.load(path))
    for texts in (
        [None],
        [*EDGE_CASE_TEXTS, generate_prose(1, 300), *generate_random_texts(1, 3000)],
        [*generate_random_texts(2, 1000), *generate_random_texts(1, 1000)],
    ):
        assert_matches_tokenizer(encoder, path, texts)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_splits_on_punctuation_but_preserves_added_tokens(name, tmp_path):
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(name))
    tokenizer.add_special_tokens(["[MASK]", "<a.b>"])
    tokenizer.save(extended_path := str(tmp_path / "extended.json"))
    rng = Random(5)
    fragments = [
        *punctuation,
        *["it", " the", "É", "s"] * 8,
        *TEXT_FRAGMENTS,
        "\u0338",
        "[MASK]",
        "<a.b>",
    ]
    for path in (tokens.get_tokenizer_path(name), extended_path):
        encoder = tokens.Encoder(path)
        assert tokens.is_wordwise(tokens.load(path))
        assert_matches_tokenizer(
            encoder, path, ["".join(rng.choices(fragments, k=20)) for _ in range(2000)]
        )


def test_falls_back_to_full_text_encoding_when_tokens_span_words(tmp_path):
    vocabulary = {"e": 0, " ": 1, "e ": 2, "?": 3}
    Tokenizer(models.BPE(vocabulary, [("e", " ")], unk_token="?")).save(
        path := str(tmp_path / "spanning.json")
    )
    assert_matches_tokenizer(tokens.Encoder(path), path, ["e e ee e", None, "e"])


@pytest.mark.parametrize(
    "added",
    ["New York", "ork", AddedToken("<sep>", rstrip=True, normalized=False)],
    ids=str,
)
def test_non_wordwise_added_tokens_match_tokenizer_with_cold_and_warm_cache(
    tmp_path, added
):
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.add_tokens([added])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    encoder = tokens.Encoder(path)
    assert not tokens.is_wordwise(tokenizer)
    for text in [
        "I love New York a lot <sep> now",
        "A New day in York now",
        "I love New York a lot <sep> now",
    ]:
        assert_matches_tokenizer(encoder, path, [text])


def test_multiword_token_is_counted_packed_and_stored_as_one_token(
    spark, tmp_path, tiny_batches
):
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    texts = ["A New day in York"] * 8 + ["I love New York a lot"] * 8
    docs_df = make_documents_df(
        spark, [(*row, "web") for row in enumerate(texts)], "source string"
    ).coalesce(1)
    expected_ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        for text in texts
    ]

    counts_df = token_counts.count_by_section(
        token_counts.with_prose_sections(docs_df), path
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), enumerate(map(len, expected_ids))
    )
    token_files.write_token_files(docs_df, output_dir := str(tmp_path / "tokens"), path)
    for tokens_df in (
        packing.pack(docs_df, path),
        token_files.read_token_files(spark, output_dir),
    ):
        assert_same_rows(
            tokens_df.select("doc_id", "ids"),
            enumerate(token_ids.tobytes() + b"\2\0\0\0" for token_ids in expected_ids),
        )


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_section_counts_match_per_token_assignment(spark, rule):
    rng = Random(3)
    path = tokens.get_tokenizer_path(queries.BYTE_TOKENIZER)
    bounds = [None, -2, *range(0, 40), 10**6]
    rows = [
        (
            *row,
            [
                (name, rng.choice(bounds), rng.choice(bounds))
                for name in "abcde"[: index % 6]
            ]
            or None,
        )
        for index, row in enumerate(
            make_edge_case_rows(
                *[
                    generate_prose(seed, 12, ["the", "ing", "tion", "é"])
                    for seed in range(150)
                ]
            )
        )
    ]

    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, sections in rows:
        section_names = [None] * len(text or "")
        for name, start, end in reversed(
            sorted(sections or [], key=lambda section: max(section[1] or 0, 0))
        ):
            for pos in range(len(section_names))[
                max(start or 0, 0) : end and max(end, 0)
            ]:
                section_names[pos] = name
        starts = [
            pos
            for pos in range(len(section_names))
            if pos == 0 or section_names[pos] != section_names[pos - 1]
        ] or [0]
        spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        assigned_counts = Counter()
        crossing_counts = Counter()
        for span in spans:
            char_sections = [
                max(start for start in starts if start <= pos) for pos in range(*span)
            ]
            assigned_section = {
                "first": char_sections[0],
                "last": char_sections[-1],
                "most": max(char_sections, key=char_sections.count),
            }[rule]
            assigned_counts[assigned_section] += 1
            crossing_counts[assigned_section] += len(set(char_sections)) > 1
        for start, end in zip(starts, [*starts[1:], len(section_names)]):
            expected.append(
                (
                    doc_id,
                    (section_names or [None])[start],
                    start,
                    end,
                    assigned_counts[start],
                    crossing_counts[start],
                    len(spans),
                )
            )

    assert sum(row[5] for row in expected) > 20
    docs_df = make_documents_df(
        spark, rows, "sections array<struct<name: string, start: int, end: int>>"
    )
    assert_same_rows(token_counts.count_by_section(docs_df, path, rule), expected)


def test_field_tokens_are_counted_on_concatenated_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "lo world" * 400_000, "Hel", None)], "title string, note string"
    )
    concatenated_df = token_counts.with_field_sections(
        docs_df, ["title", "note", "text"], separator=""
    )
    counts_df = token_counts.count_by_section(
        concatenated_df, tokens.get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    assert_same_rows(
        counts_df,
        [
            (1, "title", 0, 3, 1, 1, 800_000),
            (1, "text", 3, 3_200_003, 799_999, 0, 800_000),
        ],
    )


def test_section_counts_cover_all_documents_and_sum_to_document_totals(
    spark, corpus_dir
):
    counts = queries.section_token_counts(spark, corpus_dir).toPandas()
    per_document = counts.groupby("doc_id").agg(
        {"n_tokens": "sum", "doc_tokens": "max"}
    )
    assert (
        len(per_document)
        == spark.read.parquet(f"{corpus_dir}/documents.parquet").count()
    )
    assert per_document.n_tokens.equals(per_document.doc_tokens)
    assert (
        set(counts.section[counts.end > 0]) == {"lead", "body", "footer"}
        and counts.n_crossing.sum() > 50
    )
