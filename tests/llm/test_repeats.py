"""Test the run-length BWT index and repeated substring removal against brute force."""

import hashlib
import os
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlens.llm import queries, repeats
from spanlens.llm.run_index import RunLengthIndex
from spanlens.llm.texts import TextBatch
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose


def remove_repeated_spans(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        is_repeated = np.zeros(len(text), bool)
        for start in range(len(text) - size + 1):
            if window_counts[text[start : start + size]] > 1:
                is_repeated[start : start + size] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results.append(
            (
                doc_id,
                np.frombuffer(text, np.uint8)[~is_repeated].tobytes(),
                len(text),
                int(is_repeated.sum()),
                spans,
            )
        )
    return results


@given(st.lists(st.text("ab\x00", max_size=25), min_size=1, max_size=4))
@settings(deadline=None)
def test_index_stores_bwt_and_computes_exact_matching_statistics(texts):
    symbols = [
        symbol for i, text in enumerate(texts) for symbol in (*text.encode(), 256 + i)
    ]
    suffixes = [symbols[start:] for start in range(len(symbols))]
    bwt = [
        symbols[start - 1]
        for start in sorted(range(len(symbols)), key=suffixes.__getitem__)
    ]
    expected_match_lengths = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes
                if other is not suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]

    index = RunLengthIndex.of(TextBatch.of(pa.array(texts)))
    assert list(zip(index.symbols, index.lengths)) == [
        (symbol, len(list(run))) for symbol, run in groupby(bwt)
    ]
    assert (
        np.concatenate(
            [lengths for _, lengths in index.matching_statistics(block=5)]
        ).tolist()
        == expected_match_lengths
    )


def test_duplicate_texts_barely_increase_index_size():
    single_index, duplicated_index = (
        RunLengthIndex.of(TextBatch.of(pa.array([generate_prose(1, 500)] * n_copies)))
        for n_copies in (1, 50)
    )
    assert len(duplicated_index.lengths) < len(single_index.lengths) + 200 and len(
        duplicated_index.samples
    ) <= 2 * len(duplicated_index.lengths)


@pytest.mark.parametrize(
    "size, sharding",
    [
        (200, repeats.ShardingConfig()),
        (13, repeats.ShardingConfig(home_bytes=32, most_guests=3, most_bytes=150)),
    ],
)
def test_removal_matches_brute_force(spark, size, sharding):
    rng = Random(size)
    passage = generate_prose(0, 200, ["ka", "lo", "mi", "nu", "py"])
    overlapping_texts = [
        f"{generate_prose(seed, 40)}{chr(0x100 + seed)}{passage[(start := rng.randrange(400)) : start + length]}{seed}"
        for seed, length in enumerate(
            [size - 2, size - 1, size, size + 1, 2 * size] * 6, start=1
        )
    ]
    window_halves = [passage[-size : -size // 2], passage[-size // 2 :]]
    # Periodic runs that are either just long enough to contain a repeated window or one byte too short.
    repeat_units = {seed: f"{seed}-{seed**3}" for seed in range(100, 140)}
    periodic_texts = [
        f"{generate_prose(seed, 30)}<{(unit * size)[: size + len(unit) - seed % 2]}>{generate_prose(2 * seed, 9)}"
        for seed, unit in repeat_units.items()
    ]
    rows = make_edge_case_rows(
        passage,
        *overlapping_texts,
        *window_halves,
        *periodic_texts,
        generate_prose(50, 70) * 2,
        "c" * (size + 1),
        generate_prose(51, 25_000),
    )
    result_df = repeats.remove_repeats(make_documents_df(spark, rows), size, sharding)
    assert_same_rows(result_df, remove_repeated_spans(rows, size))


def test_long_periodic_text_is_reduced_to_short_pieces_before_indexing(
    spark, monkeypatch
):
    original_mark, indexed_pieces = repeats._mark, []
    monkeypatch.setattr(
        repeats,
        "_mark",
        lambda pieces, size: indexed_pieces.extend(pieces.collect())
        or original_mark(pieces, size),
    )
    (row,) = repeats.remove_repeats(
        make_documents_df(spark, [(1, f"<{'abc' * 1_000_000}>")])
    ).collect()
    assert (
        row.kept == b"<>" and sum(len(piece.text) for piece in indexed_pieces) < 50_000
    )


def test_corpus_matches_brute_force(spark, corpus_dir, tiny_batches):
    rows = collect_rows(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, n_bytes, n_removed, spans in remove_repeated_spans(
            rows, 200
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)
