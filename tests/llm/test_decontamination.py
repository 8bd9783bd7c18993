"""Test contamination detection against brute force, reference SQL and hand-computed cases, using synthetic items."""

import re
from random import Random

import pytest

from spanlens.llm import decontamination, hash_arrays, queries, statements
from spanlens.llm.corpus import read_table
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def find_contamination_brute_force(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, int, list[str]]:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        for offset in range(max(len(item) - window + 1, min(len(item), 1))):
            pattern = item[offset : offset + window]
            for start in range(len(words)):
                if words[start : start + len(pattern)] == pattern:
                    matched_positions.update(range(start, start + len(pattern)))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "window, vocabulary", [(1, "abcdefghijklmnopqrstuvwxyz"), (5, "abcd"), (10, "ab")]
)
def test_overlapping_and_nested_patterns_match_brute_force(
    spark, monkeypatch, window, vocabulary
):
    """A small vocabulary forces the automaton to follow failure links of every length, across lanes and shards."""
    monkeypatch.setattr(hash_arrays, "SHARD_ROWS", 200)
    rng = Random(window)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [
        (rng.choice([i, i, None]), generate_text(rng.randint(window // 2, 14)))
        for i in range(25)
    ]
    items += [
        (100 + i, " ".join(text.split()[2:-1]).upper())
        for i, (_, text) in enumerate(items[:8])
    ]
    items += [items[0], (200, None), (201, "la " * 12)]
    rows = make_edge_case_rows(
        *[generate_text(rng.randrange(300)) for _ in range(30)],
        *[text for _, text in items],
    )
    benchmark = make_df(spark, "item_id long, text string", items)
    leaks = decontamination.find_leaks(
        make_documents_df(spark, rows), benchmark, window=window
    )
    expected = [
        (doc_id, *find_contamination_brute_force(text, items, window))
        for doc_id, text in rows
    ]
    assert_same_rows(leaks.drop("spans"), expected)


def test_benchmark_leaks_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.benchmark_leaks(spark, corpus_dir),
        statements.BENCHMARK_LEAKS,
        corpus_dir,
    )


def test_span_offsets_refer_to_original_text(spark):
    items = [
        (10, "What lies beyond the café door?", "Blue Fog"),
        (9, "beyond the café door", None),
        (None, "", "zork"),
    ]
    benchmark = make_df(spark, "item_id long, question string, answer string", items)
    rows = [
        (1, "🙂 So: WHAT lies,\n beyond -- the café door! Or not; blue fog"),
        (2, "zork, zorks and blue"),
        (3, "fog. What lies beyond us?"),
        *[(None, f"{generate_prose(1, 400_000)} Blue; fog.")] * 2,
        (4, None),
    ]
    leaks = decontamination.find_leaks(
        make_documents_df(spark, rows).coalesce(1),
        benchmark,
        ["question", "answer"],
        4,
        ["doc_id", "text"],
    )
    actual = [
        (
            row.doc_id,
            row.n_hit,
            [row.text[span.start : span.end] for span in row.spans],
            row.item_ids,
        )
        for row in leaks.collect()
    ]
    expected = [
        (1, 8, ["WHAT lies,\n beyond -- the café door", "blue fog"], ["10", "9"]),
        (2, 1, ["zork"], []),
        (3, 0, [], []),
        *[(None, 2, ["Blue; fog"], ["10"])] * 2,
        (4, 0, [], []),
    ]
    assert_same_rows(actual, expected)


def test_sharded_automaton_matches_unsharded_in_single_pass(
    spark, corpus_dir, monkeypatch, capsys
):
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    unsharded = decontamination.find_leaks(docs, benchmark)
    monkeypatch.setattr(hash_arrays, "SHARD_ROWS", 500)
    sharded = decontamination.find_leaks(docs, benchmark)
    sharded.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("MapInArrow") == 1
        and "Exchange" not in plan
    )
    assert_same_rows(sharded, unsharded)


def test_empty_benchmark_yields_no_leaks(spark):
    leaks = decontamination.find_leaks(
        make_documents_df(spark, [(1, "a b")]),
        make_df(spark, "item_id long, text string", []),
    )
    assert_same_rows(leaks, [(1, 2, 0, [], [])])
