"""Tests for acceptors, composition and spelling variant groups against all-pairs comparison. Typos are synthetic."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlens.llm import arrays, spelling
from spanlens.llm.finite_state import Acceptor, find_one_edit_pairs
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, make_edge_case_rows

WORD_LISTS = st.lists(
    st.sets(st.text("abé🙂", max_size=5), min_size=1, max_size=30).map(sorted),
    min_size=1,
    max_size=3,
)


def build_acceptor(lists: list[list[str]]) -> Acceptor:
    words = sum(lists, [])
    code_points = np.array(list(map(ord, "".join(words))), np.uint32)
    return Acceptor.of(
        code_points,
        *(
            arrays.lengths_to_offsets(list(map(len, sequences)))
            for sequences in (words, lists)
        ),
    )


@given(WORD_LISTS)
@settings(deadline=None)
def test_acceptor_has_one_state_per_suffix_set(lists):
    prefixes = [
        (words, word[:length])
        for words in lists
        for word in words
        for length in range(len(word) + 1)
    ]
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for words, prefix in prefixes
    }
    assert len(build_acceptor(lists).is_final) == len(suffix_sets)


@given(WORD_LISTS)
@settings(deadline=None)
def test_composition_accepts_exactly_the_pairs_one_edit_apart(lists):
    actual = set()
    for list_index, upper_index, lower_index, position in zip(
        *find_one_edit_pairs(build_acceptor(lists))
    ):
        word = lists[list_index][upper_index]
        other = lists[list_index][lower_index]
        assert other.startswith(word[:position]) and other.endswith(
            word[position + 1 :]
        )
        actual.add((list_index, *sorted([word, other])))
    pairs = [
        (list_index, *pair)
        for list_index, words in enumerate(lists)
        for pair in combinations(words, 2)
    ]
    assert actual == {
        pair for pair in pairs if brute_force.is_one_edit_apart(*pair[1:])
    }


@pytest.mark.parametrize("partition_words", [3, spelling.PARTITION_WORDS])
def test_variant_groups_match_brute_force_at_any_partition_size(
    spark, monkeypatch, tiny_batches, partition_words
):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", partition_words)
    rng = Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(500)]
    shared_affix_words = [
        f"under{''.join(infix)}ation"
        for size in (1, 2)
        for infix in product("arz🙂￿", repeat=size)
    ]
    counts = {
        word: rng.choice([2, 2, 3, 20, 29, 30, 200, 2000])
        for word in [*words, *shared_affix_words]
    }
    variants_df = spelling.group_variants(
        make_df(spark, "word string, n long", counts.items())
    )
    assert_same_rows(
        variants_df, brute_force.find_spelling_variants(counts, lambda word: counts)
    )


def test_groups_variants_with_edge_case_rows_and_conflicting_column_names(spark):
    long_word = "ab" * 1500 + "c" * 3000
    texts = [
        "Receive, " * 200,
        "rEceeve-" * 20,
        "recèeve3recèeve",
        "receiv receiv receiver",
        "ÉCLAIRS éclairs " * 2,
    ]
    rows = make_edge_case_rows(
        *texts, f"{long_word} " * 20, f"{long_word[:-1]} {long_word[1:]} " * 2
    )
    docs_df = make_documents_df(
        spark,
        [(*row, "x", "y") for row in rows if (row[0] or 0) >= 0],
        "word string, n string",
    )
    variants_df = spelling.group_variants(
        spelling.build_vocabulary(spelling.words(docs_df, carry=["word", "n"]))
    )
    expected = [
        ("receive", None, "receive", 200, 1, None),
        ("receeve", "receive", "receive", 20, 2, 200),
        ("recèeve", "receeve", "receive", 2, 1, 20),
        ("Éclairs", None, "Éclairs", 2, 1, None),
        ("éclairs", None, "éclairs", 2, 1, None),
        (long_word, None, long_word, 20, 2, None),
        *[
            (truncated, long_word, long_word, 2, 1, 20)
            for truncated in (long_word[:-1], long_word[1:])
        ],
    ]
    assert_same_rows(variants_df, expected)


def test_duplicate_rows_are_counted_and_empty_input_yields_no_groups(spark):
    vocabulary_df = spelling.build_vocabulary(
        spelling.words(make_documents_df(spark, [(None, "solitary")] * 2))
    )
    assert_same_rows(
        spelling.group_variants(vocabulary_df),
        [("solitary", None, "solitary", 2, 0, None)],
    )
    assert (
        spelling.group_variants(
            spelling.build_vocabulary(spelling.words(make_documents_df(spark, [])))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="commoner"):
        spelling.group_variants(vocabulary_df, least_ratio=1)
