"""Test the mixture schedule against simulated deficit round-robin, and packed sequences against tokenizer output."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanlens.llm import packing, queries
from spanlens.llm.mixture import TreePaths, MixtureSchedule
from spanlens.llm.tokens import get_tokenizer_path
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose


def make_empty_forks(n_paths: int) -> TreePaths:
    return TreePaths(*np.zeros((3, 0, n_paths), np.int64))


def count_contributions_per_group(
    schedule: MixtureSchedule, n_groups: int, positions: np.ndarray
) -> np.ndarray:
    group_results = [
        schedule.given(
            np.full(len(positions), group), make_empty_forks(len(positions)), positions
        )
        for group in range(n_groups)
    ]
    counts, preceding_counts = np.transpose(group_results, (1, 2, 0))
    assert np.array_equal(preceding_counts, counts.cumsum(axis=1) - counts)
    return counts


def test_closed_form_schedule_matches_deficit_round_robin():
    weights, window = [1, 7, 11, 30, 1], 16
    deficits = defaultdict(Fraction)
    cumulative_counts = [0] * 8
    history = []

    def allocate(low: int, high: int, budget: int) -> None:
        if high - low == 1:
            cumulative_counts[low] += budget
        elif budget:
            middle = (low + high) // 2
            quantum = Fraction(
                budget * sum(weights[low:middle]), sum(weights[low:high])
            )
            left_budget, deficits[low, high] = divmod(deficits[low, high] + quantum, 1)
            allocate(low, middle, left_budget)
            allocate(middle, high, budget - left_budget)

    for _ in range(200):
        allocate(0, 8, window)
        history.append(cumulative_counts[:5])
    schedule = MixtureSchedule([1000 * weight for weight in weights], weights)
    assert (
        count_contributions_per_group(schedule, 5, window * np.arange(1, 201)).tolist()
        == history
    )


@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 50)), min_size=1, max_size=6)
)
@settings(deadline=None)
def test_every_token_gets_a_unique_position_as_queues_are_exhausted(queues):
    totals, weights = zip(*queues)
    schedule = MixtureSchedule(totals, weights)
    cumulative_counts = count_contributions_per_group(
        schedule, len(totals), np.arange(sum(totals) + 1)
    )
    increments = np.diff(cumulative_counts, axis=0)
    assert (
        cumulative_counts[-1].tolist() == list(totals)
        and increments.min() >= 0
        and (increments.sum(axis=1) == 1).all()
    )
    positions = schedule.moment(
        increments.argmax(axis=1),
        make_empty_forks(len(increments)),
        (cumulative_counts[1:] * increments).sum(axis=1),
    )
    assert positions.tolist() == list(range(1, sum(totals) + 1))


def test_schedule_does_not_overflow_at_100_trillion_tokens():
    schedule = MixtureSchedule([4 * 10**13, 6 * 10**13], [0.5, 0.5])
    assert count_contributions_per_group(
        schedule, 2, np.array([9 * 10**13])
    ).tolist() == [[4 * 10**13, 5 * 10**13]]
    left_weight = 10**14 + 7
    total_weight = 3 * 10**14 + 1
    budgets = [2 * 10**14 + step for step in range(50)]
    paths = TreePaths(
        np.full((1, 50), left_weight),
        np.full((1, 50), total_weight),
        np.zeros((1, 50), bool),
    )
    assert paths.given(np.array(budgets))[0].tolist() == [
        budget * left_weight // total_weight for budget in budgets
    ]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.mark.parametrize(
    "options",
    [{}, {"windows_per_round": 5, "shares": {"books": 0.5, None: 0.1, "absent": 0.2}}],
)
def test_packs_every_token_exactly_once_without_gaps(
    spark, tokenizer, configure, options
):
    rng = Random(2)
    texts = [
        *[generate_prose(seed, rng.randrange(1, 200)) for seed in range(80)],
        generate_prose(99, 20_000),
    ]
    rows = [
        (*row, rng.choice(["web", "web", "books", None, f"rare {row[0]}"]))
        for row in make_edge_case_rows(*texts)
    ]
    pieces = packing.pack(
        make_documents_df(spark, rows, "source string"), tokenizer, window=64, **options
    ).collect()

    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    positions = accumulate((piece.length for piece in pieces), initial=0)
    assert all(
        divmod(position, 64) == (piece.sequence_id, piece.offset)
        for piece, position in zip(pieces, positions)
    )
    assert all(0 < piece.length <= 64 - piece.offset for piece in pieces)
    encode = Tokenizer.from_file(tokenizer).encode
    ids_per_doc = [
        [*encode(text or "", add_special_tokens=False).ids, 2] for _, text, _ in rows
    ]
    expected = Counter(
        (row[0], row[2], len(token_ids), *token)
        for row, token_ids in zip(rows, ids_per_doc)
        for token in enumerate(token_ids)
    )
    packed = [
        (piece, enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start))
        for piece in pieces
    ]
    assert (
        Counter(
            (p.doc_id, p.source, p.doc_tokens, *token)
            for p, tokens in packed
            for token in tokens
        )
        == expected
    )

    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    repacked_df = packing.pack(
        make_documents_df(spark, rows[::-1], "source string"),
        tokenizer,
        window=64,
        **options,
    )
    assert_same_rows(repacked_df.collect(), pieces)


@pytest.mark.parametrize(
    "shares, wanted, n_windows",
    [(None, [160, 80, 16], 60), ({"c": 0.25}, [128, 64, 64], 15)],
)
def test_windows_match_target_mixture_until_a_source_is_exhausted(
    spark, tokenizer, shares, wanted, n_windows
):
    rows = [
        (doc_id, "word " * 99, source)
        for doc_id, source in enumerate("a" * 100 + "b" * 50 + "c" * 10)
    ]
    pieces = packing.pack(
        make_documents_df(spark, rows, "source string"),
        tokenizer,
        window=256,
        shares=shares,
    ).toPandas()
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).to_numpy()
    assert (
        np.abs(np.cumsum(token_counts[:n_windows] - wanted, axis=0)).max() <= 2
        and token_counts.sum() == 16_000
    )


def test_respects_tiny_and_zero_shares_without_dropping_tokens(spark, tokenizer):
    rows = [
        (doc_id, "word " * 99, source)
        for doc_id, source in enumerate("a" * 160 + "b" * 2 + "c" * 2)
    ]
    shares = {"b": 1 / 1024, "c": 0}
    pieces = packing.pack(
        make_documents_df(spark, rows, "source string"),
        tokenizer,
        window=256,
        shares=shares,
    ).toPandas()
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).to_numpy()
    assert token_counts[:60].sum(axis=0).tolist() == [
        15_345,
        15,
        0,
    ] and token_counts.sum(axis=0).tolist() == [16_000, 200, 200]


@pytest.mark.parametrize(
    "sizes, named",
    [
        ([3] * 260, False),
        ([3] * 1000, False),
        ([3] * 1000, True),
        ([1500, *[1, 2, 5] * 200], False),
    ],
)
def test_many_sources_track_their_target_shares_in_every_window(
    spark, tokenizer, sizes, named
):
    sources = [
        f"{source:04d}" for source, size in enumerate(sizes) for _ in range(size)
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, "word " * 29, source) for doc_id, source in enumerate(sources)],
        "source string",
    )
    pieces = packing.pack(
        docs,
        tokenizer,
        shares=dict.fromkeys(sources, 1 / len(sizes)) if named else None,
    ).toPandas()
    cumulative_counts = (
        pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .to_numpy()
        .cumsum(axis=0)
    )
    assert np.abs(
        cumulative_counts - np.outer(cumulative_counts.sum(axis=1), sizes) / sum(sizes)
    ).max() < (2 if len(set(sizes)) == 1 else 10)
    assert cumulative_counts[-1].tolist() == [30 * size for size in sizes]


def test_longer_rounds_produce_longer_pieces_and_preserve_mixture(spark, tokenizer):
    rows = [(doc_id, "word " * 127, f"{doc_id % 32}") for doc_id in range(64)]
    pieces = packing.pack(
        make_documents_df(spark, rows, "source string"),
        tokenizer,
        64,
        windows_per_round=8,
    ).toPandas()
    token_counts = pieces.pivot_table(
        "length", pieces.sequence_id // 8, "source", "sum"
    )
    assert set(pieces.length) == {16} and (token_counts == 16).all(axis=None)


def test_checksums_match_tokenizer_output(spark, corpus_dir, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    rows = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {
        doc_id: np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialise_ids(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 1, 2, serialise_ids(8, 9)),
        (0, 0, 1, serialise_ids(7)),
        (1, 0, 2, serialise_ids(5, 6)),
    ]
    sequences_df = packing.assemble_sequences(
        make_df(spark, "sequence_id long, offset long, length long, ids binary", rows),
        8,
    )
    assert_same_rows(
        sequences_df,
        [
            (0, 3, serialise_ids(7, 8, 9, 0, 0, 0, 0, 0), [0, 1]),
            (1, 2, serialise_ids(5, 6), [0]),
        ],
    )
