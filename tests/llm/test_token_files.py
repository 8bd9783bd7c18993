"""Lossless round-trip tests for the range coder and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from spanlens.llm import queries, range_coder, token_files
from spanlens.llm.tokens import get_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose

RNG = np.random.default_rng(6)
FULL_BLOCK_SIZE = range_coder.MAX_BLOCK_IDS
BLOCKS = {
    "single": [7],
    "constant": [0] * FULL_BLOCK_SIZE,
    "surprise": [5] * (FULL_BLOCK_SIZE - 1) + [70_000],
    "distinct": RNG.permutation(200_000)[:FULL_BLOCK_SIZE],
    "skewed": RNG.zipf(1.5, FULL_BLOCK_SIZE) % 50_000,
    "cycle": np.tile(RNG.permutation(64), FULL_BLOCK_SIZE // 64),
    # Fibonacci sequence mod 25: an order-1 context predicts the next ID poorly, while order-2 determines it exactly.
    "pairs": [
        pair[0]
        for pair in accumulate(
            range(FULL_BLOCK_SIZE - 1), lambda p, _: (p[1], sum(p) % 25), initial=(0, 1)
        )
    ],
}


@pytest.fixture(scope="module")
def coded() -> dict[str, bytes]:
    return dict(
        zip(
            BLOCKS,
            range_coder.encode([np.array(ids, np.uint32) for ids in BLOCKS.values()]),
        )
    )


def test_blocks_round_trip_regardless_of_batching(coded):
    for ids, expected in zip(
        range_coder.decode(list(coded.values())[::-1]), reversed(BLOCKS.values())
    ):
        assert np.array_equal(ids, expected)
    assert range_coder.decode([coded["single"]])[0].tolist() == [7]
    assert range_coder.encode([np.array([7], np.uint32)]) == [coded["single"]]


def test_many_short_blocks_round_trip():
    blocks = [
        RNG.integers(RNG.integers(1, 40), size=RNG.integers(1, 400))
        for _ in range(2000)
    ]
    assert all(
        map(np.array_equal, range_coder.decode(range_coder.encode(blocks)), blocks)
    )


def test_blocks_with_uneven_lanes_are_independent_of_batching():
    lane_size = range_coder.MAX_LANE_IDS
    lengths = [
        lane_size - 1,
        lane_size,
        lane_size + 1,
        2 * lane_size + 1,
        7 * lane_size - 3,
        FULL_BLOCK_SIZE - lane_size + 1,
        FULL_BLOCK_SIZE - 1,
    ]
    blocks = [RNG.zipf(1.3, length) % 5_000 for length in lengths]
    encoded_batch = range_coder.encode(blocks)
    assert encoded_batch == [range_coder.encode([ids])[0] for ids in blocks]
    assert all(map(np.array_equal, range_coder.decode(encoded_batch), blocks))
    assert all(
        np.array_equal(range_coder.decode([block])[0], ids)
        for block, ids in zip(encoded_batch, blocks)
    )


def test_each_context_order_improves_compression(coded):
    bits_per_id = {
        name: 8 * len(block) / FULL_BLOCK_SIZE for name, block in coded.items()
    }
    assert (
        bits_per_id["skewed"] < 5.5
        and bits_per_id["cycle"] < 0.5
        and bits_per_id["pairs"] < 0.5
    )


@pytest.mark.parametrize("place", [0, 4, 6, 9, -40])
def test_decode_rejects_corrupt_or_truncated_blocks(place):
    (block,) = map(bytearray, range_coder.encode([RNG.integers(50, size=300)]))
    # Flip one bit to simulate corruption.
    block[place] ^= 0x10
    for corrupt_block in (block, block[:place]):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode([bytes(corrupt_block)])


def test_token_files_store_all_ids_in_document_order(spark, tmp_path, tiny_batches):
    rows = make_edge_case_rows(
        *[generate_prose(seed, 80) for seed in range(30)], generate_prose(99, 150_000)
    )
    path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    token_files.write_token_files(
        make_documents_df(spark, rows[::-1]), str(tmp_path / "ids"), path, block_ids=200
    )
    restored = sorted(
        token_files.read_token_files(spark, str(tmp_path / "ids")).collect(),
        key=lambda row: row.start,
    )

    assert len(list((tmp_path / "ids").glob("part-*"))) > 1
    assert [row.doc_id for row in restored] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in restored] == list(
        accumulate((row.n_tokens for row in restored[:-1]), initial=0)
    )
    encode = Tokenizer.from_file(path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in restored],
        expected,
    )


def test_corpus_round_trips(spark, corpus_dir):
    rows = sorted(
        collect_rows(
            spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    encode = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER)).encode
    ids = [
        np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for _, text in rows
    ]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(queries.token_file_round_trip(spark, corpus_dir), expected)
