"""Read and write token files: a tokenised corpus sorted by ``doc_id``, losslessly compressed to about one byte per id.

A folder contains one file per *shard*, a range of documents. Each record in a shard is a *chunk*: consecutive complete
documents, their lengths, and their token ids as checksummed ``range_coder`` blocks. Records are stored in Parquet, so
Spark can commit the files on any file system, failed tasks leave no partial output, and counts can be read without
scanning the blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from spanlens.llm import arrays, range_coder, tokens
from spanlens.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    split_batches_by_size,
    unpack_lists,
)
from spanlens.llm.corpus import select_text_rows
from spanlens.llm.texts import TextBatch
from spanlens.operators.ordered import partition_by_range

CHUNKS_SCHEMA = "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"

# Target number of blocks per chunk, exceeded when a single document needs more.
BLOCKS_PER_CHUNK = 4

# Number of blocks the range coder processes together: enough to vectorise well, but few enough to fit in the CPU cache.
BLOCKS_PER_BATCH = 32


@dataclass(frozen=True)
class _Chunk:
    start: int
    doc_ids: list[int | None]
    lengths: np.ndarray
    blocks: list[np.ndarray]


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 2,
    block_ids: int = range_coder.MAX_BLOCK_IDS,
) -> None:
    """Tokenise each row, append ``end_id``, and write the ids to a new ``folder`` in blocks of at most ``block_ids``.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last, and rows with the same
    ``doc_id`` are ordered by text hash. An empty input produces a folder that reads back as an empty DataFrame.
    """
    if not 0 < block_ids <= range_coder.MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {range_coder.MAX_BLOCK_IDS} ids")
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = (
        partition_by_range(select_text_rows(documents_df), sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    encode_fn = partial(
        _encode_shard, tokenizer=tokenizer, end_id=end_id, block_ids=block_ids
    )
    map_partitions(sorted_df, encode_fn, CHUNKS_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    ).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the read with ``CorruptBlockError``.
    """
    chunks_df = spark.read.schema(CHUNKS_SCHEMA).parquet(folder)
    # This collects only one row per shuffle partition of the writer.
    shard_sizes = dict(sorted(chunks_df.groupBy("shard").sum("n_ids").collect()))
    decode_fn = partial(
        _decode_chunks,
        shard_starts=dict(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        ),
    )
    return map_partitions(
        chunks_df, decode_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_shard(
    batches: Batches, tokenizer: str, end_id: int, block_ids: int
) -> Iterator[Columns]:
    chunks = _iter_chunks(batches, tokens.encoder(tokenizer), end_id, block_ids)
    for group in _group_chunks(chunks):
        encoded_blocks = _apply_codec_in_batches(
            range_coder.encode, [block for chunk in group for block in chunk.blocks]
        )
        yield {
            "shard": [TaskContext.get().partitionId()] * len(group),
            "start": [chunk.start for chunk in group],
            "n_ids": [chunk.lengths.sum() for chunk in group],
            "doc_ids": [chunk.doc_ids for chunk in group],
            "lengths": [chunk.lengths for chunk in group],
            "blocks": [
                list(islice(encoded_blocks, len(chunk.blocks))) for chunk in group
            ],
        }


def _group_chunks(chunks: Iterator[_Chunk]) -> Iterator[list[_Chunk]]:
    group, n_blocks = [], 0
    for chunk in chunks:
        if group and n_blocks + len(chunk.blocks) > BLOCKS_PER_BATCH:
            yield group
            group, n_blocks = [], 0
        group.append(chunk)
        n_blocks += len(chunk.blocks)
    if group:
        yield group


def _iter_chunks(
    batches: Batches, encoder: tokens.Encoder, end_id: int, block_ids: int
) -> Iterator[_Chunk]:
    token_offset = 0
    for batch in split_batches_by_size(batches):
        encoded = encoder.encode(TextBatch.of(batch["text"])).closed_with(end_id)
        doc_ids = batch["doc_id"].to_pylist()
        lengths = np.diff(encoded.offsets)
        for start, end in arrays.chunk_by_size(lengths, BLOCKS_PER_CHUNK * block_ids):
            ids = encoded.ids[encoded.offsets[start] : encoded.offsets[end]]
            yield _Chunk(
                token_offset,
                doc_ids[start:end],
                lengths[start:end],
                np.array_split(ids, -(-len(ids) // block_ids)),
            )
            token_offset += len(ids)


def _decode_chunks(batches: Batches, shard_starts: dict[int, int]) -> Iterator[Columns]:
    for batch in batches:
        for start, end in arrays.chunk_by_size(
            np.diff(unpack_lists(batch["blocks"])[1]), BLOCKS_PER_BATCH
        ):
            chunks = batch.slice(start, end - start).to_pylist()
            decoded_blocks = _apply_codec_in_batches(
                range_coder.decode,
                [block for chunk in chunks for block in chunk["blocks"]],
            )
            for chunk in chunks:
                ids = np.concatenate(list(islice(decoded_blocks, len(chunk["blocks"]))))
                offsets = arrays.lengths_to_offsets(chunk["lengths"])
                if offsets[-1] != len(ids):
                    raise range_coder.CorruptBlockError(
                        "the blocks of a chunk do not add up to its documents"
                    )
                yield {
                    "doc_id": chunk["doc_ids"],
                    "start": shard_starts[chunk["shard"]]
                    + chunk["start"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": TextBatch(ids.view(np.uint8), 4 * offsets).to_arrow(),
                }


def _apply_codec_in_batches(codec_fn: Callable[[list], list], blocks: list) -> Iterator:
    """Apply ``codec_fn`` to ``BLOCKS_PER_BATCH`` blocks at a time, to bound its memory use even for huge documents."""
    for start in range(0, len(blocks), BLOCKS_PER_BATCH):
        yield from codec_fn(blocks[start : start + BLOCKS_PER_BATCH])
