"""Deduplicate lines across documents, keeping shared lines such as menus and footers only in the first document.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a single pass
sees each line's first occurrence before its duplicates. The result is a compressed bitmap of the lines to keep in each
document. It takes only a few bytes and can be stored and applied the next time the texts are read.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, collect_list

from spanlens.llm import arrays
from spanlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    numbers,
    unpack_lists,
)
from spanlens.llm.corpus import KEY_COLUMNS, MAX_DOC_ID, annotate, select_text_rows
from spanlens.llm.texts import WHITESPACE, TextBatch
from spanlens.operators.joins import lookup_join
from spanlens.workspace import materialise

# Use a 128-bit hash, because 64 bits would produce thousands of collisions over a trillion lines.
_HASH_COLUMNS = ("hash_high", "hash_low")
_LINE_POSITION_SCHEMA = "doc_id long, text_hash long, n_lines long, line int"
_RAW_DEFLATE_WBITS = -9


def build_keep_bitmaps(documents: DataFrame, least_chars: int = 10) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` for each document.

    Texts are split on line feeds, so a null or empty text is one empty line. Lines are normalised for comparison by
    trimming ASCII whitespace and lowercasing A-Z. A line with at least ``least_chars`` code points after normalisation
    is dropped if it also occurs under a smaller ``doc_id``. Duplicates within the first document are kept.

    Rows with the same ``doc_id`` are not deduplicated against each other; each distinct text gets its own bitmap.
    A bitmap has one bit per line, most significant bit first, and is compressed with raw DEFLATE.
    """
    schema = f"hash_high long, hash_low long, {_LINE_POSITION_SCHEMA}, beaten boolean"
    hashed = map_batches(
        select_text_rows(documents),
        partial(_hash_lines, least_chars=least_chars),
        schema,
    )
    # Materialise first, because range partitioning reads its input twice.
    lines = materialise(hashed)
    position_cols = [*KEY_COLUMNS, "n_lines", "line"]
    sorted_lines = (
        lines.filter("NOT beaten")
        .drop("beaten")
        .repartitionByRange(*_HASH_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, asc_nulls_last("doc_id"), "line")
    )
    dropped = map_partitions(
        sorted_lines, _find_duplicate_lines, _LINE_POSITION_SCHEMA
    ).unionByName(lines.filter("beaten").select(*position_cols))
    dropped_per_doc = dropped.groupBy(*KEY_COLUMNS, "n_lines").agg(
        collect_list("line").alias("dropped")
    )
    schema = (
        "doc_id long, text_hash long, n_lines long, n_dropped long, keep_bitmap binary"
    )
    return map_partitions(dropped_per_doc, partial(map, _compress_bitmaps), schema)


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's deduplicated ``text`` (never null), its original ``n_lines`` and ``n_dropped``.

    A text with no matching bitmap, for example one modified after the bitmaps were built, is left unchanged.
    """
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").select(
        *KEY_COLUMNS, "keep_bitmap"
    )
    rows = lookup_join(
        select_text_rows(documents, carry),
        bitmaps_with_drops.hint("shuffle_hash"),
        KEY_COLUMNS,
        "left",
    )
    deduplicated = annotate(
        rows,
        _apply_bitmaps_to_batch,
        "text binary, n_lines long, n_dropped long",
        ["text", "keep_bitmap"],
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def drop_shared_lines(
    documents: DataFrame, least_chars: int = 10, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Deduplicate lines across documents by running ``build_keep_bitmaps`` and then ``apply_bitmaps``."""
    return apply_bitmaps(documents, build_keep_bitmaps(documents, least_chars), carry)


def decompress_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decompress a bitmap into a boolean mask of the lines to keep."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE_WBITS), np.uint8),
        count=n_lines,
    ).view(bool)


def _hash_lines(batch: pa.RecordBatch, least_chars: int) -> Columns:
    """Hash each line of at least ``least_chars``, adding a null-line placeholder per document so that all get a bitmap.

    A line that also occurs under a smaller ``doc_id`` in the same batch is flagged ``beaten`` and skips the sort. This
    limits skew: however common a line is, each batch sends only one document's occurrences to that hash's partition.
    """
    lines, offsets = TextBatch.of(batch["text"], end=b"\n").lines()
    normalised = pc.ascii_lower(
        pc.ascii_trim(lines.to_arrow(pa.large_string()), WHITESPACE.decode())
    )
    eligible_indices = np.flatnonzero(
        pc.utf8_length(normalised).to_numpy() >= least_chars
    )
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            normalised.take(eligible_indices).cast(pa.large_binary()).to_numpy(False),
        )
    )
    hash_high, hash_low = np.frombuffer(digests, np.int64).reshape(-1, 2).T

    row_indices = arrays.sequence_index_of(eligible_indices, offsets)
    doc_ids = numbers(batch["doc_id"], MAX_DOC_ID)[row_indices]
    order = np.lexsort((doc_ids, hash_low, hash_high))
    hash_high, hash_low, row_indices, eligible_indices = (
        hash_high[order],
        hash_low[order],
        row_indices[order],
        eligible_indices[order],
    )
    is_duplicate = _is_cross_document_duplicate(hash_high, hash_low, doc_ids[order])

    pad = partial(np.pad, pad_width=(0, batch.num_rows))
    line_numbers = pa.array(
        pad(eligible_indices - offsets[row_indices]),
        mask=pad(np.zeros(len(eligible_indices), bool), constant_values=True),
    )
    row_indices = np.append(row_indices, np.arange(batch.num_rows))
    return {
        "hash_high": pad(hash_high),
        "hash_low": pad(hash_low),
        **{name: batch[name].take(row_indices) for name in KEY_COLUMNS},
        "n_lines": np.diff(offsets)[row_indices],
        "line": line_numbers,
        "beaten": pad(is_duplicate, constant_values=True),
    }


def _find_duplicate_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate lines of a sorted partition, keeping only the last hash and its first ``doc_id`` as state."""
    previous_key = np.zeros((3, 0), np.int64)
    for batch in batches:
        keys = np.hstack(
            [
                previous_key,
                [
                    numbers(batch[name], MAX_DOC_ID)
                    for name in (*_HASH_COLUMNS, "doc_id")
                ],
            ]
        )
        is_duplicate = _is_cross_document_duplicate(*keys)
        yield batch.filter(is_duplicate[previous_key.shape[1] :])
        previous_key = keys[:, ~is_duplicate][:, -1:]


def _is_cross_document_duplicate(
    hash_high: np.ndarray, hash_low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag rows whose document ID differs from the first one for their hash. Rows must be sorted by hash and ID."""
    is_run_start = arrays.run_start_mask(hash_high, hash_low)
    return doc_ids != doc_ids[is_run_start][np.cumsum(is_run_start) - 1]


def _compress_bitmaps(batch: pa.RecordBatch) -> Columns:
    dropped, offsets = unpack_lists(batch["dropped"])
    byte_offsets = arrays.lengths_to_offsets((numbers(batch["n_lines"]) + 7) // 8)
    keep_mask = np.ones(8 * byte_offsets[-1], bool)
    keep_mask[8 * byte_offsets[arrays.owners(offsets)] + numbers(dropped)] = False
    bitmaps = [
        zlib.compress(bits, wbits=_RAW_DEFLATE_WBITS)
        for bits in np.split(np.packbits(keep_mask), byte_offsets[1:-1])
    ]
    return {
        **{name: batch[name] for name in (*KEY_COLUMNS, "n_lines")},
        "n_dropped": np.diff(offsets),
        "keep_bitmap": bitmaps,
    }


def _apply_bitmaps_to_batch(batch: pa.RecordBatch) -> Columns:
    lines, offsets = TextBatch.of(batch["text"], end=b"\n").lines()
    keep_mask = np.ones(len(lines), bool)
    for bitmap, start, end in zip(
        batch["keep_bitmap"].to_pylist(), offsets[:-1], offsets[1:]
    ):
        if bitmap is not None:
            keep_mask[start:end] = decompress_bitmap(bitmap, end - start)
    return {
        "text": lines.joined(keep_mask, offsets),
        "n_lines": np.diff(offsets),
        "n_dropped": arrays.sums(~keep_mask, offsets),
    }
