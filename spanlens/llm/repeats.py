"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using many small run-length indexes.

A single index of the whole corpus would not fit on one machine, so texts are sharded such that equal *windows*
(substrings of the minimum match length) always end up in the same index.

1. A window's *anchor* is its minimizer: the minimum hash of its substrings of a fixed shorter length. Equal windows have
   equal anchors, and adjacent windows usually share one. A window whose anchor occurs only once is unique and is skipped.
2. The remaining windows are routed to the *shard* of one document block that contains their anchor, its *home* block.
   Adjacent windows with the same shard are shuffled as one *piece*, so a copied passage reaches its original intact.
3. Pieces are deduplicated, each shard gets a ``RunLengthIndex``, and its matching statistics identify the long matches.

A shard that is still oversized after deduplication has many distinct texts around one anchor. Its pieces go through the
same steps once more with whole windows as anchors. Each shard then receives only copies of parts of its home block,
which deduplication collapses.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from spanlens.functions.sql import columns
from spanlens.llm import arrays
from spanlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    numbers,
    pack_lists,
    unpack_lists,
    align_batches_to_groups,
)
from spanlens.llm.corpus import KEY_COLUMNS, annotate, settle, select_text_rows
from spanlens.llm.run_index import RunLengthIndex
from spanlens.llm.texts import TextBatch
from spanlens.operators.joins import lookup_join

# Compute anchors and build indexes in chunks of about this many bytes, so the working set stays in the CPU cache.
_CACHE_CHUNK_BYTES = 1 << 16

_BYTE_HASHES = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_ANCHORS_SCHEMA = (
    "anchor long, doc_id long, text_hash long, start int, n_windows int, copies int"
)
_PIECES_SCHEMA = """
    doc_id long, text_hash long, origin int, digest_high long, digest_low long,
    shard long, size int, copies int, text binary
"""


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the work is sharded. They do not affect the result.

    Each shard corresponds to a document block of ``home_bytes`` bytes. An anchor that occurs more than ``most_guests``
    times gets a dedicated shard. A shard whose distinct pieces total more than ``most_bytes`` is resharded.
    """

    home_bytes: int = 4096
    most_guests: int = 256
    most_bytes: int = 1 << 20


def find_repeated_spans(
    documents: DataFrame,
    least_bytes: int = 200,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash``, ``start`` and ``end`` of possibly overlapping spans covering all repeated bytes.

    A UTF-8 byte is repeated if it lies in a substring of ``least_bytes`` bytes that also occurs at another position, in
    the same row or another, including overlapping occurrences. Every occurrence is reported, even the first, so
    duplicate rows match each other in full.
    """
    texts = select_text_rows(documents, copies="1")
    return _find_spans(
        texts,
        least_bytes,
        anchor_bytes=1 << max(least_bytes // 3, 1).bit_length() - 1,
        sharding=sharding,
    )


def remove_repeats(
    documents: DataFrame,
    least_bytes: int = 200,
    sharding: ShardingConfig = ShardingConfig(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove repeated spans, returning each row's ``kept`` bytes, ``n_bytes``, ``n_removed`` and merged ``removed`` spans.

    See ``find_repeated_spans`` for what is removed. A span may start or end inside a multi-byte character, so ``kept``
    is binary. It is empty for a null text.
    """
    spans = find_repeated_spans(documents, least_bytes, sharding)
    spans_by_text = spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    rows = lookup_join(
        select_text_rows(documents, carry),
        spans_by_text.hint("shuffle_hash"),
        KEY_COLUMNS,
        "left",
    )
    schema = "kept binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"
    return annotate(rows, _remove_spans_batch, schema, ["text", "spans"])


def _find_spans(
    texts: DataFrame, least_bytes: int, anchor_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Find the repeated spans in rows that have ``KEY_COLUMNS``, a ``text`` and a ``copies`` count."""
    routes = _route_to_shards(texts, least_bytes, anchor_bytes, sharding)
    routed_texts = lookup_join(texts, routes.hint("shuffle_hash"), KEY_COLUMNS)
    split_batch = partial(
        _split_into_pieces, least_bytes=least_bytes, most_windows=sharding.home_bytes
    )
    pieces = settle(map_batches(routed_texts, split_batch, _PIECES_SCHEMA))

    # Cap the copy count at two, which is enough to detect a repeat.
    pieces_with_text = pieces.filter("copies > 0")
    deduped = pieces_with_text.groupBy("shard", *_DIGEST_COLUMNS, "text").agg(
        *columns(copies="int(least(sum(copies), 2))")
    )
    shard_sizes = (
        pieces_with_text.select("shard", *_DIGEST_COLUMNS, "size")
        .distinct()
        .groupBy("shard")
        .agg(*columns(size="sum(size)"))
    )
    oversized_shards = settle(
        shard_sizes.filter(f"size > {sharding.most_bytes:d}").select("shard")
    )

    if anchor_bytes == least_bytes or oversized_shards.isEmpty():
        matches = _mark(deduped, least_bytes)
    else:
        to_reshard = (
            lookup_join(deduped, oversized_shards, ["shard"], "left_semi")
            .drop("shard")
            .toDF(*KEY_COLUMNS, "text", "copies")
        )
        matches = _mark(
            lookup_join(deduped, oversized_shards, ["shard"], "left_anti"), least_bytes
        ).unionByName(
            _merge_spans(
                _find_spans(settle(to_reshard), least_bytes, least_bytes, sharding)
            ).toDF(*_DIGEST_COLUMNS, "start", "end")
        )
    matched_pieces = lookup_join(
        pieces.select(*KEY_COLUMNS, "origin", *_DIGEST_COLUMNS),
        matches,
        _DIGEST_COLUMNS,
    )
    return matched_pieces.selectExpr(
        *KEY_COLUMNS, "origin + start AS start", "origin + end AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent spans of each text."""
    window_spec = f"PARTITION BY {', '.join(KEY_COLUMNS)} ORDER BY start, end"
    run_start = f"if(start <= max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), NULL, start)"
    runs = spans.select("*", *columns(opens=run_start)).select(
        *KEY_COLUMNS, *columns(start=f"max(opens) OVER ({window_spec})"), "end"
    )
    return runs.groupBy(*KEY_COLUMNS, "start").agg(*columns(end="max(end)"))


def _route_to_shards(
    texts: DataFrame, least_bytes: int, anchor_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the ``routes`` of each text that may contain repeats: its runs of candidate windows and their shards."""
    find_batch_anchors = partial(
        _find_anchors, least_bytes=least_bytes, anchor_bytes=anchor_bytes
    )
    anchors = settle(map_batches(texts, find_batch_anchors, _ANCHORS_SCHEMA))
    # Block IDs sort by document first, so the anchors of one passage tend to be routed to the same document.
    block_id = f"shiftleft(xxhash64(doc_id, text_hash), 20) | (start div {sharding.home_bytes:d} % {1 << 20})"
    # A frequent anchor can appear in arbitrarily many contexts. A whole window cannot, so its pieces deduplicate in any shard.
    is_frequent = f"n > {sharding.most_guests:d} AND {anchor_bytes < least_bytes}"
    anchor_shards = (
        anchors.groupBy("anchor")
        .agg(*columns(n="sum(copies)", home=f"min({block_id})"))
        .filter("n > 1")
        .selectExpr("anchor", f"if({is_frequent}, anchor, home) AS shard")
    )
    routed_anchors = lookup_join(
        anchors.drop("copies"), anchor_shards.hint("shuffle_hash"), ["anchor"]
    )
    routes = routed_anchors.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "n_windows", "shard")).alias("routes")
    )
    return settle(routes, anchors.count())


def _mark(pieces: DataFrame, least_bytes: int) -> DataFrame:
    partitioned = pieces.repartition("shard").sortWithinPartitions("shard")
    schema = "digest_high long, digest_low long, start int, end int"
    return map_partitions(
        partitioned, partial(_find_shard_matches, least_bytes=least_bytes), schema
    )


def _find_anchors(
    batch: pa.RecordBatch, least_bytes: int, anchor_bytes: int
) -> Columns:
    """Return one row per run of windows that share an anchor, doubling ``copies`` if the anchor recurs within the run."""
    texts = TextBatch.of(batch["text"])
    change_points, anchors = _select_minimizers(texts.data, least_bytes, anchor_bytes)
    # Windows that would extend past the end of their text form separate runs, which are filtered out.
    window_ends = np.maximum(texts.offsets[1:] - least_bytes + 1, texts.offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            [change_points[arrays.run_start_mask(anchors)], texts.offsets, window_ends]
        )
    )
    # Periodic text keeps the same anchor indefinitely. Split such runs so that their pieces can be short and identical.
    n_parts = -(-np.diff(boundaries) // least_bytes)
    starts = np.repeat(boundaries[:-1], n_parts) + least_bytes * arrays.concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    n_windows, rows = np.diff(starts, append=boundaries[-1]), arrays.sequence_index_of(
        starts, texts.offsets
    )
    starts, n_windows, rows = (
        column[starts < window_ends[rows]] for column in (starts, n_windows, rows)
    )

    first_changes = arrays.sequence_index_of(starts, change_points)
    last_changes = arrays.sequence_index_of(starts + n_windows - 1, change_points)
    return {
        **{name: batch[name].take(rows) for name in KEY_COLUMNS},
        "anchor": anchors[first_changes],
        "start": starts - texts.offsets[rows],
        "n_windows": n_windows,
        "copies": numbers(batch["copies"])[rows] * (1 + (last_changes > first_changes)),
    }


def _select_minimizers(
    data: np.ndarray, least_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the window positions at which a new minimizer is selected, and the hashes of those minimizers."""
    results = [np.zeros((2, 0), np.int64)]
    position_bits = (_CACHE_CHUNK_BYTES + least_bytes).bit_length()
    for chunk_start in range(0, len(data) - least_bytes + 1, _CACHE_CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _CACHE_CHUNK_BYTES + least_bytes - 1]
        hashes = _sliding_reduce(
            _BYTE_HASHES.take(chunk), anchor_bytes, _combine_hashes
        ).view(np.int64)
        # Pack the position into the low bits of each hash, so the minimum also gives the argmin.
        packed = hashes >> position_bits << position_bits | np.arange(len(hashes))
        minima = _sliding_reduce(packed, least_bytes - anchor_bytes + 1, np.minimum)
        change_points = np.flatnonzero(arrays.run_start_mask(minima))
        results.append(
            [
                chunk_start + change_points,
                hashes[minima[change_points] & ((1 << position_bits) - 1)],
            ]
        )
    return np.hstack(results)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The last step may include some values twice."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> 29
    mixed ^= left
    mixed *= 0x9E3779B97F4A7C15
    mixed += right
    return mixed


def _split_into_pieces(
    batch: pa.RecordBatch, least_bytes: int, most_windows: int
) -> Columns:
    """Return one row per piece. Among duplicates, only the first holds the ``text`` and their total ``copies``."""
    texts, (routes, offsets) = TextBatch.of(batch["text"]), unpack_lists(
        batch["routes"]
    )
    starts = numbers(routes.field("start")) + texts.offsets[arrays.owners(offsets)]
    order = np.argsort(starts)
    starts, n_windows, shards = starts[order], *(
        numbers(routes.field(name))[order] for name in ("n_windows", "shard")
    )
    is_piece_start = arrays.run_start_mask(
        shards, starts - arrays.lengths_to_offsets(n_windows)[:-1]
    )
    is_piece_start |= arrays.run_start_mask(
        (starts - np.maximum.accumulate(starts * is_piece_start)) // most_windows
    )
    sizes = (
        arrays.sums(
            n_windows, np.append(np.flatnonzero(is_piece_start), len(is_piece_start))
        )
        + least_bytes
        - 1
    )
    starts, rows = starts[is_piece_start], arrays.sequence_index_of(
        starts[is_piece_start], texts.offsets
    )

    data = memoryview(texts.data)
    digests = []
    first_index_by_digest = {}
    piece_texts = [None] * len(starts)
    copies = np.zeros(len(starts), np.int64)
    for index, (start, size, n_copies) in enumerate(
        zip(starts.tolist(), sizes.tolist(), numbers(batch["copies"])[rows])
    ):
        digests.append(xxhash.xxh3_128_digest(data[start : start + size]))
        first_index = first_index_by_digest.setdefault(digests[-1], index)
        copies[first_index] += n_copies
        if first_index == index:
            piece_texts[index] = bytes(data[start : start + size])
    return {
        **{name: batch[name].take(rows) for name in KEY_COLUMNS},
        **dict(
            zip(
                _DIGEST_COLUMNS,
                np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T,
            )
        ),
        "origin": starts - texts.offsets[rows],
        "shard": shards[is_piece_start],
        "size": sizes,
        "copies": copies,
        "text": piece_texts,
    }


def _find_shard_matches(batches: Batches, least_bytes: int) -> Iterator[Columns]:
    """Yield the long matches in each piece. Small shards share an index, since cross-shard matches are also valid."""
    for batch in align_batches_to_groups(batches, "shard"):
        # Index a duplicated piece twice so that it matches itself.
        entries = np.repeat(np.arange(batch.num_rows), numbers(batch["copies"]))
        is_first_entry = arrays.run_start_mask(entries)
        shard_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(numbers(batch["shard"])[entries])),
            len(entries),
        )
        shard_sizes = arrays.sums(
            numbers(pc.binary_length(batch["text"]))[entries], shard_offsets
        )
        matches = []
        for first_shard, end_shard in arrays.chunk_by_size(
            shard_sizes, _CACHE_CHUNK_BYTES
        ):
            texts = TextBatch.of(
                batch["text"].take(
                    entries[shard_offsets[first_shard] : shard_offsets[end_shard]]
                )
            )
            starts, ends = RunLengthIndex.of(texts).long_matches(least_bytes)
            padded_offsets = texts.offsets + np.arange(len(texts.offsets))
            entry_indices = arrays.sequence_index_of(starts, padded_offsets)
            matches.append(
                [
                    entry_indices + shard_offsets[first_shard],
                    starts - padded_offsets[entry_indices],
                    ends - padded_offsets[entry_indices],
                ]
            )
        matches = np.hstack(matches)
        entry_indices, starts, ends = matches[:, is_first_entry[matches[0]]]
        yield {
            **{
                name: batch[name].take(entries[entry_indices])
                for name in _DIGEST_COLUMNS
            },
            "start": starts,
            "end": ends,
        }


def _remove_spans_batch(batch: pa.RecordBatch) -> Columns:
    texts, (spans, offsets) = TextBatch.of(batch["text"]), unpack_lists(batch["spans"])
    # Pad the offsets by one byte per text so that spans from adjacent texts are never merged.
    padded_offsets = texts.offsets + np.arange(len(texts.offsets))
    shift = padded_offsets[arrays.owners(offsets)]
    starts, ends = arrays.merge_spans(
        numbers(spans.field("start")) + shift, numbers(spans.field("end")) + shift
    )
    rows = arrays.sequence_index_of(starts, padded_offsets)
    offsets = np.searchsorted(starts, padded_offsets)

    boundaries = np.stack([starts - rows, ends - rows], axis=1).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(texts.data)),
    )
    n_bytes = np.diff(texts.offsets)
    n_removed = arrays.sums(ends - starts, offsets)
    return {
        "kept": TextBatch(
            texts.data[keep_mask], arrays.lengths_to_offsets(n_bytes - n_removed)
        ).to_arrow(),
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": pack_lists(
            offsets,
            start=starts - padded_offsets[rows],
            end=ends - padded_offsets[rows],
        ),
    }
