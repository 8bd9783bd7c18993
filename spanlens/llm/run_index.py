"""Run-length index: a run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

Repetitive texts have few runs, so the index is much smaller than a suffix array. It still gives, for every position,
the length of the longest match that also starts elsewhere. That match is with an adjacent suffix in sorted order.
Within a run, adjacent suffixes stay adjacent when both are extended one byte to the left, so a new match can only begin
at a run boundary, and its length then decreases by one byte per position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from spanlens.llm import arrays
from spanlens.llm.texts import TextBatch


@dataclass(frozen=True)
class RunLengthIndex:
    """BWT runs, stored as ``symbols`` and ``lengths``, with ``samples`` of the suffix positions at run boundaries.

    Each text is followed by a unique terminator symbol (256 or above), so matches never cross text boundaries. Positions
    include the terminators. Samples are in text order, and ``reach`` holds the end of the longest match from each one.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    samples: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Build an index of one or more texts. The full suffix array is held in memory only during this call."""
        text = np.insert(
            texts.data.astype(np.int64), texts.offsets[1:], 256 + np.arange(len(texts))
        )
        suffix_array, ranks = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_starts = np.flatnonzero(arrays.run_start_mask(bwt))

        # Compare the last suffix of each run with the first suffix of the next.
        last_suffixes = suffix_array[run_starts[1:] - 1]
        first_suffixes = suffix_array[run_starts[1:]]
        lcp = _common_prefix_lengths(ranks, last_suffixes, first_suffixes)
        match_ends = np.full(len(text), -1)
        match_ends[suffix_array[[0, -1]]] = suffix_array[[0, -1]]
        for positions in (last_suffixes, first_suffixes):
            match_ends[positions] = np.maximum(match_ends[positions], positions + lcp)
        samples = np.flatnonzero(match_ends >= 0)
        return cls(
            bwt[run_starts],
            np.diff(run_starts, append=len(text)),
            samples,
            np.maximum.accumulate(match_ends[samples]),
        )

    def matching_statistics(
        self, block: int = 1 << 16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all positions in order, in chunks, each with the length of its longest match that also starts elsewhere."""
        bounds = np.append(self.samples, self.lengths.sum())
        gaps = np.diff(bounds)
        for start, end in arrays.chunk_by_size(gaps, block):
            positions = np.arange(bounds[start], bounds[end])
            yield positions, np.repeat(
                self.reach[start:end], gaps[start:end]
            ) - positions

    def long_matches(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal spans covered by matches of at least ``min_length`` bytes."""
        spans = []
        for positions, lengths in self.matching_statistics():
            is_long = lengths >= min_length
            spans.append(
                arrays.merge_spans(positions[is_long], (positions + lengths)[is_long])
            )
        return arrays.merge_spans(*np.hstack(spans))


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, and also return the suffix ranks for prefix lengths 1, 2, 4, etc."""
    position_bits = len(text).bit_length()
    rank = np.empty(len(text), np.int64)
    ranks_by_level = []
    # Track the suffixes that are still tied and the suffix array slots they occupy.
    suffixes = np.arange(len(text))
    slots = np.arange(len(text))
    keys = text
    while len(suffixes):
        if int(keys.max()).bit_length() + position_bits < 64:
            packed = np.sort(keys << position_bits | suffixes)
            keys = packed >> position_bits
            suffixes = packed & ((1 << position_bits) - 1)
        else:
            order = np.argsort(keys)
            keys, suffixes = keys[order], suffixes[order]
        is_group_start = arrays.run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        rank[suffixes] = group_ranks
        ranks_by_level.append(rank.astype(np.int32))
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        suffixes, slots = suffixes[tied], slots[tied]
        keys = (
            group_ranks[tied] << position_bits
            | rank[suffixes + (1 << len(ranks_by_level) - 1)]
        )
    suffix_array = np.empty_like(rank)
    suffix_array[rank] = np.arange(len(text))
    return suffix_array, ranks_by_level


def _common_prefix_lengths(
    ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each pair of distinct suffixes by binary lifting."""
    left_pos, right_pos = left.copy(), right.copy()
    for level in reversed(range(len(ranks) - 1)):
        matching = np.flatnonzero(
            ranks[level].take(left_pos) == ranks[level].take(right_pos)
        )
        left_pos[matching] += 1 << level
        right_pos[matching] += 1 << level
    return left_pos - left
