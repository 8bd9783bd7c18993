"""A word-level Aho-Corasick automaton, built with Spark and stored in flat arrays.

The patterns are word n-grams (windows) of the input texts, and the states are their prefixes. A word's id is its 64-bit
hash. A state's key is a polynomial rolling hash of its word ids, so the next state's key follows from the current key
and a word id, and the *goto* function only has to check that the state exists. Each state stores two more bytes:

* its *failure* link, the longest proper suffix that is also a state, stored as the length of that suffix;
* its *output*, the length of the longest suffix that is a complete pattern.

This totals ten bytes per state, stored in ``HashArrays`` shared by the workers on each machine.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from spanlens.functions.sql import columns
from spanlens.llm import arrays
from spanlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    split_batches_by_size,
)
from spanlens.llm.hash_arrays import HashArrays
from spanlens.llm.texts import TextBatch, WordBatch

# Failure link and output lengths must fit in a signed byte.
MAX_WINDOW_WORDS = 127

# Each batch is split into lanes of this many words, scanned in lockstep so that numpy can vectorise each step.
WORDS_PER_LANE = 64

_HASH_BASE = 0x9E3779B97F4A7C15


class Matches(NamedTuple):
    """Pattern matches: the start word index, exclusive end index and pattern key of each."""

    firsts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class Automaton:
    """Hash-keyed lookup tables of ``states`` and ``patterns``. Each pattern has the ``labels`` of its source texts."""

    window: int
    states: HashArrays
    patterns: HashArrays

    @classmethod
    def of(cls, texts: DataFrame, window: int, table: bytes) -> Self:
        """Build the automaton from the word windows of ``texts``, which has binary ``text`` and a nullable ``label``.

        ``table`` controls word splitting, as in ``WordBatch.of``. A non-empty text under ``window`` words is one window.
        """
        if not 0 < window <= MAX_WINDOW_WORDS:
            raise ValueError(
                f"a window must have between 1 and {MAX_WINDOW_WORDS} words"
            )
        windows = map_batches(
            texts,
            partial(_hash_windows, window=window, table=table),
            "key long, label string",
        )
        n_windows = windows.count()
        patterns = HashArrays.write(
            windows.groupBy("key").agg(*columns(labels="collect_set(label)")), n_windows
        )

        nodes = map_partitions(
            texts,
            partial(_build_trie_nodes, window=window, table=table),
            "key long, is_pattern byte",
        )
        trie = HashArrays.write(
            nodes.groupBy("key").agg(*columns(is_pattern="max(is_pattern)")),
            window * n_windows,
        )
        build_states = partial(
            _build_linked_states, window=window, table=table, trie=trie
        )
        states = map_partitions(
            texts, build_states, "key long, failure byte, output byte"
        ).distinct()
        return cls(window, HashArrays.write(states, window * n_windows), patterns)

    def matches(self, words: WordBatch) -> Matches:
        """Return all occurrences of all patterns, in no particular order."""
        hasher = _Spelling.of(words)
        outputs = self._scan(hasher, words.offsets)
        ends = np.flatnonzero(outputs) + 1
        lengths, match_chunks = outputs[ends - 1], []
        while True:
            keys = hasher.names(ends, lengths)
            failures, pattern_outputs = self.states.get(keys, failure=0, output=0)
            # Verify against the pattern's own state to reject states reached through a hash collision.
            is_pattern = pattern_outputs == lengths
            match_chunks.append(
                [column[is_pattern] for column in (ends - lengths, ends, keys)]
            )
            (lengths,) = self.states.get(hasher.names(ends, failures), output=0)
            has_suffix_match = is_pattern & (0 < lengths) & (lengths <= failures)
            if not has_suffix_match.any():
                return Matches(*map(np.concatenate, zip(*match_chunks)))
            ends, lengths = ends[has_suffix_match], lengths[has_suffix_match]

    def labels(self, keys: np.ndarray) -> pa.ListArray:
        """Return the list of labels for each pattern key."""
        indices = np.zeros(len(keys), np.int64)
        label_lists = [pa.array([[]], pa.list_(pa.string()))]
        for key_indices, rows in self.patterns.rows(keys):
            indices[key_indices] = sum(map(len, label_lists)) + np.arange(
                len(key_indices)
            )
            label_lists.append(rows["labels"].cast(label_lists[0].type))
        return pa.concat_arrays(label_lists).take(indices)

    def _scan(self, hasher: "_Spelling", offsets: np.ndarray) -> np.ndarray:
        """Return the output of the state reached after each word.

        A state depends on at most ``window`` words, so each lane starts ``window - 1`` words early to be in the correct
        state by its own first word.
        """
        n_lanes = -(-np.diff(offsets) // WORDS_PER_LANE)
        text_starts = np.repeat(offsets[:-1], n_lanes)
        starts = text_starts + WORDS_PER_LANE * arrays.concat_ranges(
            np.zeros_like(n_lanes), n_lanes
        )
        ends = np.minimum(starts + WORDS_PER_LANE, np.repeat(offsets[1:], n_lanes))
        positions = np.maximum(starts - self.window + 1, text_starts)
        states, (depths, failures) = np.zeros(len(positions), np.uint64), np.zeros(
            (2, len(positions)), np.int64
        )
        outputs = np.zeros(len(hasher.ids), np.int64)
        while len(positions):
            next_states = states * _HASH_BASE + hasher.ids.take(positions)
            next_outputs, next_failures = self.states.get(
                next_states, output=-1, failure=0
            )
            matched_lanes = np.flatnonzero(next_outputs > 0)
            np.maximum.at(
                outputs,
                positions[matched_lanes],
                np.minimum(next_outputs, depths + 1)[matched_lanes],
            )

            # A lane with no transition follows its failure link and retries. At the root it skips the word.
            has_transition = next_outputs >= 0
            failed_lanes = np.flatnonzero(~has_transition & (failures > 0))
            suffix_lengths = np.minimum(
                failures[failed_lanes], depths[failed_lanes] - 1
            )
            positions += has_transition | (depths == 0)
            states, depths, failures = (
                next_states * has_transition,
                (depths + 1) * has_transition,
                next_failures,
            )
            states[failed_lanes], depths[failed_lanes] = (
                hasher.names(positions[failed_lanes], suffix_lengths),
                suffix_lengths,
            )
            (failures[failed_lanes[suffix_lengths > 1]],) = self.states.get(
                states[failed_lanes[suffix_lengths > 1]], failure=0
            )
            if not (is_active := positions < ends).all():
                positions, ends, states, depths, failures = (
                    array[is_active]
                    for array in (positions, ends, states, depths, failures)
                )
        return outputs


@dataclass(frozen=True)
class _Spelling:
    """Rolling hash over a batch's word ``ids``. Prefix sums give the hash of any word range in constant time."""

    ids: np.ndarray
    sums: np.ndarray
    powers: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> Self:
        encoded = words.spaced.to_arrow().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).take(encoded.indices.to_numpy())
        powers, inverse_powers = (
            _powers(base, len(ids) + 1)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        return cls(
            ids, np.cumsum(np.append(np.uint64(0), ids) * inverse_powers), powers
        )

    def names(self, ends: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each word range ``[end - length, end)``. The empty range (the root) hashes to zero."""
        return (
            self.sums.take(ends) - self.sums.take(ends - lengths)
        ) * self.powers.take(ends)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _tokenize_batch(batch: pa.RecordBatch, table: bytes) -> WordBatch:
    return WordBatch.of(TextBatch.of(batch["text"], end=b"\n"), table)


def _hash_windows(batch: pa.RecordBatch, window: int, table: bytes) -> Columns:
    words = _tokenize_batch(batch, table)
    starts, ends, offsets = words.windows(window)
    keys = _Spelling.of(words).names(ends, ends - starts)
    return {
        "key": keys.view(np.int64),
        "label": batch["label"].take(arrays.owners(offsets)),
    }


def _levels(
    batches: Batches, window: int, table: bytes
) -> Iterator[tuple[_Spelling, int, np.ndarray, np.ndarray]]:
    """For each batch and trie depth, yield the hasher, the depth, the prefix end positions and a full-pattern mask."""
    for batch in split_batches_by_size(batches):
        words = _tokenize_batch(batch, table)
        hasher, (starts, ends, _) = _Spelling.of(words), words.windows(window)
        for depth in range(1, window + 1):
            reaches_depth = ends - starts >= depth
            yield hasher, depth, starts[reaches_depth] + depth, (
                ends - starts == depth
            )[reaches_depth]


def _build_trie_nodes(batches: Batches, window: int, table: bytes) -> Iterator[Columns]:
    for hasher, depth, ends, is_pattern in _levels(batches, window, table):
        yield {
            "key": hasher.names(ends, depth).view(np.int64),
            "is_pattern": is_pattern.view(np.int8),
        }


def _build_linked_states(
    batches: Batches, window: int, table: bytes, trie: HashArrays
) -> Iterator[Columns]:
    """Compute failure links and outputs by depth, tracking the longest state and pattern ending at each position."""
    for hasher, depth, ends, _ in _levels(batches, window, table):
        if depth == 1:
            longest_state, longest_pattern = np.zeros((2, len(hasher.sums)), np.int8)
        failures = longest_state[ends]
        positions = np.arange(depth, len(hasher.sums))
        (is_pattern,) = trie.get(hasher.names(positions, depth), is_pattern=-1)
        longest_state[positions[is_pattern >= 0]] = longest_pattern[
            positions[is_pattern > 0]
        ] = depth
        yield {
            "key": hasher.names(ends, depth).view(np.int64),
            "failure": failures,
            "output": longest_pattern[ends],
        }
