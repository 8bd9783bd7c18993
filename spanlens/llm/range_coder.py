"""Block codec for token files: range coding with an adaptive mixture of three context models.

* Order 0 predicts each id from its frequency in the block so far.
* Orders 1 and 2 each put their probability mass on the id that last followed the previous one or two ids.
* The mixture weights are learned during coding, separately for each recent hit/miss history of the two contexts.

Each block starts with a fresh model, so it can be decoded independently. It is split into equal-length *lanes* that
advance in lockstep: each has its own code stream, and all read and update the block's shared model. NumPy vectorises
over the lanes of many blocks, with one step per position. This keeps the number of steps low, with few enough models to
fit in the CPU cache. Interval arithmetic uses only integers that floats represent exactly.

A block consists of a header, the deflated delta-encoded alphabet (its distinct ids), the word count of each lane's code
stream as 16-bit integers, and the code streams as 24-bit words.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spanlens.llm import arrays

# Lane lengths are prime so that, on periodic text, lanes start out of phase and each learns from those ahead of it.
MAX_LANE_IDS = 1021
_LANE_LENGTHS = np.array(
    [n for n in range(2, MAX_LANE_IDS + 1) if all(n % factor for factor in range(2, n))]
)

# A block's id count, and therefore its alphabet size, fits in 16 bits.
MAX_BLOCK_IDS = 64 * MAX_LANE_IDS

# Little-endian: the CRC-32 of the ids as unsigned 32-bit integers, the id count, and the compressed alphabet's byte size.
_HEADER = struct.Struct("<IHI")

# Probabilities are fixed-point, scaled to one word. A range below the minimum is renormalised by one word.
_WORD_BITS = 24
_WORD, _PER_WORD, _LEAST_RANGE = map(
    np.array, (2.0**_WORD_BITS, 2.0**-_WORD_BITS, 2.0**28)
)

_PAIR_SLOTS = 16384

# Each step does little work, so NumPy's type conversions would cost more than the arithmetic. The model therefore uses
# int32 throughout and stores its constants as arrays. Right-shifting a difference by ``_SIGN`` yields a sign mask.
_ONE, _TWO, _THREE, _SIGN, _PAIR_MASK, _SCATTER = (
    np.array(n, np.int32) for n in (1, 2, 3, 31, _PAIR_SLOTS - 1, 1237)
)

# Contexts are updated once per stride of this many ids, so the encoder can predict a whole stride at once.
_STRIDE = 4
# Steps after which counts and weights are refreshed. Refreshes are more frequent early on, when the model changes most.
_MODEL_REFRESH_STEPS = frozenset({8, 24, 64, 160, 320, 640})

# A context's prior hit rate when neither, only the later, only the earlier, or both of its last two predictions hit.
_PRIOR_HIT_RATES = np.array([0.05, 0.3, 0.2, 0.7])
_PRIOR_TRIALS = 8
# Cap on the combined mass of the two contexts, so that every id in the alphabet keeps a non-zero probability.
_MAX_PREDICTION_MASS = 0.98 * _WORD


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its ids do not match its checksum."""


def encode(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to ``MAX_BLOCK_IDS`` ids. The output for each block is independent of the other blocks."""
    alphabets, symbols_by_block = zip(*map(_dictionary_encode, blocks))
    lane_offsets, lane_lengths = _plan_lanes(list(map(len, blocks)))
    n_lanes = lane_offsets[-1]
    n_steps = _round_up_to_stride(lane_lengths.max())
    symbols = np.zeros((n_lanes, n_steps), np.uint16)
    lanes_by_last_step = defaultdict(list)
    for block_symbols, first_lane, end_lane, n_ids in zip(
        symbols_by_block, lane_offsets, lane_offsets[1:], lane_lengths
    ):
        # Pad the lanes by repeating the last symbol.
        symbols[first_lane:end_lane, :n_ids] = np.pad(
            block_symbols,
            (0, (end_lane - first_lane) * n_ids - len(block_symbols)),
            "edge",
        ).reshape(-1, n_ids)
        lanes_by_last_step[n_ids - 1] += range(first_lane, end_lane)
    model = _AdaptiveModel(list(map(len, alphabets)), np.diff(lane_offsets), n_steps)
    _transpose(symbols, model.symbols)

    # Each lane's column accumulates the increments to the lower bound at the current word; carries are propagated later.
    # Finished lanes keep writing to a scratch column.
    words = np.zeros((n_steps + 3, n_lanes + 1))
    flat_words = words.reshape(-1)
    row_size = n_lanes + 1
    cursors = row_size + np.arange(n_lanes)
    n_words = np.zeros(n_lanes, np.int64)
    low = np.zeros(n_lanes)
    range_size = np.full(n_lanes, _WORD * _WORD)
    for first_step in range(0, n_steps, _STRIDE):
        stride = slice(first_step, first_step + _STRIDE)
        starts, widths = model.interval(
            model.predict(stride), model.symbols[stride].astype(np.int32)
        )
        model.learn(stride)
        for step, (start, width) in enumerate(zip(starts, widths), first_step):
            scale = np.floor(range_size * _PER_WORD)
            low += scale * start
            range_size = scale * width
            if lanes := lanes_by_last_step.get(step):
                flat_words[cursors[lanes]] = low[lanes]
                n_words[lanes], cursors[lanes] = cursors[lanes] // row_size + 1, n_lanes
            (renorm_lanes,) = (range_size < _LEAST_RANGE).nonzero()
            positions = cursors[renorm_lanes]
            flat_words[positions], cursors[renorm_lanes] = (
                low[renorm_lanes],
                positions + row_size,
            )
            low[renorm_lanes] = 0
            range_size[renorm_lanes] *= _WORD
    codes = _transpose(
        _propagate_carries(words[: n_words.max()]),
        np.empty((row_size, n_words.max()), "<u4"),
    )
    is_used = np.arange(n_words.max()) < n_words[:, None]
    return [
        _pack_block(ids, alphabet, n_words[lanes], codes[lanes][is_used[lanes]])
        for ids, alphabet, lanes in zip(
            blocks, alphabets, map(slice, lane_offsets, lane_offsets[1:])
        )
    ]


def decode(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress blocks into unsigned 32-bit ids. Raises ``CorruptBlockError`` rather than returning incorrect ids."""
    checksums, lengths, alphabets, n_words, codes = zip(*map(_unpack_block, blocks))
    words = np.concatenate(codes)
    cursors = arrays.lengths_to_offsets(np.concatenate(n_words))[:-1] + 2
    code = words[cursors - 2].astype(np.float64) * _WORD + words[cursors - 1]
    lane_offsets, lane_lengths = _plan_lanes(lengths)
    range_size = np.full(lane_offsets[-1], _WORD * _WORD)
    n_steps = _round_up_to_stride(lane_lengths.max())
    model = _AdaptiveModel(list(map(len, alphabets)), np.diff(lane_offsets), n_steps)
    for first_step in range(0, n_steps, _STRIDE):
        for step in range(first_step, first_step + _STRIDE):
            mixture = model.predict(step)
            scale = np.floor(range_size * _PER_WORD)
            model.symbols[step] = symbol = model.symbol_at(
                mixture, (code / scale).astype(np.int32)
            )
            start, width = model.interval(mixture, symbol)
            range_size = scale * width
            # Clamp the code, which only exceeds the range in a finished or corrupt lane.
            code = np.minimum(code - scale * start, range_size)
            (renorm_lanes,) = (range_size < _LEAST_RANGE).nonzero()
            positions = cursors[renorm_lanes]
            code[renorm_lanes], cursors[renorm_lanes] = (
                code[renorm_lanes] * _WORD + words.take(positions, mode="clip"),
                positions + 1,
            )
            range_size[renorm_lanes] *= _WORD
        model.learn(slice(first_step, first_step + _STRIDE))

    symbols = _transpose(
        model.symbols, np.empty((lane_offsets[-1], n_steps), np.uint16)
    )
    decoded = [
        alphabet.take(symbols[first_lane:end_lane, :n_ids].ravel()[:length])
        for alphabet, first_lane, end_lane, n_ids, length in zip(
            alphabets, lane_offsets, lane_offsets[1:], lane_lengths, lengths
        )
    ]
    if any(zlib.crc32(ids) != checksum for ids, checksum in zip(decoded, checksums)):
        raise CorruptBlockError("the ids of a block do not match its checksum")
    return decoded


class _MixtureDistribution(NamedTuple):
    """A distribution over symbols, with intervals laid out in symbol order and scaled to one word.

    A symbol's mass is its count times ``unit``, plus ``stake_1`` if it is the order-1 prediction ``guess_1``, plus
    ``stake_2`` if it is the order-2 prediction ``guess_2``.
    """

    unit: np.ndarray
    guess_1: np.ndarray
    stake_1: np.ndarray
    guess_2: np.ndarray
    stake_2: np.ndarray


class _AdaptiveModel:
    """Model state for all blocks, with lanes on the last axis. A symbol is an id's index in its block's alphabet."""

    def __init__(
        self, alphabet_sizes: Sequence[int], lanes_per_block: np.ndarray, n_steps: int
    ) -> None:
        self._sizes = np.array(alphabet_sizes)
        self._n_strands = lanes_per_block
        block_by_lane = np.repeat(
            np.arange(len(lanes_per_block), dtype=np.int32), lanes_per_block
        )
        history = np.zeros((n_steps + 2, len(block_by_lane)), np.uint16)
        self._before_last = history[:-2]
        self._last = history[1:-1]
        self.symbols = history[2:]

        # Each block has one counter per symbol, followed by a zero sentinel.
        self._offsets = offsets = arrays.lengths_to_offsets(self._sizes + 1).astype(
            np.int32
        )
        self._counters = offsets[block_by_lane]
        self._counts = np.ones(offsets[-1], np.int32)
        self._counts[offsets[1:] - 1] = 0
        self._counted_symbols = arrays.concat_ranges(
            np.zeros_like(self._sizes), self._sizes + 1
        ).astype(np.uint16)

        # A context's slot packs the symbol that last followed it with hit bits for its last two predictions.
        self._contexts = np.zeros(
            offsets[-1] + len(lanes_per_block) * _PAIR_SLOTS, np.int32
        )
        self._pair_slots = offsets[-1] + block_by_lane * _PAIR_SLOTS
        # The slots looked up at each step of the current stride, and the entries read from them.
        self._slots, self._entries = (
            np.zeros((_STRIDE, 2, len(block_by_lane)), dtype)
            for dtype in (np.intp, np.int32)
        )

        # The two hit histories select one of 16 states. Each state counts the four hit/miss outcomes that can follow.
        self._states = 16 * block_by_lane
        probabilities = np.stack([1 - _PRIOR_HIT_RATES, _PRIOR_HIT_RATES], axis=1)
        prior = (
            _PRIOR_TRIALS
            * probabilities[:, None, :, None]
            * probabilities[None, :, None, :]
        )
        self._outcomes = np.tile(prior.ravel(), (len(lanes_per_block), 1))
        self._outcomes_seen = np.zeros((n_steps, len(block_by_lane)), np.uint8)
        self._n_counted = 0
        self._renew(0)

    def predict(self, steps: int | slice) -> _MixtureDistribution:
        """Return the mixture distribution for the next step, or for the whole next stride."""
        stride_index = steps % _STRIDE if isinstance(steps, int) else slice(None)
        last = self._last[steps].astype(np.int32)
        before_last = self._before_last[steps].astype(np.int32)
        self._slots[stride_index, 0] = self._counters + last
        self._slots[stride_index, 1] = self._pair_slots + (
            (before_last * _SCATTER + last) & _PAIR_MASK
        )
        entries = self._contexts.take(
            self._slots[stride_index], out=self._entries[stride_index], mode="clip"
        )
        entry_1 = entries[..., 0, :]
        entry_2 = entries[..., 1, :]
        state = (
            self._states + ((entry_1 & _THREE) << _TWO) + (entry_2 & _THREE)
        ).astype(np.intp)
        unit = self._units[state]
        mass_1 = self._stakes_1[state]
        mass_2 = self._stakes_2[state]
        return _MixtureDistribution(
            unit, entry_1 >> _TWO, mass_1, entry_2 >> _TWO, mass_2
        )

    def interval(
        self, mixture: _MixtureDistribution, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the symbol's probability interval."""
        unit, predicted_1, mass_1, predicted_2, mass_2 = mixture
        start, end = (
            self._counts_below(bound) * unit
            + (predicted_1 - bound >> _SIGN & mass_1)
            + (predicted_2 - bound >> _SIGN & mass_2)
            for bound in (symbol, symbol + _ONE)
        )
        return start.astype(np.float64), (end - start).astype(np.float64)

    def symbol_at(
        self, mixture: _MixtureDistribution, target: np.ndarray
    ) -> np.ndarray:
        """Return the symbol whose interval contains ``target``.

        Subtracts the prediction mass below ``target``, then looks the symbol up by cumulative count.
        """
        unit, predicted_1, mass_1, predicted_2, mass_2 = mixture
        if self._symbol_by_count is None:
            self._symbol_by_count = np.repeat(self._counted_symbols, self._counts)
        swap_mask = predicted_2 - predicted_1 >> _SIGN & (mass_1 ^ mass_2)
        for select, mass in (
            (np.minimum, mass_1 ^ swap_mask),
            (np.maximum, mass_2 ^ swap_mask),
        ):
            start = self._counts_below(select(predicted_1, predicted_2)) * unit
            target = np.maximum(np.minimum(target, start), target - mass)
        count = (target.astype(np.float32) / unit.astype(np.float32)).astype(np.int32)
        return self._symbol_by_count.take(
            np.minimum(self._first_counts + count, self._last_counts)
        ).astype(np.int32)

    def learn(self, stride: slice) -> None:
        """Update the model with the symbols of the stride that was just predicted."""
        symbols = self.symbols[stride, None].astype(np.int32)
        hits = (self._entries >> 2 == symbols).view(np.uint8)
        hit_history = self._entries.astype(np.uint8) & 3
        self._contexts[self._slots.ravel()] = (
            symbols * 4 + ((hit_history & 1) * 2 + hits).astype(np.int32)
        ).ravel()
        self._outcomes_seen[stride] = (
            hit_history[:, 0] * 16 + hit_history[:, 1] * 4 + hits[:, 0] * 2 + hits[:, 1]
        )
        if stride.stop in _MODEL_REFRESH_STEPS:
            self._renew(stride.stop)

    def _counts_below(self, symbol: np.ndarray) -> np.ndarray:
        return self._below.take(self._counters + symbol)

    def _renew(self, n_steps: int) -> None:
        new_steps, self._n_counted = slice(self._n_counted, n_steps), n_steps
        lane_offsets = arrays.lengths_to_offsets(self._n_strands)
        counts_by_block = np.split(self._counts, self._offsets[1:-1])
        for first_lane, end_lane, counts, outcomes in zip(
            lane_offsets, lane_offsets[1:], counts_by_block, self._outcomes
        ):
            counts += np.bincount(
                self.symbols[new_steps, first_lane:end_lane].ravel(),
                minlength=len(counts),
            )
            outcomes += np.bincount(
                self._outcomes_seen[new_steps, first_lane:end_lane].ravel(),
                minlength=len(outcomes),
            )

        totals = self._sizes + n_steps * self._n_strands
        count_offsets = arrays.lengths_to_offsets(totals).astype(np.int32)
        self._first_counts, self._last_counts = np.repeat(
            [count_offsets[:-1], count_offsets[1:] - 1], self._n_strands, axis=1
        )
        # Use each block's sentinel to reset the cumulative sum to zero for the next block.
        increments = np.roll(self._counts, 1)
        increments[self._offsets[1:-1]] = -totals[:-1]
        self._below, self._symbol_by_count = np.cumsum(increments, dtype=np.int32), None

        # A context's weight is proportional to its hit rate, with half credit when both contexts hit.
        neither, only_2, only_1, both = self._outcomes.reshape(-1, 4).T
        mass_per_hit = _MAX_PREDICTION_MASS / (neither + only_2 + only_1 + both)
        mass_1, mass_2 = (
            np.floor((exclusive_hits + both / 2) * mass_per_hit)
            for exclusive_hits in (only_1, only_2)
        )
        unit = np.floor((_WORD - mass_1 - mass_2) / np.repeat(totals, 16))
        self._units, self._stakes_1, self._stakes_2 = np.array(
            [unit, mass_1, mass_2], np.int32
        )


def _plan_lanes(lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lane offsets and the number of ids per lane for blocks of the given lengths."""
    lanes_per_block = -(-np.array(lengths) // MAX_LANE_IDS)
    return (
        arrays.lengths_to_offsets(lanes_per_block),
        _LANE_LENGTHS[np.searchsorted(_LANE_LENGTHS, lengths / lanes_per_block)],
    )


def _round_up_to_stride(n_ids: int) -> int:
    return -(-n_ids // _STRIDE) * _STRIDE


def _transpose(matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Transpose ``matrix`` into ``out`` in chunks of rows, which is several times faster than a single copy."""
    for start in range(0, len(matrix), 16):
        out[:, start : start + 16] = matrix[start : start + 16].T
    return out


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the index of each input id among them."""
    sorted_ids = np.sort(ids)
    alphabet = sorted_ids[arrays.run_start_mask(sorted_ids)]
    symbol_by_id = np.empty(int(alphabet[-1]) + 1, np.uint16)
    symbol_by_id[alphabet] = np.arange(len(alphabet))
    return alphabet, symbol_by_id.take(ids)


def _propagate_carries(sums: np.ndarray) -> np.ndarray:
    """Propagate carries from the last row to the first and return the code words, one stream per column."""
    words = np.empty(sums.shape, np.uint32)
    carries = 0
    for row in reversed(range(len(sums))):
        total = sums[row].astype(np.int64) + carries
        words[row], carries = total & ((1 << _WORD_BITS) - 1), total >> _WORD_BITS
    return words


def _pack_block(
    ids: np.ndarray, alphabet: np.ndarray, n_words: np.ndarray, words: np.ndarray
) -> bytes:
    code_bytes = np.empty((len(words), 3), np.uint8)
    for byte_index in range(3):
        code_bytes[:, byte_index] = words.view(np.uint8)[byte_index::4]
    deltas = np.diff(alphabet, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    compressor = zlib.compressobj(wbits=-9, memLevel=6, strategy=zlib.Z_RLE)
    compressed_alphabet = compressor.compress(deltas.T.tobytes()) + compressor.flush()
    header = _HEADER.pack(
        zlib.crc32(ids.astype("<u4")), len(ids), len(compressed_alphabet)
    )
    return (
        header
        + compressed_alphabet
        + n_words.astype("<u2").tobytes()
        + code_bytes.tobytes()
    )


def _unpack_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """Parse a block into its checksum, id count, alphabet, per-lane word counts and code words."""
    try:
        checksum, length, n_alphabet_bytes = _HEADER.unpack_from(block)
        compressed_alphabet = block[_HEADER.size : _HEADER.size + n_alphabet_bytes]
        payload = block[_HEADER.size + n_alphabet_bytes :]
        deltas = np.frombuffer(
            zlib.decompress(compressed_alphabet, wbits=-9), np.uint8
        ).reshape(4, -1)
        n_words = np.frombuffer(payload, "<u2", -(-length // MAX_LANE_IDS))
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptBlockError(f"a block cannot be read: {error}") from error
    code_bytes = payload[n_words.nbytes :]
    if (
        not 0 < deltas.shape[1] <= length <= MAX_BLOCK_IDS
        or n_words.min() < 2
        or len(code_bytes) != 3 * n_words.sum()
    ):
        raise CorruptBlockError("the sizes in a block contradict each other")
    alphabet = np.cumsum(np.ascontiguousarray(deltas.T).view("<u4"), dtype="<u4")
    words = np.ndarray(len(code_bytes) // 3, "<u4", code_bytes + b"\0", strides=3) & (
        (1 << _WORD_BITS) - 1
    )
    return checksum, length, alphabet, n_words, words
