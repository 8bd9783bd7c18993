"""Text batches stored as one byte array, so words and lines can be found without creating a Python object for each."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanlens.llm import arrays

SPACE, NEWLINE = b" \n"
WHITESPACE = b" \t\n\v\f\r"


def build_byte_table(delimiters: bytes, lower_case: bool) -> bytes:
    """Build a translation table for ``WordBatch.of`` that maps delimiters to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in delimiters else byte for byte in range(256))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, end: bytes = b"") -> Self:
        """Build a batch from an Arrow column, appending ``end`` to each text. Nulls are treated as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if end:
            column = pc.binary_join_element_wise(
                column, *(pa.scalar(part, column.type) for part in (b"", end))
            )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self, data_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return the texts as a large binary or large string array, without copying or validating them."""
        return pa.Array.from_buffers(
            data_type,
            len(self),
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)],
        )

    def lines(self) -> tuple[Self, np.ndarray]:
        """Split newline-terminated texts into lines, keeping the newlines. Also return each text's line offsets."""
        offsets = np.append(0, np.flatnonzero(self.data == NEWLINE) + 1)
        return type(self)(self.data, offsets), np.searchsorted(offsets, self.offsets)

    def joined(self, keep_mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the lines selected by ``keep_mask`` back into a column of texts, without the final newlines."""
        lines = pc.binary_slice(self.to_arrow().filter(keep_mask), 0, -1)
        grouped = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(keep_mask)[offsets], lines
        )
        return pc.binary_join(grouped, pa.scalar(b"\n", lines.type))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the texts, returning integer codes that are equal exactly when the texts are."""
        return self.to_arrow().dictionary_encode().indices.to_numpy()

    def find(self, byte_values: bytes) -> np.ndarray:
        """Return the positions in ``data`` of the bytes that are in ``byte_values``."""
        mask = self.data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return np.flatnonzero(np.frombuffer(mask, bool))

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        return np.diff(np.searchsorted(self.find(byte_values), self.offsets))

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of code points before each byte position."""
        return positions - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), positions
        )


@dataclass(frozen=True)
class WordBatch:
    """The normalised words of a batch of texts.

    ``spaced`` holds each word followed by one space, so consecutive words form a contiguous slice of its data. Text ``i``
    has the words from ``offsets[i]`` to ``offsets[i + 1]``, and ``origins`` holds each word's original byte offset.
    """

    spaced: TextBatch
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, table: bytes) -> Self:
        """Tokenize newline-terminated texts, splitting on the bytes that ``table`` maps to spaces."""
        data = np.frombuffer(texts.data.tobytes().translate(table), np.uint8)
        is_delimiter = data == SPACE
        follows_delimiter = np.roll(is_delimiter, 1)
        word_starts = np.flatnonzero(follows_delimiter & ~is_delimiter)
        data = data[~(follows_delimiter & is_delimiter)]
        spaced = TextBatch(data, np.append(0, np.flatnonzero(data == SPACE) + 1))
        return cls(spaced, np.searchsorted(word_starts, texts.offsets), word_starts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of every ``size``-word window, and each text's window offsets.

        A text with at least one but fewer than ``size`` words has a single window.
        """
        n_words = np.diff(self.offsets)
        n_windows = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
        starts = arrays.concat_ranges(self.offsets[:-1], n_windows)
        return (
            starts,
            starts + np.repeat(np.minimum(n_words, size), n_windows),
            arrays.lengths_to_offsets(n_windows),
        )
