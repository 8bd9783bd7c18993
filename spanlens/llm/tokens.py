"""Batch text encoding with the ``tokenizers`` library.

``encode_whole`` passes each text to the library unchanged and also returns token spans. When only ids are needed, an
``Encoder`` can be several times faster. Some tokenizer configurations guarantee that a token never crosses the space
before a word or the boundary between a word and its trailing punctuation. For those, a text's ids are the concatenation
of its words' ids, so recently seen words can be served from a cache without calling the library.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spanlens.llm import arrays
from spanlens.llm.texts import NEWLINE, SPACE, TextBatch

TOKENIZER_DIR = "TOKENIZER_DIR"

# Each worker's word cache has 2**MEMORY_BITS slots of 32 or 48 bytes each.
MEMORY_BITS = 21

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# A *plain* word is a space followed only by these ASCII and Western European (Latin-1) letters.
_PLAIN_LETTERS = [
    letter
    for letter in map(chr, [*range(128), *range(0xC0, 0x100)])
    if letter.isalpha()
]
_PLAIN_WORD = f"^ [{''.join(_PLAIN_LETTERS)}]+$"
_GET_TOKEN_ID = attrgetter("id")
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Punctuation that ends a word. Apostrophes and underscores are excluded, as some tokenizers treat them as part of it.
_PUNCTUATION_MARKS = [mark for mark in punctuation if mark not in "'_"]

# Normaliser and pre-tokenizer configurations, as serialised in the tokenizer file, whose tokens are known not to cross
# these word boundaries: the standard byte-level pipeline, and the standard one that lowercases and removes whitespace.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PIPELINES = (
    (None, _BYTE_LEVEL),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _COLLAPSE_WHITESPACE,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLITTER, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
)

# An added token matching this pattern, such as <eos> or [MASK], cannot span two words or occur inside a plain word.
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][!-~]*[>\]]")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``). Executors must be able to read it."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


@dataclass(frozen=True)
class Tokens:
    """Token ids for a batch of texts. The ids of text ``i`` are ``ids[offsets[i] : offsets[i + 1]]``.

    If requested, ``spans`` holds each token's start and end in code points, relative to the start of the batch.
    """

    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray | None = None

    def closed_with(self, end_id: int) -> "Tokens":
        """Return a copy with ``end_id`` appended to each text's ids."""
        ids = self.ids.astype(
            np.promote_types(self.ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        return Tokens(
            np.insert(ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )


@lru_cache(maxsize=1)
def load(path: str) -> Tokenizer:
    """Load the tokenizer with truncation and padding disabled. The result is cached per worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_whole(tokenizer: Tokenizer, texts: TextBatch) -> Tokens:
    """Encode each text in full with ``add_special_tokens=False`` and return the token ids and spans."""
    ids, bounds, offsets = array("I"), array("q"), [0]
    for text in texts.to_arrow(pa.large_string()).to_pylist():
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids.fromlist(encoding.ids)
        bounds.fromlist(list(chain.from_iterable(encoding.offsets)))
        offsets.append(len(ids))
    text_starts = np.repeat(
        texts.characters_before(texts.offsets[:-1]), np.diff(offsets)
    )
    return Tokens(
        np.array(ids),
        np.array(offsets),
        np.array(bounds).reshape(-1, 2) + text_starts[:, None],
    )


def encode_with_spans(path: str, texts: TextBatch) -> Tokens:
    """Encode like ``encode_whole``, but derive spans from token byte lengths if the tokenizer preserves every byte.

    Each text is still encoded in full. The fast path only skips the library's expensive offset computation.
    """
    if (token_sizes := _bytes_per_token(path)) is None:
        return encode_whole(load(path), texts)
    ids, offsets = array("I"), [0]
    for text in texts.to_arrow(pa.large_string()).to_pylist():
        ids.fromlist(
            load(path).encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        offsets.append(len(ids))
    bounds = arrays.lengths_to_offsets(token_sizes.take(ids))
    # A token that covers part of a multi-byte character spans the whole character.
    spans = np.column_stack(
        [
            texts.characters_before(bounds[:-1] + 1) - 1,
            texts.characters_before(bounds[1:]),
        ]
    )
    return Tokens(np.array(ids), np.array(offsets), spans)


@lru_cache(maxsize=1)
def _bytes_per_token(path: str) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None unless the configuration preserves every input byte."""
    tokenizer = load(path)
    vocabulary = tokenizer.get_vocab()
    model = tokenizer.model
    if tokenizer.normalizer is not None or not is_wordwise(tokenizer):
        return None
    if (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or set(ByteLevel.alphabet()) - vocabulary.keys()
    ):
        return None
    token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return token_sizes


def is_wordwise(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's configuration guarantees that a word has the same ids in any context."""
    config = json.loads(tokenizer.to_str())
    context_sensitive_options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        (config["normalizer"], config["pre_tokenizer"]) in _WORDWISE_PIPELINES
        and config["post_processor"] is None
        and config["model"]["type"] == "BPE"
        and not config["model"]["dropout"]
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in context_sensitive_options
        )
    )


@lru_cache(maxsize=1)
def encoder(path: str) -> "Encoder":
    """Return this worker's cached encoder, which is reused across tasks."""
    return Encoder(path)


class Encoder:
    """Produces the same ids as ``encode_whole``, using a per-word cache if the tokenizer passes ``is_wordwise``."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load(path)
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )

        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        self._marks = (
            "".join(_PUNCTUATION_MARKS).encode().translate(None, b"".join(added_tokens))
        )

        self._spelling = self._learn_spelling()
        self._memory = (
            _WordCache(self.id_type) if is_wordwise(self._tokenizer) else None
        )

    def encode(self, texts: TextBatch) -> Tokens:
        if self._memory is not None:
            return self._encode_by_word(texts)
        encoded = encode_whole(self._tokenizer, texts)
        return Tokens(encoded.ids.astype(self.id_type), encoded.offsets)

    def _learn_spelling(self) -> list[str]:
        """Build a translation table from each code point in a plain word to its normalised, pre-tokenised form."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normaliser.normalize_str(text) if normaliser else text
            return (
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
                if pre_tokenizer
                else text
            )

        space_prefix = preprocess(" a").removesuffix(preprocess("a"))
        return [
            space_prefix if code_point == SPACE else preprocess(chr(code_point))
            for code_point in range(256)
        ]

    def _encode_by_word(self, texts: TextBatch) -> Tokens:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[self._word_starts(texts.data)] = True
        # A text's last byte cannot be a word start, because the byte after it belongs to the next text.
        is_boundary[texts.offsets - 1] = False
        punct_positions = texts.find(self._marks)
        is_boundary[
            punct_positions[_IS_ASCII_LETTER.take(texts.data.take(punct_positions - 1))]
        ] = is_boundary[texts.offsets] = True
        words = TextBatch(texts.data, np.flatnonzero(is_boundary))

        # Each word's tokens are a slice of one of three buffers: cache hits, uncached plain words, or other misses.
        cached_tokens, starts, counts = self._memory.recall(words)
        buffers = [cached_tokens]
        misses = np.flatnonzero(counts < 0)
        for mask, distinct_indices, tokens in self._encode_new_words(
            words.to_arrow(pa.large_string()).take(misses)
        ):
            starts[misses[mask]] = (
                sum(len(buffer.ids) for buffer in buffers)
                + tokens.offsets[distinct_indices]
            )
            counts[misses[mask]] = np.diff(tokens.offsets)[distinct_indices]
            buffers.append(tokens)

        token_indices = arrays.concat_ranges(starts, counts)
        ids = np.concatenate([buffer.ids for buffer in buffers]).take(token_indices)
        offsets = arrays.lengths_to_offsets(
            arrays.sums(counts, np.searchsorted(words.offsets, texts.offsets))
        )
        return Tokens(ids, offsets)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the positions of spaces and newlines guaranteed not to precede whitespace or a special token."""
        separators = np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == NEWLINE))
        return separators[self._opens_word.take(data[1:].take(separators))]

    def _encode_new_words(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Tokens]]:
        """Deduplicate, encode and cache words, handling plain and other words as separate groups.

        For each group, yield its mask, each word's index into its distinct words, and the tokens of the distinct words.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for mask, encode_fn in (
            (is_plain, self._encode_plain_words),
            (~is_plain, self._encode_words),
        ):
            if mask.any():
                dict_encoded = words.filter(mask).dictionary_encode()
                distinct_words = TextBatch.of(dict_encoded.dictionary)
                self._memory.remember(
                    distinct_words, tokens := encode_fn(distinct_words)
                )
                yield mask, dict_encoded.indices.to_numpy(), tokens

    def _encode_plain_words(self, words: TextBatch) -> Tokens:
        """Encode plain words directly with the model. They need no splitting, so this takes a third of the time."""
        strings = words.to_arrow(pa.large_string()).to_numpy(zero_copy_only=False)
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize,
            map(str.translate, strings, repeat(self._spelling)),
        ):
            ids += map(_GET_TOKEN_ID, tokens)
            offsets.append(len(ids))
        return Tokens(np.array(ids, self.id_type), np.array(offsets))

    def _encode_words(self, words: TextBatch) -> Tokens:
        """Encode words with the full pipeline, concatenating them where the tokens can be split by word afterwards."""
        starts = words.offsets[:-1]
        can_concat = np.isin(starts, self._word_starts(words.data)) & (
            np.diff(words.offsets) > 1
        )
        can_concat[::256] = False
        tokens = encode_whole(
            self._tokenizer,
            TextBatch(words.data, np.append(starts[~can_concat], len(words.data))),
        )
        offsets = np.append(
            np.searchsorted(tokens.spans[:, 0], words.characters_before(starts)),
            len(tokens.ids),
        )
        return Tokens(tokens.ids.astype(self.id_type), offsets)


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words. A hash collision evicts the existing entry."""

    # Slot layout: the word's bytes padded with 0xFF (which never occurs in UTF-8), the token count, then the token ids.
    _WORD_BYTES, _WORD_IDS = 16, 7
    _PADDING = np.triu(np.full((_WORD_BYTES + 1, _WORD_BYTES), 0xFF, np.uint8)).view(
        "<u8"
    )

    def __init__(self, id_type: np.dtype) -> None:
        self._count_at = self._WORD_BYTES // id_type.itemsize
        self._slots = np.full(
            (1 << MEMORY_BITS, self._count_at + 1 + self._WORD_IDS),
            np.iinfo(id_type).max,
            id_type,
        )

    def recall(self, words: TextBatch) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Look up words and return a token buffer, each word's offset in it, and its token count (-1 on a miss)."""
        keys, slots, key_fits = self._locate(words)
        entries = self._slots.take(slots, axis=0)
        is_hit = (
            key_fits
            & (entries.view("<u8")[:, 0] == keys[:, 0])
            & (entries.view("<u8")[:, 1] == keys[:, 1])
        )
        offsets = self._WORD_IDS * np.arange(len(words) + 1)
        counts = (entries[:, self._count_at].astype(np.int64) + 1) * is_hit - 1
        return (
            Tokens(entries[:, -self._WORD_IDS :].ravel(), offsets),
            offsets[:-1].copy(),
            counts,
        )

    def remember(self, words: TextBatch, tokens: Tokens) -> None:
        keys, slots, key_fits = self._locate(words)
        counts = np.diff(tokens.offsets)
        cacheable = np.flatnonzero(key_fits & (counts > 0) & (counts <= self._WORD_IDS))
        slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        token_indices = tokens.offsets[cacheable[first_per_slot], None] + np.arange(
            self._WORD_IDS
        )
        header_fields = (
            keys[cacheable[first_per_slot]].view(self._slots.dtype),
            counts[cacheable[first_per_slot], None],
        )
        self._slots[slots] = np.hstack(
            [*header_fields, tokens.ids.take(token_indices, mode="clip")]
        )

    def _locate(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's key (its padded bytes as two integers), its slot, and whether the word fits in the key."""
        data = words.data.tobytes() + bytes(self._WORD_BYTES)
        sizes = np.diff(words.offsets)
        sliding_windows = np.ndarray(
            len(words.data) + 1, f"V{self._WORD_BYTES}", data, strides=1
        )
        keys = sliding_windows[words.offsets[:-1]].view("<u8").reshape(
            -1, 2
        ) | self._PADDING.take(sizes, 0, mode="clip")
        hashes = keys[:, 0] * 0x9E3779B97F4A7C15 + keys[:, 1]
        slots = (hashes ^ hashes >> 32) * 0xD6E8FEB86659FD93 >> (64 - MEMORY_BITS)
        return keys, slots.view(np.int64), sizes <= self._WORD_BYTES
