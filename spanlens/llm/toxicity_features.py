"""Feature extraction for the tree-based toxicity model: a few rates that apply to texts of any length and language.

Each distinct word in a batch is analysed once, and the per-word results are then aggregated over each text.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanlens.llm import abuse_words, arrays
from spanlens.llm.batches import numbers
from spanlens.llm.texts import WHITESPACE, TextBatch, WordBatch, build_byte_table

FEATURES = (
    "second_person_proximity",
    "lexicon_peak",
    "listed_peak",
    "lexicon_density",
    "insult_density",
    "profanity_density",
    "threat_density",
    "learned_word_density",
    "learned_stem_density",
    "second_person_density",
    "capital_rate",
    "shouting_rate",
    "exclamation_rate",
    "repeated_mark_rate",
    "obfuscation_rate",
    "disguised_abuse_density",
    "log_words",
)

# Stem length. Longer words are also counted under a prefix of this length, which their inflected forms share.
STEM_LETTERS = 5

# Harmless words share stems with abusive ones, so a long text contains most stems somewhere. A text only counts as
# evidence for a stem if the stem occurs at least once per this many words.
STEM_SPACING = 100

# Sliding window size for the peak features, which keep a long text from diluting a single abusive passage.
PEAK_WINDOW_WORDS = 50

_WORD_TABLE = build_byte_table(WHITESPACE + b",;:?()[]{}<>|/\\\"'=", lower_case=False)
_TRIM_PATTERN = r"^[^\pL\pN@$]+|’.*|[^\pL\pM\pN*$]+$"
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in ascii_lowercase)

# Matches Latin letters that are mixed with Cyrillic or Greek ones, separated by zero-width characters or struck
# through, as well as the full-width and mathematical alphabets.
_UNICODE_OBFUSCATION_PATTERN = (
    r"[a-z][а-џα-ω]|[а-џα-ω][a-z]|[a-z][\x{200b}-\x{200d}\x{2060}\x{feff}\x{334}-\x{338}]+[a-z]"
    r"|[ａ-ｚ\x{1d400}-\x{1d6a3}]{2}"
)
_OBFUSCATION_PATTERN = rf"\pL[0-9@$*!]+\pL|^[@$15]\pL\pL|\pL[*$]{{2}}|^\pL([._-]\pL){{2,}}$|{_REPEATED_LETTER_PATTERN}|{_UNICODE_OBFUSCATION_PATTERN}"

# Maps digits, symbols, and Cyrillic and Greek letters to the Latin letters they resemble, and removes separator
# characters.
_HOMOGLYPHS = (
    str.maketrans("013457@$!", "oieastasi", "._-")
    | str.maketrans("авекмнорстухѕіј", "abekmhopctyxsij")
    | str.maketrans("αβεικνορτυχ", "abeikvoptux")
)


@dataclass(frozen=True)
class WordLists:
    """Lowercase word lists for each abuse category and for second-person words."""

    insults: Sequence[str] = tuple(abuse_words.INSULTS)
    profanity: Sequence[str] = tuple(abuse_words.PROFANITY)
    threats: Sequence[str] = tuple(abuse_words.THREATS)
    second_person: Sequence[str] = tuple(abuse_words.SECOND_PERSON)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and stems associated with toxicity, learned from labelled data. Stems end in a hyphen."""

    terms: Sequence[str] = ()
    weights: Sequence[float] = ()

    def weigh(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, pa.array(self.terms, terms.type))
        return np.append(self.weights, 0.0)[numbers(indices, -1)]


@dataclass(frozen=True)
class WordIndex:
    """Dictionary-encoded words of ``texts``: ``distinct`` is the case-sensitive vocabulary and ``uses`` indexes it."""

    texts: TextBatch
    distinct: pa.Array
    uses: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        texts = TextBatch.of(column, end=b"\n")
        words = WordBatch.of(texts, _WORD_TABLE)
        encoded = words.spaced.to_arrow(pa.large_string()).dictionary_encode()
        distinct = pc.ascii_rtrim(encoded.dictionary, " .!")
        needs_trim = pc.invert(pc.utf8_is_alpha(distinct))
        trimmed = pc.replace_substring_regex(
            distinct.filter(needs_trim), _TRIM_PATTERN, ""
        )
        return cls(
            texts,
            pc.replace_with_mask(distinct, needs_trim, trimmed),
            encoded.indices.to_numpy(),
            words.offsets,
        )

    @cached_property
    def lowered(self) -> pa.Array:
        return pc.utf8_lower(self.distinct)

    @cached_property
    def stems(self) -> pa.Array:
        """The stem of each distinct word, or null if the word is no longer than ``STEM_LETTERS``."""
        stems = pc.utf8_replace_slice(self.lowered, STEM_LETTERS, 1 << 31, "-")
        return pc.if_else(
            pc.greater(pc.utf8_length(self.lowered), STEM_LETTERS), stems, None
        )

    def spread(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the words, then the stems, with their document frequencies. Stems are subject to ``STEM_SPACING``."""
        n_words = np.diff(self.offsets)
        for terms, spacing in ((self.lowered, np.inf), (self.stems, STEM_SPACING)):
            encoded = terms.dictionary_encode("encode")
            text_term_keys = arrays.owners(
                self.offsets
            ) << 32 | encoded.indices.to_numpy().take(self.uses)
            pairs, term_counts = np.unique(text_term_keys, return_counts=True)
            term_ids, n_texts = np.unique(
                pairs[term_counts * spacing >= n_words[pairs >> 32]] % (1 << 32),
                return_counts=True,
            )
            yield encoded.dictionary.take(term_ids), n_texts


def extract_features(
    column: pa.Array, lists: WordLists, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute the ``FEATURES`` of each text. All features are zero for a text with no words."""
    word_index = WordIndex.of(column)
    word_ids = word_index.uses
    offsets = word_index.offsets
    n_words = np.diff(word_index.offsets)

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_words, 1)

    def density(vocab_values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(vocab_values.astype(bool).take(word_ids))
        return per_word(
            np.bincount(
                arrays.sequence_index_of(positions, offsets),
                vocab_values[word_ids[positions]],
                len(n_words),
            )
        )

    is_obfuscated = _to_mask(
        pc.match_substring_regex(word_index.lowered, _OBFUSCATION_PATTERN)
    )
    normalised_words = [
        _normalise_spelling(word)
        for word in word_index.lowered.filter(is_obfuscated).to_pylist()
    ]
    is_insult, is_profanity, is_threat, is_second_person = (
        _is_listed(word_index.lowered, is_obfuscated, normalised_words, word_list)
        for word_list in (
            lists.insults,
            lists.profanity,
            lists.threats,
            lists.second_person,
        )
    )
    is_abuse = is_insult | is_profanity | is_threat
    word_weights = lexicon.weigh(word_index.lowered)
    stem_weights = lexicon.weigh(word_index.stems)
    weights = np.maximum(is_abuse, np.maximum(word_weights, stem_weights))
    is_all_caps = _to_mask(pc.utf8_is_upper(word_index.distinct)) & (
        numbers(pc.utf8_length(word_index.distinct)) > 2
    )
    mark_positions = word_index.texts.find(b"!?")
    return {
        "second_person_proximity": _second_person_proximity(
            is_abuse.take(word_ids), is_second_person.take(word_ids), offsets
        ),
        "lexicon_peak": _max_window_sums(weights.take(word_ids), offsets),
        "listed_peak": _max_window_sums(is_abuse.take(word_ids), offsets),
        "lexicon_density": density(weights),
        "insult_density": density(is_insult),
        "profanity_density": density(is_profanity),
        "threat_density": density(is_threat),
        "learned_word_density": density(word_weights),
        "learned_stem_density": density(stem_weights),
        "second_person_density": density(is_second_person),
        "capital_rate": density(
            _to_mask(pc.not_equal(word_index.distinct, word_index.lowered))
        ),
        "shouting_rate": density(is_all_caps),
        "exclamation_rate": per_word(word_index.texts.count(b"!")),
        "repeated_mark_rate": per_word(
            np.diff(
                np.searchsorted(
                    mark_positions[1:][np.diff(mark_positions) == 1],
                    word_index.texts.offsets,
                )
            )
        ),
        "obfuscation_rate": density(is_obfuscated),
        "disguised_abuse_density": density(is_obfuscated & is_abuse),
        "log_words": np.log1p(n_words),
    }


def _to_mask(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _is_listed(
    words: pa.Array,
    is_obfuscated: np.ndarray,
    normalised_words: list[str],
    word_list: Sequence[str],
) -> np.ndarray:
    """Return a mask of the words that match ``word_list``, either exactly or, if obfuscated, after normalisation."""
    censored_variants = (
        f"{word[:start]}*{word[end:]}"
        for word in word_list
        for start in (1, 2)
        for end in range(start + 1, len(word))
    )
    normalised_terms = set(map(_normalise_spelling, [*word_list, *censored_variants]))
    is_match = _to_mask(pc.is_in(words, pa.array(word_list, words.type)))
    is_match[is_obfuscated] |= np.array(
        [word in normalised_terms for word in normalised_words], bool
    )
    return is_match


def _normalise_spelling(word: str) -> str:
    """Replace homoglyphs with plain letters and collapse runs of the same character."""
    if not word.isascii():
        decomposed = unicodedata.normalize("NFKD", word).lower()
        word = "".join(
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
    return re.sub(r"(.)\1++", r"\1", word.translate(_HOMOGLYPHS))


def _max_window_sums(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum sum of word weights over a sliding window of ``PEAK_WINDOW_WORDS`` words."""
    hits = np.flatnonzero(weights)
    peaks = np.zeros(len(offsets) - 1)
    text_indices = arrays.sequence_index_of(hits, offsets)
    window_ends = np.searchsorted(
        hits, np.minimum(hits + PEAK_WINDOW_WORDS, offsets[text_indices + 1])
    )
    # Accumulate integer thousandths so that rounding errors from earlier texts cannot affect a text's sums.
    prefix_sums = arrays.lengths_to_offsets(
        np.rint(1000.0 * weights[hits]).astype(np.int64)
    )
    np.maximum.at(
        peaks, text_indices, (prefix_sums[window_ends] - prefix_sums[:-1]) / 1000
    )
    return peaks


def _second_person_proximity(
    is_abuse: np.ndarray, is_second_person: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the inverse of the minimum distance between an abusive and a second-person word, or 0 without both."""
    positions = np.flatnonzero(is_abuse | is_second_person)
    proximity = np.zeros(len(offsets) - 1)
    text_indices = arrays.sequence_index_of(positions, offsets)
    hit_is_abuse = is_abuse[positions]
    is_mixed_pair = (text_indices[1:] == text_indices[:-1]) & (
        hit_is_abuse[1:] != hit_is_abuse[:-1]
    )
    np.maximum.at(
        proximity,
        text_indices[1:][is_mixed_pair],
        1 / np.diff(positions)[is_mixed_pair],
    )
    return proximity
