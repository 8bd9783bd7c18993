"""Interpolated Kneser-Ney character models for multiple languages, counted with Spark and stored in sorted arrays.

Text is normalised to lower-case words of letters, each followed by a space. A model predicts each character from the
preceding ones. It uses the character's discounted count in that context, and backs off to the next shorter context with
the discounted mass. Lower orders use continuation counts (distinct preceding characters) instead of frequencies.

No n-grams are pruned. The arrays are built by Spark and memory-mapped by the executors, so their size is not limited by
driver memory or broadcast size, and texts are scored without a shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit

from spanlens.functions.sql import columns
from spanlens.llm import arrays
from spanlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    numbers,
    split_batches_by_size,
)
from spanlens.llm.corpus import settle
from spanlens.llm.hash_arrays import HashArrays

# More labels than this are treated as an input error. Bounds the per-language statistics collected to the driver.
MAX_LANGUAGES = 2_000

_SPACE = ord(" ")
# The shortest context backs off to a uniform distribution over the approximate number of Unicode letters.
_N_LETTERS = 140_000
_DEFAULT_DISCOUNT = 0.75
_CONTEXT_EXPR = "left(ngram, length(ngram) - 1)"


class _ModelEntries(NamedTuple):
    """Sparse lookup results for ``size`` strings: the string index, language and value of each entry."""

    size: int
    places: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    def of(self, language: int, default: float) -> np.ndarray:
        values = np.full(self.size, default)
        matches = np.flatnonzero(self.languages == language)
        values[self.places.take(matches)] = self.values.take(matches)
        return values


class _NgramLevel(NamedTuple):
    """Distinct n-grams of one length: their probabilities, context backoff weights, and context and suffix indices."""

    own: _ModelEntries
    handed: _ModelEntries
    contexts: np.ndarray
    endings: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """One model for each of the ``languages``, with a total of ``n_ngrams`` n-grams of up to ``order`` characters.

    ``entries`` is keyed by string hash plus language index. It holds the string's discounted probability as an n-gram
    of that language (``own``) and its backoff weight as a context (``handed``).
    """

    order: int
    languages: tuple[str, ...]
    n_ngrams: int
    entries: HashArrays

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character, with one column per language, and its character count."""
        ngrams, ngram_ids, offsets = _extract_ngrams(texts, self.order)
        levels = list(self._levels(ngrams))
        bits = np.zeros((len(texts), len(self.languages)))
        for language in range(len(self.languages)):
            probabilities = np.array([1 / _N_LETTERS])
            for level in reversed(levels):
                discounted = level.own.of(language, 0.0)
                backoff = level.handed.of(language, 1.0)
                probabilities = discounted + backoff.take(
                    level.contexts
                ) * probabilities.take(level.endings)
            bits[:, language] = arrays.sums(
                (-np.log2(probabilities)).take(ngram_ids), offsets, np.float64
            )
        return bits / np.maximum(np.diff(offsets), 1)[:, None], np.diff(offsets)

    def _levels(self, ngrams: np.ndarray) -> Iterator[_NgramLevel]:
        """Yield levels from the highest order to unigrams. One lookup covers a string's occurrences and languages."""

        def look_up(strings: np.ndarray, column: str) -> _ModelEntries:
            return _ModelEntries(
                len(strings),
                *self.entries.following(
                    _to_lookup_keys(strings), len(self.languages), column
                ),
            )

        while self.languages and ngrams.shape[1]:
            (contexts, context_ids), (suffixes, suffix_ids) = _deduplicate_rows(
                ngrams[:, :-1]
            ), _deduplicate_rows(ngrams[:, 1:])
            yield _NgramLevel(
                look_up(ngrams, "own"),
                look_up(contexts, "handed"),
                context_ids,
                suffix_ids,
            )
            ngrams = suffixes


def count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count the occurrences ``n`` of each ``ngram`` of ``order`` characters in ``text``, per ``lang`` and ``fold``."""
    schema = "lang string, fold int, ngram string, n long"
    partial_counts_df = map_partitions(
        labelled_df.select("lang", "fold", "text"),
        partial(_count_partition_ngrams, order=order),
        schema,
    )
    return partial_counts_df.groupBy("lang", "fold", "ngram").agg(F.sum("n").alias("n"))


def fit(counts_df: DataFrame, order: int) -> LanguageModels:
    """Fit the models on the output of ``count_ngrams``, summed over all folds."""
    ngrams_df = settle(
        _with_lower_order_ngrams(
            counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), order
        )
    )
    aggregates = columns(
        n_ngrams="count(*)", once="count_if(n = 1)", twice="count_if(n = 2)"
    )
    levels = (
        ngrams_df.groupBy("lang", F.length("ngram"))
        .agg(*aggregates)
        .limit(order * MAX_LANGUAGES + 1)
        .collect()
    )
    if len(levels) > order * MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    levels.sort()
    languages = [level.lang for level in levels[::order]]
    n_ngrams = sum(level.n_ngrams for level in levels)

    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    discounts = lit(
        [_estimate_discount(level.once, level.twice) for level in levels]
    ).cast("array<double>")
    # A context has at most one n-gram per letter, so the window partitions are bounded in size.
    context_window = Window.partitionBy("language", expr(_CONTEXT_EXPR))
    context_stats_df = ngrams_df.select(
        language_index.alias("language"), "ngram", "n"
    ).select(
        "*",
        discounts[order * col("language") + F.length("ngram") - 1].alias("discount"),
        F.sum("n").over(context_window).alias("total"),
        count("*").over(context_window).alias("n_followers"),
    )
    stack_expr = f"stack(2, ngram, (n - discount) / total, 1D, {_CONTEXT_EXPR}, 0D, n_followers * discount / total)"
    weights_df = context_stats_df.selectExpr(
        "language", f"{stack_expr} AS (text, own, handed)"
    )
    hashed_df = map_batches(
        weights_df, _with_hash_keys, "key long, own double, handed double"
    )
    entries_df = hashed_df.groupBy("key").agg(
        *columns(own="float(max(own))", handed="float(min(handed))")
    )
    return LanguageModels(
        order, tuple(languages), n_ngrams, HashArrays.write(entries_df, n_ngrams)
    )


def _with_lower_order_ngrams(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Add n-gram suffixes with their continuation counts: the number of distinct one-character left extensions."""
    suffixes_df = ngrams_df.selectExpr(
        "lang",
        f"explode(transform(sequence(1, {order}), k -> right(ngram, k))) AS ending",
    )
    lower_order_df = (
        suffixes_df.filter("length(ending) > 1")
        .distinct()
        .selectExpr("lang", "substring(ending, 2) AS ngram")
    )
    return ngrams_df.unionByName(
        lower_order_df.groupBy("lang", "ngram").agg(*columns(n="count(*)"))
    )


def _estimate_discount(n1: int, n2: int) -> float:
    """Return the standard discount estimate from the number of n-grams seen once (``n1``) and twice (``n2``)."""
    return n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT


def _with_hash_keys(batch: pa.RecordBatch) -> Columns:
    lengths = numbers(pc.utf8_length(batch["text"]))
    code_points = _to_code_points("".join(batch["text"].to_pylist()))
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    keys = numbers(batch["language"]).astype(np.int64)
    for length in np.unique(lengths):
        keys[lengths == length] += _to_lookup_keys(
            code_points[starts[lengths == length, None] + np.arange(length)]
        )
    return {"key": keys, "own": batch["own"], "handed": batch["handed"]}


def _count_partition_ngrams(batches: Batches, order: int) -> Iterator[Columns]:
    for batch in batches:
        for group_key in (
            pa.table(batch).group_by(["lang", "fold"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group_key.items())
            )
            for chunk in split_batches_by_size([batch.filter(in_group)]):
                ngrams, ngram_ids, _ = _extract_ngrams(chunk["text"], order)
                yield {
                    **{
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group_key.items()
                    },
                    "ngram": ngrams.view(f"<U{order}").ravel(),
                    "n": np.bincount(ngram_ids, minlength=len(ngrams)),
                }


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, the index of the one ending at each character, and text offsets."""
    strings = [(text or b"").decode(errors="replace") for text in texts.to_pylist()]
    strings = [
        f"{string} " if any(map(str.isalpha, string)) else "" for string in strings
    ]
    code_points = _case_folding_table().take(_to_code_points("".join(strings)))
    is_space = code_points == _SPACE
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    offsets = arrays.lengths_to_offsets(list(map(len, strings)))
    offsets -= np.searchsorted(extra_spaces, offsets)

    # Left-pad each text with spaces to give its first characters a context.
    padded = np.insert(
        np.delete(code_points, extra_spaces), np.repeat(offsets, order - 1), _SPACE
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(padded, np.uint32(_SPACE)), order
    )
    starts = arrays.concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(len(strings)), np.diff(offsets)
    )
    return *_deduplicate_rows(windows, starts), offsets


def _deduplicate_rows(
    rows: np.ndarray, indices: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows among those at ``indices`` (all by default), and each selected row's inverse index."""
    indices = np.arange(len(rows)) if indices is None else indices
    encoded = pa.array(_hash_rows(rows)[indices]).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = indices
    return rows[unique_indices], inverse


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of code points. The seed is one, so that rows of different lengths hash differently."""
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= 0x9E3779B97F4A7C15
        hashes += column
    return hashes


def _to_lookup_keys(rows: np.ndarray) -> np.ndarray:
    """Hash the rows and mix the bits, so that similar rows get distant keys with room to add a language index."""
    hashes = _hash_rows(rows)
    return ((hashes ^ hashes >> 32) * 0xD6E8FEB86659FD93).view(np.int64)


@cache
def _case_folding_table() -> np.ndarray:
    """Map each code point to its lower case if it is a letter or a mark, and to a space otherwise."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(folded, "<u4")
