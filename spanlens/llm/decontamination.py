"""Detect benchmark contamination in documents, using a single Aho-Corasick automaton over all benchmark items.

Texts are normalised into words: runs of digits, lowercased letters A-Z and non-ASCII characters. Matching therefore
ignores ASCII case, punctuation and line breaks. The automaton scans each normalised text once, and matches are mapped
back to character offsets in the original. The corpus is read once and never shuffled, regardless of benchmark size,
and the benchmark is never collected to the driver.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, octet_length

from spanlens.functions.sql import quoted
from spanlens.llm import arrays
from spanlens.llm.aho_corasick import Automaton
from spanlens.llm.batches import BATCH_BYTES, Columns, pack_lists, unpack_lists
from spanlens.llm.corpus import annotate, select_text_rows
from spanlens.llm.texts import TextBatch, WordBatch, build_byte_table

_WORD_TABLE = build_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_LEAK_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``n_words``, leaked word count ``n_hit``, leaked ``spans`` and matched ``item_ids``.

    ``benchmark`` has an ``item_id`` and text ``fields``, such as a question and an answer. A word is leaked if it is
    part of a match with ``window`` consecutive words of a field, or with the whole of a shorter field. A span is a
    maximal run of leaked words, with ``start`` and ``end`` in code points of the original text. ``item_ids`` is a
    sorted array of distinct strings.

    Null texts have no words, in documents and benchmark alike. Items with a null id still match but are omitted from
    ``item_ids``. Each row is evaluated independently. Word n-grams are compared by their 64-bit hashes.
    """
    return scan_for_leaks(
        documents, compile_benchmark(benchmark, fields, window), carry
    )


def compile_benchmark(
    benchmark: DataFrame, fields: Sequence[str] = ("text",), window: int = 10
) -> Automaton:
    """Build the automaton for a benchmark, so that ``scan_for_leaks`` can reuse it across corpora."""
    texts = array(
        *[col(quoted(field)).cast("string").cast("binary") for field in fields]
    )
    items = benchmark.select(
        col("item_id").cast("string").alias("label"), explode(texts).alias("text")
    )
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    return Automaton.of(
        items.repartition(n_bytes // BATCH_BYTES + 1, "label", "text").distinct(),
        window,
        _WORD_TABLE,
    )


def scan_for_leaks(
    documents: DataFrame, automaton: Automaton, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the same result as ``find_leaks``, using a precompiled benchmark."""
    return annotate(
        select_text_rows(documents, carry),
        partial(_scan, automaton=automaton),
        _LEAK_SCHEMA,
    )


def _scan(batch: pa.RecordBatch, automaton: Automaton) -> Columns:
    texts = TextBatch.of(batch["text"], end=b"\n")
    words = WordBatch.of(texts, _WORD_TABLE)
    matches = automaton.matches(words)
    match_text_indices = arrays.sequence_index_of(matches.firsts, words.offsets)

    # Pad each text with one extra word position so that spans from adjacent texts are not merged.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    span_starts, span_ends = arrays.merge_spans(
        matches.firsts + match_text_indices, matches.ends + match_text_indices
    )
    text_indices = arrays.sequence_index_of(span_starts, padded_offsets)
    span_offsets = np.searchsorted(span_starts, padded_offsets)
    start_bytes = words.origins[span_starts - text_indices]
    last_words = span_ends - text_indices - 1
    end_bytes = (
        words.origins[last_words]
        + words.spaced.offsets[last_words + 1]
        - words.spaced.offsets[last_words]
        - 1
    )
    text_start, start, end = texts.characters_before(
        np.stack([texts.offsets[text_indices], start_bytes, end_bytes])
    )
    spans = pack_lists(
        span_offsets,
        first_word=span_starts - padded_offsets[text_indices],
        end_word=span_ends - padded_offsets[text_indices],
        start=start - text_start,
        end=end - text_start,
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": arrays.sums(span_ends - span_starts, span_offsets),
        "spans": spans,
        "item_ids": _matched_items_by_text(
            automaton, matches.keys, match_text_indices, len(texts)
        ),
    }


def _matched_items_by_text(
    automaton: Automaton, keys: np.ndarray, match_text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return the sorted distinct labels of the patterns each text matches. Matches are deduplicated per text."""
    keys, pattern_indices = np.unique(keys, return_inverse=True)
    match_text_indices, pattern_indices = np.divmod(
        np.unique(match_text_indices << 32 | pattern_indices), 1 << 32
    )
    labels, offsets = unpack_lists(automaton.labels(keys))
    unique_labels = labels.unique().sort()
    label_counts = np.diff(offsets)[pattern_indices]
    label_indices = pc.index_in(labels, unique_labels).to_numpy()[
        arrays.concat_ranges(offsets[pattern_indices], label_counts)
    ]
    text_indices, label_indices = np.divmod(
        np.unique(np.repeat(match_text_indices, label_counts) << 32 | label_indices),
        1 << 32,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)),
        unique_labels.take(label_indices),
    )
