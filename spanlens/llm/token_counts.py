"""Token counts per document field or section that sum to the document's total.

Tokenising each section separately would give a different total, because tokens can cross section boundaries. Instead,
each document is encoded once in full, and its token character spans are joined to its section intervals. Both sides are
sorted, so this is a merge join within each task and needs no shuffle.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_instr,
    struct,
    substring_index,
    when,
)

from spanlens.functions.sql import quoted
from spanlens.llm import arrays, tokens
from spanlens.llm.batches import Columns, numbers, pack_lists, unpack_lists
from spanlens.llm.corpus import annotate, select_text_rows, unnest_carried_columns
from spanlens.llm.texts import TextBatch

# How to assign a token that overlaps several sections: to the section containing its first character, its last
# character, or most of its characters (ties go to the earlier section).
AllocationRule = Literal["first", "last", "most"]

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNT_COLUMNS = ("section", "start", "end", "n_tokens", "n_crossing", "doc_tokens")
_SCHEMA = """
    counts array<struct<section: string, start: long, end: long, n_tokens: long, n_crossing: long, doc_tokens: long>>
"""


def count_by_section(
    documents_df: DataFrame,
    tokenizer: str,
    rule: AllocationRule = "most",
    carry_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document ``section``, with its ``start``, ``end``, ``n_tokens`` and the total ``doc_tokens``.

    ``documents_df`` must have a ``sections`` column: an array of (name, start, end) structs, with zero-based code point
    offsets. ``n_crossing`` counts the tokens that cross a section boundary and were assigned to it by ``rule``.

    Sections are clipped to the text, and a null start or end defaults to the start or end of the text. Overlapping text
    belongs to the section that starts first; sections left empty are dropped. Text outside all sections produces rows
    with a null name, and a null or empty text produces one such row with zero tokens. Input rows are not deduplicated.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"the rule must be one of {get_args(AllocationRule)}")
    text_df = select_text_rows(
        documents_df, carry_columns, sections=f"cast(sections AS {_SECTIONS_TYPE})"
    )
    count_fn = partial(_count_batch, tokenizer=tokenizer, rule=rule)
    counts_df = annotate(text_df, count_fn, _SCHEMA, ["text", "sections"], wrapped=True)
    return unnest_carried_columns(
        counts_df.selectExpr("*", "inline(counts)"), _COUNT_COLUMNS
    )


def with_prose_sections(documents_df: DataFrame) -> DataFrame:
    """Add a ``sections`` column that splits prose into ``lead`` (first sentence), ``body`` and ``footer`` (last line).

    Any existing ``sections`` column is replaced.
    """
    length = F.length("text")
    sentence_end = regexp_instr("text", lit(r"[.!?]\s|.\n"))
    lead_end = when(sentence_end > 0, sentence_end + 1).otherwise(length)
    last_line_length = F.length(substring_index("text", "\n", -1))
    body_end = when(last_line_length < length, length - last_line_length).otherwise(
        length
    )
    sections = (
        _section_struct("lead", lit(0), lead_end),
        _section_struct("body", lead_end, body_end),
        _section_struct("footer", body_end, length),
    )
    return documents_df.withColumn("sections", array(*sections))


def with_field_sections(
    records_df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into a ``text`` column and add a ``sections`` column with one section per field.

    Null fields are treated as empty strings. Any existing ``text`` and ``sections`` columns are replaced.
    """
    values = [coalesce(col(quoted(field)).cast("string"), lit("")) for field in fields]
    starts = accumulate(
        (F.length(value) + len(separator) for value in values), initial=lit(0)
    )
    sections = [
        _section_struct(field, start, start + F.length(value))
        for field, value, start in zip(fields, values, starts)
    ]
    return records_df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*sections)}
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(
        lit(name).alias("name"),
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
    )


def _count_batch(
    batch: pa.RecordBatch, tokenizer: str, rule: AllocationRule
) -> Columns:
    texts = TextBatch.of(batch["text"])
    encoded = tokens.encode_with_spans(tokenizer, texts)
    text_offsets = texts.characters_before(texts.offsets)
    text_indices, names, bounds = _build_section_intervals(
        batch["sections"], text_offsets
    )

    # Treat a zero-width token as covering the next character, or the last character if it is at the end of its text.
    starts = np.minimum(
        encoded.spans[:, 0], np.repeat(text_offsets[1:] - 1, np.diff(encoded.offsets))
    )
    ends = np.maximum(encoded.spans[:, 1], starts + 1)
    interval_indices = arrays.sequence_index_of(starts, bounds)
    crossing_tokens = np.flatnonzero(ends > bounds[interval_indices + 1])
    interval_indices[crossing_tokens] = _assign_tokens(
        starts[crossing_tokens], ends[crossing_tokens], bounds, rule
    )
    counts = pack_lists(
        np.searchsorted(text_indices, np.arange(len(text_offsets))),
        section=names,
        start=bounds[:-1] - text_offsets[text_indices],
        end=bounds[1:] - text_offsets[text_indices],
        n_tokens=np.bincount(interval_indices, minlength=len(text_indices)),
        n_crossing=np.bincount(
            interval_indices[crossing_tokens], minlength=len(text_indices)
        ),
        doc_tokens=np.diff(encoded.offsets)[text_indices],
    )
    return {"counts": counts}


def _build_section_intervals(
    column: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Convert sections to intervals without gaps or overlaps, and return their text indices, names and bounds."""
    sections, offsets = unpack_lists(column)
    text_indices = arrays.owners(offsets)
    n_texts = len(offsets) - 1
    lengths = np.diff(text_offsets)[text_indices]
    starts = (
        np.clip(numbers(sections.field("start")), 0, lengths)
        + text_offsets[text_indices]
    )
    ends = (
        np.clip(numbers(sections.field("end"), int(text_offsets[-1])), 0, lengths)
        + text_offsets[text_indices]
    )

    order = np.flatnonzero(ends > starts)
    order = order[np.argsort(starts[order], kind="stable")]
    running_max_end = np.maximum.accumulate(np.append(0, ends[order]))
    is_nonempty = ends[order] > running_max_end[:-1]
    starts = np.maximum(starts[order], running_max_end[:-1])[is_nonempty]
    order = order[is_nonempty]

    # Fill gaps with an unnamed interval at each text start or section end where no section starts.
    gap_starts = np.setdiff1d(
        np.append(text_offsets, ends[order]), np.append(starts, text_offsets[-1])
    )
    empty_texts = np.flatnonzero(text_offsets[:n_texts] == text_offsets[1:])
    text_indices = np.append(
        arrays.sequence_index_of(np.append(starts, gap_starts), text_offsets),
        empty_texts,
    )
    starts = np.concatenate([starts, gap_starts, text_offsets[empty_texts]])
    section_names = sections.field("name").take(order)
    names = pa.concat_arrays(
        [section_names, pa.nulls(len(starts) - len(section_names), section_names.type)]
    )
    order = np.lexsort((starts, text_indices))
    return (
        text_indices[order],
        names.take(order),
        np.append(starts[order], text_offsets[-1]),
    )


def _assign_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AllocationRule
) -> np.ndarray:
    """Return the interval index for each token, selected by ``rule`` from the intervals it overlaps."""
    first_idx = arrays.sequence_index_of(starts, bounds)
    last_idx = arrays.sequence_index_of(ends - 1, bounds)
    if rule != "most":
        return first_idx if rule == "first" else last_idx
    offsets = arrays.lengths_to_offsets(last_idx - first_idx + 1)
    token_idx = arrays.owners(offsets)
    interval_idx = arrays.concat_ranges(first_idx, np.diff(offsets))
    overlap = np.minimum(ends[token_idx], bounds[interval_idx + 1]) - np.maximum(
        starts[token_idx], bounds[interval_idx]
    )
    return interval_idx[np.lexsort((interval_idx, -overlap, token_idx))[offsets[:-1]]]
