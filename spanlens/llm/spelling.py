"""Group spelling variants in a corpus: rare words at edit distance 1 from a much more frequent word.

Neighbouring words are found by composing the vocabulary's minimal acceptor with a one-edit transducer and then with the
acceptor again. The vocabulary grows with the corpus, so no task holds all of it. Instead, each *partition* has its own
initial state, from which a task enumerates the accepted pairs.

A partition holds the words of length ``length`` or ``length - 1`` that share a prefix (``head``) and a suffix
(``tail``), and is responsible for the pairs whose first difference lies between the two. A single edit leaves one half
of that middle section unchanged, so a partition can be split by extending either the prefix with the first half or the
suffix with the second. Splitting neither loses nor duplicates pairs, and repeats until the partitions are small,
however many words share a prefix or suffix.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from spanlens.cluster import get_shuffle_partitions
from spanlens.functions.sql import columns, quoted
from spanlens.llm import arrays
from spanlens.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    numbers,
    align_batches_to_groups,
)
from spanlens.llm.corpus import settle
from spanlens.llm.finite_state import Acceptor, find_one_edit_pairs
from spanlens.operators.chains import follow_chains
from spanlens.operators.joins import lookup_join, union_all

# ASCII and Latin-1 letters, as the body of a regex character class.
LETTERS = r"A-Za-zÀ-ÿ"

# A partition is split while its word count, or the number of letters between head and tail, exceeds these limits.
PARTITION_WORDS = 20_000
PARTITION_LETTERS = 1_024

_PARTITION_KEYS = ("length", "head", "tail")
_MIDDLE_LENGTH_SQL = "(length - char_length(head) - char_length(tail))"
_PAIRS_SCHEMA = "word string, n long, other string, other_n long, position int"


def words(
    documents: DataFrame,
    min_length: int = 7,
    letters: str = LETTERS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize texts into one row per ``word``: a maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate rows each contribute their words.
    """
    tokens = regexp_extract_all(
        col("text").cast("string"), lit(f"[{letters}]{{{min_length:d},}}+"), 0
    )
    carried_columns = [quoted(name) for name in carry if name.lower() != "word"]
    # translate() is slow, so apply it only to the few words that contain uppercase letters.
    lowercased = when(
        col("word").rlike("[A-Z]"), translate("word", ascii_uppercase, ascii_lowercase)
    )
    return documents.select(*carried_columns, explode(tokens).alias("word")).withColumn(
        "word", coalesce(lowercased, "word")
    )


def build_vocabulary(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each non-null ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``."""
    long_words = occurrences.filter(char_length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(*columns(n="count(*)"))
        .filter(col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, least_ratio: float = 10) -> DataFrame:
    """Return each vocabulary ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and its form's count, ``form_n``.

    ``n_near`` counts the word's neighbours: words that differ by one inserted, deleted or substituted code point. The
    most frequent neighbour is its preferred spelling, ``form``, if it occurs at least ``least_ratio`` times as often;
    otherwise ``form`` is null. Ties are broken by code-point order. Following ``form`` transitively gives ``root``,
    which is the word itself if it has no form. An empty vocabulary gives an empty result.
    """
    if least_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or they could be each other's"
        )
    vocabulary = settle(vocabulary.select("word", col("n").cast("long")))
    symmetric_pairs = find_near_pairs(vocabulary).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbour_aggs = columns(
        n_near="count(*)", best="min(struct(-near_n, near, near_n))"
    )
    is_variant = f"best.near_n >= {least_ratio} * n"
    with_forms = settle(
        vocabulary.join(
            symmetric_pairs.groupBy("word").agg(*neighbour_aggs).hint("merge"),
            "word",
            "left",
        ).select(
            "word",
            "n",
            *columns(
                form=f"if({is_variant}, best.near, NULL)",
                form_n=f"if({is_variant}, best.near_n, NULL)",
            ),
            *columns(n_near="coalesce(n_near, 0)"),
        )
    )
    chains = follow_chains(
        with_forms.select("*", *columns(node="word", next="form", trail="array(word)"))
    )
    return chains.selectExpr(
        "word", "form", "element_at(trail, -1) AS root", "n", "n_near", "form_n"
    )


def find_near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each pair at edit distance 1 in a materialized vocabulary once, as ``word``, ``other`` and their counts.

    A word's neighbour count is bounded by its positions times the alphabet size, so the number of pairs grows linearly
    with the vocabulary.
    """
    middle = "substr(word, char_length(head) + 1, char_length(word) - char_length(head) - char_length(tail))"
    members = _partition_words(vocabulary).select(
        "*", xxhash64(*_PARTITION_KEYS).alias("key"), *columns(middle=middle)
    )
    partitioned = members.repartition(
        get_shuffle_partitions(vocabulary.sparkSession), "key"
    )
    pairs = map_partitions(
        partitioned.sortWithinPartitions("key", *_PARTITION_KEYS, "middle"),
        _find_pairs_with_automaton,
        _PAIRS_SCHEMA,
    )
    # Deletions within a run of equal letters give the same pair, possibly in several partitions. Keep only the last.
    is_first_difference = "substr(word, position, 1) != substr(other, position, 1)"
    return pairs.filter(is_first_difference).drop("position")


def _partition_words(vocabulary: DataFrame) -> DataFrame:
    """Assign words to their partitions, pruning partitions that cannot contain the first difference of any pair."""
    initial_keys = columns(
        length="explode(array(char_length(word), char_length(word) + 1))",
        head="''",
        tail="''",
    )
    members = vocabulary.select("word", "n", *initial_keys)
    finished = []
    prefix_hash = "xxhash64(left(word, length - char_length(tail)))"
    is_large = f"{_MIDDLE_LENGTH_SQL} > {PARTITION_LETTERS} OR {_MIDDLE_LENGTH_SQL} > 1 AND count(*) > {PARTITION_WORDS}"
    partition_flags = columns(
        is_large=is_large, can_differ=f"min({prefix_hash}) != max({prefix_hash})"
    )
    while True:
        bisected = _bisect_partitions(members)
        partitions = (
            bisected.groupBy(*_PARTITION_KEYS)
            .agg(*partition_flags)
            .filter("can_differ")
            .drop("can_differ")
        )
        flagged = settle(
            lookup_join(bisected, partitions.hint("merge"), _PARTITION_KEYS)
        )
        finished.append(flagged.filter("NOT is_large").drop("is_large"))
        if (members := flagged.filter("is_large")).isEmpty():
            return union_all(*finished)


def _bisect_partitions(members: DataFrame) -> DataFrame:
    extended_head = f"left(word, char_length(head) + {_MIDDLE_LENGTH_SQL} div 2)"
    extended_tail = f"right(word, char_length(tail) + {_MIDDLE_LENGTH_SQL} - {_MIDDLE_LENGTH_SQL} div 2)"
    split_expr = f"stack(2, {extended_head}, tail, true, head, {extended_tail}, {_MIDDLE_LENGTH_SQL} > 1) AS (head, tail, has_room)"
    return (
        members.selectExpr("word", "n", "length", split_expr)
        .filter("has_room")
        .drop("has_room")
    )


def _find_pairs_with_automaton(batches: Batches) -> Iterator[Columns]:
    """Yield each partition's one-edit pairs. Partitions in a batch share one acceptor, reusing common suffix states."""
    for batch in align_batches_to_groups(batches, "key"):
        key_codes = [
            batch[name].dictionary_encode().indices.to_numpy()
            for name in _PARTITION_KEYS
        ]
        partition_starts = np.flatnonzero(arrays.run_start_mask(*key_codes))
        pairs = find_one_edit_pairs(
            Acceptor.of(
                *_to_code_points(batch["middle"]),
                np.append(partition_starts, batch.num_rows),
            )
        )
        word_rows = partition_starts[pairs.lists] + pairs.upper
        other_rows = partition_starts[pairs.lists] + pairs.lower
        # Skip pairs of two shorter words, which are handled by a partition of their own length.
        is_full_length = (
            numbers(pc.utf8_length(batch["word"])) == numbers(batch["length"])
        )[word_rows]
        word_rows = word_rows[is_full_length]
        other_rows = other_rows[is_full_length]
        yield {
            "word": batch["word"].take(word_rows),
            "n": batch["n"].take(word_rows),
            "other": batch["word"].take(other_rows),
            "other_n": batch["n"].take(other_rows),
            "position": numbers(pc.utf8_length(batch["head"]))[word_rows]
            + pairs.position[is_full_length]
            + 1,
        }


def _to_code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        "".join(column.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    return code_points, arrays.lengths_to_offsets(numbers(pc.utf8_length(column)))
