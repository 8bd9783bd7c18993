"""Pack documents into fixed-length training sequences that each match a target mixture of sources.

Every source, however small, has a queue of shuffled documents with its own deficit counter. Cumulative sums give each
document its token offset in the queue, and ``MixtureSchedule`` maps those offsets to windows. Each task therefore
splits its own documents, and the result does not depend on how the corpus is partitioned. Texts are tokenised once and
their ids are shuffled once. Sources are never collected to the driver, so there can be as many sources as documents.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from spanlens.functions.sql import columns, sums
from spanlens.llm import arrays, tokens
from spanlens.llm.batches import Columns, map_partitions, numbers, split_batches_by_size
from spanlens.llm.corpus import annotate, select_text_rows
from spanlens.llm.mixture import TreePaths, MixtureSchedule
from spanlens.llm.texts import TextBatch
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import rank_table
from spanlens.operators.skew import slice_count
from spanlens.workspace import materialise

# Smaller than the text batch size: in the worst case every id becomes a piece with its own copy of the tree path.
_SPLIT_BATCH_BYTES = 256 << 10

# Non-null key for a source's queue.
_QUEUE_KEY_SQL = "coalesce(concat('=', source), '')"

_PIECES_SCHEMA = """
    doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""


def pack(
    documents: DataFrame,
    tokenizer: str,
    window: int = 4096,
    end_id: int = 2,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
    windows_per_round: int = 1,
) -> DataFrame:
    """Split documents into pieces and assign them to sequences of ``window`` tokens. Requires a ``source`` column.

    A piece holds ``length`` of its document's ``doc_tokens``, beginning at ``start``, and is placed at ``offset`` in
    ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers. Only the last sequence can be short.

    ``shares`` maps sources to their fraction of each window; unlisted sources split the remainder in proportion to
    their size. Every token is packed exactly once, so an overweighted source is exhausted early and the others then
    take over its share. Without ``shares``, every window matches the source distribution of the corpus.

    Each queue is visited once per *round*, which fills one window by default. With thousands of sources, this yields
    pieces of only a few tokens. Raising ``windows_per_round`` lengthens the pieces by that factor, and the mixture then
    holds per round rather than per window.

    ``end_id`` is appended to every row, so it is the only token of a null or empty text. Duplicate rows and rows with a
    null id are packed normally, and a null source is treated as a source of its own.
    """
    shares = shares or {}
    if min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must not be negative, nor add up to more than one")
    text_df = select_text_rows(documents, source="string(source)")
    tokenise = partial(_tokenise_batch, tokenizer=tokenizer, end_id=end_id)
    schema = "doc_id long, text_hash long, source string, doc_tokens long, ids binary"
    encoded_df = materialise(annotate(text_df, tokenise, schema, text_df.columns))

    # Slice each queue into equal ranges of the ``turn`` hash, so that a skewed source is not summed in a single task.
    queued_df = encoded_df.select(
        "*",
        *columns(queue=_QUEUE_KEY_SQL, turn=f"xxhash64({seed:d}, doc_id, text_hash)"),
    ).withColumn(
        "slice",
        expr(
            f"shiftright(shiftright(turn, 32) * {slice_count(documents.sparkSession)}, 32)"
        ),
    )
    slices_df = materialise(
        queued_df.groupBy("queue", "slice").agg(*sums("doc_tokens"))
    )
    queue_shares = {
        "" if source is None else f"={source}": share
        for source, share in shares.items()
    }
    paths_df, schedule = _plan_queues(
        slices_df.groupBy("queue").agg(*columns(n_tokens="sum(doc_tokens)")),
        queue_shares,
    )

    split_batch = partial(
        _split_into_pieces,
        schedule=schedule,
        window=window,
        round_tokens=window * windows_per_round,
    )
    offsets_df = _assign_queue_offsets(
        queued_df, lookup_join(slices_df, paths_df, ["queue"])
    )
    return map_partitions(
        offsets_df,
        lambda batches: map(
            split_batch, split_batches_by_size(batches, "ids", _SPLIT_BATCH_BYTES)
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``n_tokens``, ``ids`` and piece ``offsets``.

    A short sequence is zero-padded to ``window``, unless its length is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids_sql = "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids))"
    padded_length_sql = f"if(bit_count(n_tokens) = 1, int(n_tokens), {window:d})"
    return grouped_df.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({ids_sql}, 4 * {padded_length_sql}, x'00') AS ids",
        "pieces.offset AS offsets",
    )


def _tokenise_batch(batch: pa.RecordBatch, tokenizer: str, end_id: int) -> Columns:
    """Tokenise a batch of texts. Ids are stored and shuffled as two bytes each if the vocabulary is small enough."""
    encoded = (
        tokens.encoder(tokenizer)
        .encode(TextBatch.of(batch["text"]))
        .closed_with(end_id)
    )
    return {
        **{name: batch[name] for name in ("doc_id", "text_hash", "source")},
        "doc_tokens": np.diff(encoded.offsets),
        "ids": TextBatch(
            encoded.ids.view(np.uint8), encoded.ids.itemsize * encoded.offsets
        ).to_arrow(),
    }


def _plan_queues(
    sizes_df: DataFrame, shares: Mapping[str, float]
) -> tuple[DataFrame, MixtureSchedule]:
    """Return each ``queue`` with its ``group`` and its tree path in that group (``forks``), plus the group schedule.

    A queue with an explicit share gets its own group. All other queues form the last group.
    """
    has_share = col("queue").isin(*shares)
    totals = dict(
        sizes_df.groupBy(when(has_share, col("queue"))).sum("n_tokens").collect()
    )
    weighted_queues = sorted(totals.keys() - {None})
    weights = [shares[queue] for queue in weighted_queues]
    schedule = MixtureSchedule(
        [*map(totals.get, weighted_queues), totals.get(None, 0)],
        [*weights, max(round(1 - sum(weights), 12), 0)],
    )

    position = array_position(lit(weighted_queues).cast("array<string>"), col("queue"))
    groups_df = sizes_df.select(
        "queue",
        when(has_share, position - 1).otherwise(len(weighted_queues)).alias("group"),
    )
    return (
        groups_df.join(
            _build_queue_paths(sizes_df.filter(~has_share)), "queue", "left"
        ),
        schedule,
    )


def _build_queue_paths(sizes_df: DataFrame) -> DataFrame:
    """Return the root-to-leaf path (``forks``) of each ``queue`` in a balanced binary tree.

    The bits of the leaf index select the branch at each level.
    """
    leaves_df = rank_table(sizes_df, ["queue"]).selectExpr(
        "queue", "n_tokens", "position - 1 AS leaf"
    )
    root_level = max((leaves_df.count() - 1).bit_length() - 1, 0)
    ancestors_df = leaves_df.selectExpr(
        "*", f"explode(sequence(0, {root_level})) AS level"
    ).select(
        "*",
        *columns(
            fork="shiftright(leaf, level + 1)", is_second="bit_get(leaf, level) = 1"
        ),
    )
    subtree_sums = columns(
        first="sum(if(is_second, 0, n_tokens))", total="sum(n_tokens)"
    )
    weighted_df = lookup_join(
        ancestors_df,
        ancestors_df.groupBy("level", "fork").agg(*subtree_sums),
        ["level", "fork"],
    )
    path_sql = "sort_array(collect_list(struct(level, first, total, is_second)), false)"
    return weighted_df.groupBy("queue").agg(*columns(forks=path_sql))


def _assign_queue_offsets(queued_df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Add each document's queue path and its token offset in that queue (``place``), ordered by ``turn``."""

    def sum_preceding_tokens(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("doc_tokens").over(preceding_rows), lit(0))

    slice_starts_df = slices_df.withColumn(
        "slice_start", sum_preceding_tokens(["queue"], ["slice"])
    ).drop("doc_tokens")
    queue_offset = col("slice_start") + sum_preceding_tokens(
        ["queue", "slice"], ["turn", "doc_id", "text_hash"]
    )
    joined_df = queued_df.join(slice_starts_df.hint("shuffle_hash"), ["queue", "slice"])
    return joined_df.select(
        "doc_id",
        "source",
        "doc_tokens",
        "ids",
        "group",
        "forks",
        queue_offset.alias("place"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: MixtureSchedule, window: int, round_tokens: int
) -> Columns:
    groups, queue_offsets, doc_lengths = (
        numbers(batch[name]) for name in ("group", "place", "doc_tokens")
    )
    paths = _to_tree_paths(batch["forks"])
    rows, rounds = _find_candidate_rounds(
        schedule, groups, paths, queue_offsets, doc_lengths, round_tokens
    )

    allocated_at = partial(schedule.given, groups[rows], paths.take(rows))
    (queue_start, preceding_at_start), (queue_end, preceding_at_end) = allocated_at(
        rounds * round_tokens
    ), allocated_at((rounds + 1) * round_tokens)
    starts, ends = np.maximum(queue_start, queue_offsets[rows]), np.minimum(
        queue_end, (queue_offsets + doc_lengths)[rows]
    )
    # Adding the shift converts a queue offset to an output offset.
    shifts = rounds * round_tokens + preceding_at_end - preceding_at_start - queue_start

    first_windows = (starts + shifts) // window
    n_windows = ((ends + shifts - 1) // window - first_windows + 1) * (ends > starts)
    windows = arrays.concat_ranges(first_windows, n_windows)
    rows, starts, ends, shifts = (
        np.repeat(column, n_windows) for column in (rows, starts, ends, shifts)
    )
    starts, ends = np.maximum(starts, windows * window - shifts), np.minimum(
        ends, (windows + 1) * window - shifts
    )

    # Pieces are contiguous and in document order, so the same ids only need new offsets.
    id_bytes = TextBatch.of(batch["ids"]).data
    ids = id_bytes.view(f"<u{len(id_bytes) // doc_lengths.sum()}").astype("<u4")
    return {
        **{name: batch[name].take(rows) for name in ("doc_id", "source", "doc_tokens")},
        "start": starts - queue_offsets[rows],
        "length": ends - starts,
        "sequence_id": windows,
        "offset": starts + shifts - windows * window,
        "ids": TextBatch(
            ids.view(np.uint8), 4 * arrays.lengths_to_offsets(ends - starts)
        ).to_arrow(),
    }


def _find_candidate_rounds(
    schedule: MixtureSchedule,
    groups: np.ndarray,
    paths: TreePaths,
    queue_offsets: np.ndarray,
    doc_lengths: np.ndarray,
    round_tokens: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row, round) pairs for the rounds that each document may appear in.

    A very small source skips most rounds while its deficit accumulates, so its rounds are looked up per token.
    """

    def find_round(rows: np.ndarray, n_allocated: np.ndarray) -> np.ndarray:
        return (
            schedule.moment(groups[rows], paths.take(rows), n_allocated) - 1
        ) // round_tokens

    all_rows = np.arange(len(doc_lengths))
    first_rounds = find_round(all_rows, queue_offsets + 1)
    n_rounds = find_round(all_rows, queue_offsets + doc_lengths) - first_rounds + 1
    counts = np.minimum(n_rounds, doc_lengths)
    rows = np.repeat(all_rows, counts)
    steps = arrays.concat_ranges(np.zeros_like(counts), counts)
    rounds = first_rounds[rows] + steps
    is_sparse = (n_rounds > doc_lengths)[rows]
    rounds[is_sparse] = find_round(
        rows[is_sparse], (queue_offsets[rows] + steps + 1)[is_sparse]
    )
    is_run_start = arrays.run_start_mask(rows, rounds)
    return rows[is_run_start], rounds[is_run_start]


def _to_tree_paths(column: pa.Array) -> TreePaths:
    """Convert a ``forks`` column to ``TreePaths``.

    All paths have the same length. A queue with its own group has a null path, which is filled with no-op nodes.
    """
    has_path = column.is_valid().to_numpy(zero_copy_only=False)
    nodes = column.flatten()
    shape = len(nodes) // max(has_path.sum(), 1), len(column)
    paths = TreePaths(
        np.ones(shape, np.int64), np.ones(shape, np.int64), np.zeros(shape, bool)
    )
    for name, field in paths._asdict().items():
        field[:, has_path] = (
            nodes.field(name)
            .to_numpy(zero_copy_only=False)
            .reshape(has_path.sum(), shape[0])
            .T
        )
    return paths
