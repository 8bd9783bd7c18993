"""Near-duplicate detection: cluster documents whose 64-bit SimHash fingerprints are linked by small Hamming distances.

Close fingerprints are found with a pivot table, which holds each fingerprint's Hamming distance to many fixed reference
fingerprints. By the triangle inequality, the largest difference between two rows of that table is a lower bound on the
distance between their fingerprints. This bound prunes most pairs, and the remaining candidates are verified exactly.

A pivot table does not determine how to distribute pairs across tasks. For that, fingerprints are bucketed into *cells*
by blocks of their bits, such that any two close ones share a cell. Each cell is then searched with its pivot table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, posexplode

from spanlens.llm import arrays, components
from spanlens.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    numbers,
    align_batches_to_groups,
)
from spanlens.llm.corpus import (
    KEY_COLUMNS,
    MAX_DOC_ID,
    annotate,
    settle,
    select_text_rows,
    unnest_carried_columns,
)
from spanlens.llm.texts import WHITESPACE, TextBatch, WordBatch, build_byte_table
from spanlens.operators.joins import lookup_join
from spanlens.operators.ordered import top_per_group

SEED = 42

_WORD_TABLE = build_byte_table(WHITESPACE, lower_case=True)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Fingerprints within Hamming distance ``most_bits`` are linked; the rest only affect performance.

    Each of the ``n_pivots`` pivots prunes about 40% of unrelated pairs. A cell with more than ``cell_size``
    fingerprints is split into parts of that size, and each pair of parts is compared in a separate task.
    """

    most_bits: int = 4
    n_pivots: int = 32
    cell_size: int = 1024


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and SimHash ``fingerprint`` (a signed long) of every row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all the words of a shorter text. A bit is set if it is set in the XXH64 hash of more than half of the
    shingles, counting duplicates. Null texts and texts without words have a fingerprint of zero.
    """
    compute_batch = partial(_fingerprint_batch, shingle_words=shingle_words)
    return annotate(
        select_text_rows(documents),
        compute_batch,
        "doc_id long, text_hash long, fingerprint long",
        [*KEY_COLUMNS, "text"],
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's fingerprint and ``component_id``, the smallest ``doc_id`` in its connected component.

    Texts without words are linked like any others. ``component_id`` is null only if every member has a null ``doc_id``.
    """
    members = _assign_components(documents, shingle_words, search)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, ["root"]).drop("root")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    search: SearchConfig = SearchConfig(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``text`` of exactly one row per component: the one with the smallest ``doc_id``, even if duplicated."""
    sort_key = f"coalesce(bigint(doc_id), {MAX_DOC_ID})"
    members = _assign_components(documents, shingle_words, search)
    representatives = members.groupBy("root").agg(
        expr(f"min(struct({sort_key} AS place, text_hash)) AS first")
    )
    rows = select_text_rows(documents, carry, place=sort_key)
    representative_rows = rows.join(
        representatives.select("first.*").hint("shuffle_hash"),
        ["place", "text_hash"],
        "left_semi",
    )
    deduped = top_per_group(
        representative_rows,
        ["place", "text_hash"],
        [expr("string(carried)") if carry else "doc_id"],
        1,
    )
    return unnest_carried_columns(
        deduped.withColumn("text", col("text").cast("string")), ["text"]
    )


def link_near_duplicates(
    nodes: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``LINK_SCHEMA`` edges that give the distinct ``node`` fingerprints the same connectivity as all close pairs."""
    n_nodes = nodes.count()
    masks = _block_masks(n_nodes, search)
    node_cells = nodes.select(
        "node", posexplode(array(*[lit(mask).cast("long") for mask in masks]))
    ).selectExpr("node", "xxhash64(pos, node & col) AS cell")
    part_counts = node_cells.groupBy("cell").agg(
        expr(f"ceil(count(*) / {search.cell_size:d}) AS n_parts")
    )
    node_tiles = (
        lookup_join(node_cells, part_counts.filter("n_parts > 1"), ["cell"], "left")
        .fillna({"n_parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_parts) AS part",
            "explode(sequence(0, n_parts - 1)) AS other",
        )
        .selectExpr(
            "node",
            "xxhash64(cell, least(part, other), greatest(part, other)) AS tile",
            "tinyint(sign(part - other)) AS side",
        )
    )
    partitioned = node_tiles.repartition("tile").sortWithinPartitions("tile")
    return settle(
        map_partitions(
            partitioned, partial(_search_tiles, search=search), components.LINK_SCHEMA
        ),
        n_nodes,
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, search: SearchConfig
) -> DataFrame:
    """Return each row's fingerprint and its component's ``root`` fingerprint. Only distinct fingerprints are searched."""
    fingerprints = settle(compute_fingerprints(documents, shingle_words))
    nodes = settle(
        fingerprints.selectExpr("fingerprint AS node").distinct(), fingerprints.count()
    )
    roots = components.find_component_roots(link_near_duplicates(nodes, search))
    joined = lookup_join(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    words = WordBatch.of(TextBatch.of(batch["text"], end=b"\n"), _WORD_TABLE)
    starts, ends, offsets = words.windows(shingle_words)
    slices = map(
        slice,
        words.spaced.offsets[starts].tolist(),
        (words.spaced.offsets[ends] - 1).tolist(),
    )
    shingles = map(words.spaced.data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )

    # Deriving bit counts from per-text byte histograms takes one eighth of the work of counting bits directly.
    bin_offsets = 256 * arrays.owners(offsets)
    n_texts = batch.num_rows
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * n_texts).reshape(n_texts, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    packed_bits = np.packbits(
        2 * np.hstack(bit_counts) > np.diff(offsets)[:, None], axis=1, bitorder="little"
    )
    return {
        **{name: batch[name] for name in KEY_COLUMNS},
        "fingerprint": packed_bits.view("<i8").ravel(),
    }


def _block_masks(n_nodes: int, search: SearchConfig) -> list[int]:
    """Return bit masks such that any two close fingerprints are equal under at least one of them.

    By the pigeonhole principle, at least ``k`` of ``most_bits + k`` blocks are equal. A larger ``k`` gives more masks
    and smaller cells, so use the smallest ``k`` (up to 4) that keeps the average cell within a quarter of ``cell_size``.
    """
    for n_equal in range(1, 5):
        n_blocks = search.most_bits + n_equal
        if n_nodes / 2 ** (64 * n_equal / n_blocks) <= search.cell_size / 4:
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n_equal)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _search_tiles(batches: Batches, search: SearchConfig) -> Iterator[Columns]:
    """Link the close fingerprints in each tile: a whole cell, one part of a cell, or two parts compared with each other."""
    pivots = np.array(
        [xxhash.xxh64_intdigest(str(i), SEED) for i in range(search.n_pivots)],
        np.uint64,
    )
    for batch in align_batches_to_groups(batches, "tile"):
        pivot_table = np.bitwise_count(
            numbers(batch["node"]).view(np.uint64)[:, None] ^ pivots
        ).view(np.int8)
        order = np.lexsort((pivot_table[:, 0], numbers(batch["tile"])))
        pivot_table, (fingerprints, tiles, sides) = pivot_table[order], (
            numbers(batch[name])[order] for name in ("node", "tile", "side")
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)

        # Rows are sorted by distance to the first pivot, so each row's candidates are among the next few rows.
        sort_keys = 256 * np.cumsum(arrays.run_start_mask(tiles)) + pivot_table[:, 0]
        candidate_ends = np.searchsorted(
            sort_keys, sort_keys + search.most_bits, "right"
        )
        rows = np.arange(len(fingerprints))
        parents = np.arange(len(nodes))
        for lag in count(1):
            rows = rows[rows + lag < candidate_ends[rows]]
            if not len(rows):
                break
            left = rows[sides[rows] + sides[rows + lag] == 0]
            left = left[
                np.abs(pivot_table[left] - pivot_table[left + lag]).max(axis=1)
                <= search.most_bits
            ]
            left = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + lag]).view(np.uint64)
                )
                <= search.most_bits
            ]
            parents = components.union_sets(
                parents, node_indices[left], node_indices[left + lag]
            )
        yield components.parents_to_links(nodes, parents)
