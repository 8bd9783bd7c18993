"""Tests for SimHash fingerprints, pivot search and connected components against brute-force references."""

from random import Random

import numpy as np
import pytest
import xxhash

from spanlens.llm import components, queries, simhash
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: set[int], max_distance: int = 4
) -> dict[int, frozenset[int]]:
    groups: list[frozenset[int]] = []
    for fingerprint in fingerprints:
        nearby_groups = [
            group
            for group in groups
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                for other in group
            )
        ]
        groups = [group for group in groups if group not in nearby_groups] + [
            frozenset({fingerprint}).union(*nearby_groups)
        ]
    return {fingerprint: group for group in groups for fingerprint in group}


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    original = generate_prose(1, 1500)
    edited = [original.replace(". ", ", ", n_edits) for n_edits in range(0, 60, 3)]
    rows = make_edge_case_rows(*edited, original.upper(), generate_prose(2, 400_000))
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    groups = cluster_by_hamming_distance(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    assert max(map(len, groups.values())) > 3
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, other_fingerprint in doc_fingerprints
                    if other_fingerprint in groups[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, tmp_path), expected)


@pytest.mark.parametrize(
    "search",
    [
        simhash.SearchConfig(),
        simhash.SearchConfig(most_bits=3, n_pivots=2, cell_size=16),
    ],
)
def test_search_preserves_connectivity_in_chains_and_dense_cells(
    spark, search, tiny_batches
):
    rng, fingerprints = Random(4), [0, 2**64 - 1]
    for _ in range(500):
        flipped_bits = rng.sample(range(rng.choice([14, 64])), rng.randint(3, 5))
        fingerprints.append(
            rng.choice(fingerprints[-9:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    roots_df = components.find_component_roots(
        simhash.link_near_duplicates(
            make_df(spark, "node long", [(node,) for node in nodes]), search
        )
    )
    groups = cluster_by_hamming_distance(nodes, search.most_bits)
    assert_same_rows(
        roots_df,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


@pytest.mark.parametrize("n_nodes", [10, 10**7, 10**10, 10**13])
def test_similar_fingerprints_share_a_cell_at_any_scale(n_nodes):
    rng = Random(n_nodes)
    masks = simhash._block_masks(n_nodes, simhash.SearchConfig())
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )


def test_finds_connected_components_across_tasks(spark):
    path = Random(1).sample(range(60), 60)
    edges = [
        *map(sorted, zip(path, path[1:])),
        *[(100, leaf) for leaf in range(101, 140)],
        (200, 202),
        (201, 202),
    ]
    roots_df = components.find_component_roots(
        make_df(spark, "parent long, node long", edges), links_per_task=30
    )
    expected = [
        (node, node // 100 * 100)
        for node in [*range(1, 60), *range(101, 140), 201, 202]
    ]
    assert_same_rows(roots_df, expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (None, text),
        (4, text.replace(" ", "  ")),
        (3, text),
        (3, text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    assert set(
        collect_rows(
            deduplicated_df := simhash.drop_near_duplicates(
                make_documents_df(spark, rows)
            )
        )
    ) == {rows[2], rows[4], rows[5]}
    assert deduplicated_df.count() == 3
