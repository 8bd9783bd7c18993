"""Plain Python reference implementations of the operators, written directly from their specifications."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from hashlib import sha256
from os.path import commonprefix


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(fields: Sequence) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's inclusion proof, given as its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = build_merkle_tree([digest(*group) for group in groups], arity)
    steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *parent_proof]
        for group_steps, parent_proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def manifest(rows: Sequence[tuple], arity: int = 2) -> tuple[str, list[tuple]]:
    """Return the Merkle root of (id, source, language, size, text) rows, and each row with its subroot and proof."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda language: (language is not None, (language or "").encode()),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, leaf(row)))
    groups = [
        [row for row in sorted_rows if row[2] == language] for language in languages
    ]
    subtrees = [build_merkle_tree(list(map(leaf, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return root, [
        (row, subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def is_one_edit_apart(word: str, other: str) -> bool:
    prefix_length = len(commonprefix([word, other]))
    suffix = word[prefix_length:]
    other_suffix = other[prefix_length:]
    return word != other and (
        suffix[1:] == other_suffix[1:]
        or suffix[1:] == other_suffix
        or suffix == other_suffix[1:]
    )


def find_spelling_variants(
    counts: Mapping[str, int], get_candidates: Callable[[str], Iterable[str]]
) -> list[tuple]:
    """Return (word, preferred form, root, count, number of candidates one edit away, form count) for each word."""
    neighbours = {
        word: [
            other for other in get_candidates(word) if is_one_edit_apart(word, other)
        ]
        for word in counts
    }
    most_frequent_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in most_frequent_neighbour.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    ]
