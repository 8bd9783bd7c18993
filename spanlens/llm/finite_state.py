"""Minimal acceptors for word lists, and their composition with a one-edit transducer, stored in flat arrays.

The automata are acyclic, so they are built and traversed layer by layer, with each layer vectorised in numpy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple, Self

import numpy as np

from spanlens.llm import arrays

_LETTER_BITS = 21


class EditOp(Enum):
    """The operation that a transducer arc applies to a letter."""

    COPY = auto()
    REPLACE = auto()
    DELETE = auto()


_UNEDITED, _EDITED = 0, 1

# Transducer arcs, from the initial to the final state. An insertion is the inverse of a deletion, and letters are only
# replaced by greater ones, so the composition accepts each word pair in one direction only.
ONE_EDIT_TRANSDUCER = (
    (_UNEDITED, EditOp.COPY, _UNEDITED),
    (_UNEDITED, EditOp.REPLACE, _EDITED),
    (_UNEDITED, EditOp.DELETE, _EDITED),
    (_EDITED, EditOp.COPY, _EDITED),
)


@dataclass(frozen=True)
class Acceptor:
    """A minimal deterministic acceptor for several word lists, with one ``initial`` state per list.

    State ``s`` owns the arcs from ``offsets[s]`` to ``offsets[s + 1]``, whose ``keys`` pack the state and the letter.
    The ``skipped`` counts along a path sum to the word's index in its list, so words need not be reconstructed.
    """

    initial: np.ndarray
    is_final: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @classmethod
    def of(
        cls, letters: np.ndarray, word_offsets: np.ndarray, list_offsets: np.ndarray
    ) -> Self:
        """Build an acceptor from the code points of words, grouped by list and sorted and distinct within each list."""
        layers = list(_build_trie_layers(letters, word_offsets, list_offsets))
        # Nodes are equivalent if they have the same finality and arcs. Merging bottom-up finds all equivalent nodes.
        state_by_signature: dict[bytes, int] = {}
        child_states, parts = np.zeros(0, np.int64), []
        for layer in reversed(layers):
            n_states, arc_bytes = (
                len(state_by_signature),
                (child_states << _LETTER_BITS | layer.letters).tobytes(),
            )
            bounds, final_flags = (8 * layer.offsets).tolist(), np.where(
                layer.is_final, b"+", b"-"
            ).tolist()
            signatures = (
                flag + arc_bytes[start:end]
                for flag, start, end in zip(final_flags, bounds, bounds[1:])
            )
            states = np.array(
                [
                    state_by_signature.setdefault(signature, len(state_by_signature))
                    for signature in signatures
                ]
            )
            state_ids, nodes = np.unique(states, return_index=True)
            new_nodes = nodes[state_ids >= n_states]
            n_arcs = np.diff(layer.offsets)[new_nodes]
            new_arcs = arrays.concat_ranges(layer.offsets[new_nodes], n_arcs)
            parts.append(
                (
                    layer.is_final[new_nodes],
                    n_arcs,
                    layer.letters[new_arcs],
                    child_states[new_arcs],
                    layer.skipped[new_arcs],
                )
            )
            child_states = states
        is_final, n_arcs, letters, targets, skipped = map(np.concatenate, zip(*parts))
        offsets = arrays.lengths_to_offsets(n_arcs)
        return cls(
            child_states,
            is_final,
            offsets,
            arrays.owners(offsets) << _LETTER_BITS | letters,
            targets,
            skipped,
        )

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``states`` and the arc index for every outgoing arc of the given states."""
        return _explode_ranges(self.offsets[states], self.offsets[states + 1])

    def place_of(
        self, states: np.ndarray, query_arcs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each state's arcs for its query arc's letter. Return the insertion points and a match mask."""
        keys = states << _LETTER_BITS | self.keys[query_arcs] & (1 << _LETTER_BITS) - 1
        arcs = np.searchsorted(self.keys, keys)
        return arcs, self.keys.take(arcs, mode="clip") == keys


class _TrieLayer(NamedTuple):
    """The trie nodes at one depth. Their arcs lead to the nodes of the next layer, in order."""

    is_final: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    skipped: np.ndarray


def _build_trie_layers(
    letters: np.ndarray, word_offsets: np.ndarray, list_offsets: np.ndarray
) -> Iterator[_TrieLayer]:
    words = np.arange(len(word_offsets) - 1)
    nodes = arrays.owners(list_offsets)
    positions = word_offsets[:-1]
    while len(words):
        is_node_start = arrays.run_start_mask(nodes)
        has_next = positions < word_offsets[words + 1]
        first_words = words[is_node_start]
        is_final = ~has_next[is_node_start]
        words = words[has_next]
        nodes = nodes[has_next]
        positions = positions[has_next]
        is_arc = arrays.run_start_mask(nodes, letters[positions])
        offsets = np.searchsorted(nodes[is_arc], np.arange(len(is_final) + 1))
        yield _TrieLayer(
            is_final,
            offsets,
            letters[positions[is_arc]],
            (words - first_words[nodes])[is_arc],
        )
        nodes = np.cumsum(is_arc) - 1
        positions = positions + 1


class _Arcs(NamedTuple):
    """Arcs of the composition, sorted by source state, with the number of words skipped on the upper and lower side."""

    sources: np.ndarray
    targets: np.ndarray
    upper_skipped: np.ndarray
    lower_skipped: np.ndarray
    is_edit: np.ndarray


class EditPairs(NamedTuple):
    """Word pairs as indices into one of the ``lists``, with the ``position`` of the edit in the upper word."""

    lists: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    position: np.ndarray


def find_one_edit_pairs(acceptor: Acceptor) -> EditPairs:
    """Return the pairs accepted by composing acceptor, ``ONE_EDIT_TRANSDUCER`` and acceptor, from each initial state.

    Deleting any letter in a run of repeated letters gives the same word, so such a pair appears once per position.
    """
    initial_states, layers = _compose(acceptor)
    lists = np.arange(len(initial_states))
    states, paths, accepted = (
        initial_states,
        EditPairs(lists, *np.zeros((3, len(lists)), np.int64)),
        [],
    )
    for position, (is_final, arcs) in enumerate(_prune_dead_arcs(layers)):
        accepted.append([field[is_final[states]] for field in paths])
        offsets = np.searchsorted(arcs.sources, np.arange(len(is_final) + 1))
        path_ids, arc_ids = _explode_ranges(offsets[states], offsets[states + 1])
        upper = paths.upper[path_ids] + arcs.upper_skipped[arc_ids]
        lower = paths.lower[path_ids] + arcs.lower_skipped[arc_ids]
        edit_positions = np.where(
            arcs.is_edit[arc_ids], position, paths.position[path_ids]
        )
        states, paths = arcs.targets[arc_ids], EditPairs(
            paths.lists[path_ids], upper, lower, edit_positions
        )
    return EditPairs(*map(np.concatenate, zip(*accepted)))


def _compose(acceptor: Acceptor) -> tuple[np.ndarray, list[tuple[np.ndarray, _Arcs]]]:
    """Return the initial states of the composition, and the final-state mask and arcs of each layer.

    A composed state packs an upper acceptor state, a transducer state and a lower acceptor state into one integer.
    """
    shape = len(acceptor.is_final), 2, len(acceptor.is_final)
    packed_initial = np.ravel_multi_index(
        (acceptor.initial, _UNEDITED, acceptor.initial), shape
    )
    (states, initial_states), layers = (
        np.unique(packed_initial, return_inverse=True),
        [],
    )
    while len(states):
        (upper, edit_states, lower), arc_parts = np.unravel_index(states, shape), []
        for source, op, target in ONE_EDIT_TRANSDUCER:
            source_ids = np.flatnonzero(edit_states == source)
            pair_ids, upper_arcs, lower_targets, lower_skipped = _find_transitions(
                acceptor, op, upper[source_ids], lower[source_ids]
            )
            packed_targets = np.ravel_multi_index(
                (acceptor.targets[upper_arcs], target, lower_targets), shape
            )
            is_edit = np.full(len(upper_arcs), op is not EditOp.COPY)
            arc_parts.append(
                _Arcs(
                    source_ids[pair_ids],
                    packed_targets,
                    acceptor.skipped[upper_arcs],
                    lower_skipped,
                    is_edit,
                )
            )
        arcs = _Arcs(*map(np.concatenate, zip(*arc_parts)))
        states, targets = np.unique(arcs.targets, return_inverse=True)
        by_source = np.argsort(arcs.sources, kind="stable")
        is_final = (
            acceptor.is_final[upper]
            & (edit_states == _EDITED)
            & acceptor.is_final[lower]
        )
        layers.append(
            (
                is_final,
                _Arcs(*(field[by_source] for field in arcs._replace(targets=targets))),
            )
        )
    return initial_states, layers


def _find_transitions(
    acceptor: Acceptor, op: EditOp, upper: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the state pair index, upper arc, lower target state and lower skip count of each ``op`` transition."""
    pair_ids, upper_arcs = acceptor.arcs_of(upper)
    if op is EditOp.DELETE:
        return pair_ids, upper_arcs, lower[pair_ids], np.zeros_like(upper_arcs)
    positions, is_match = acceptor.place_of(lower[pair_ids], upper_arcs)
    if op is EditOp.COPY:
        indices = np.flatnonzero(is_match)
        lower_arcs = positions[is_match]
    else:
        indices, lower_arcs = _explode_ranges(
            positions + is_match, acceptor.offsets[lower[pair_ids] + 1]
        )
    return (
        pair_ids[indices],
        upper_arcs[indices],
        acceptor.targets[lower_arcs],
        acceptor.skipped[lower_arcs],
    )


def _prune_dead_arcs(
    layers: list[tuple[np.ndarray, _Arcs]],
) -> list[tuple[np.ndarray, _Arcs]]:
    """Remove arcs that cannot reach a final state, so that every traversed path yields a pair."""
    is_live_state, pruned = np.zeros(0, bool), []
    for is_final, arcs in reversed(layers):
        is_live_arc = is_live_state[arcs.targets]
        pruned.append((is_final, _Arcs(*(field[is_live_arc] for field in arcs))))
        is_live_state = is_final.copy()
        is_live_state[arcs.sources[is_live_arc]] = True
    return pruned[::-1]


def _explode_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of every element in the half-open ranges."""
    return np.repeat(np.arange(len(starts)), ends - starts), arrays.concat_ranges(
        starts, ends - starts
    )
