"""Closed-form deficit round-robin over any number of queues, giving the scheduler state at any point in the run.

The queues are the leaves of a balanced binary tree and are visited from left to right. At each internal node, a visit
adds the left child's share of the available capacity to its deficit. The left child is allocated the integer part of
its deficit and carries the fraction to the next visit. The right child gets the remainder, so every window is full.

Because fractions carry over, a child's cumulative allocation is its share of the cumulative capacity, rounded down. A
task can therefore compute a queue's deficit at any window without replaying earlier windows, using only the nodes on
the path to that queue. A queue never deviates from its target by more than a few tokens.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np


class TreePaths(NamedTuple):
    """Root-to-leaf paths, stored as arrays with one row per level (root first) and one column per path.

    ``total`` is the token count under a node and ``first`` is the count under its left child. ``is_second`` is true
    where the path follows the right child. A node whose left child holds all the tokens is a no-op.
    """

    first: np.ndarray
    total: np.ndarray
    is_second: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(field[:, indices] for field in self))

    def given(self, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return how much of the root ``capacity`` is allocated to each path's queue and to the queues preceding it."""
        n_preceding = np.zeros_like(capacity)
        for first, total, is_second in zip(*self):
            left_share = _mul_div(capacity, first, total)
            capacity = np.where(is_second, capacity - left_share, left_share)
            n_preceding = n_preceding + left_share * is_second
        return capacity, n_preceding

    def room_for(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the minimum root capacity at which each path's queue has emitted ``n_tokens``, which must be at least 1."""
        for first, total, is_second in reversed(list(zip(*self))):
            child_total = np.where(is_second, total - first, first)
            n_tokens = np.where(
                is_second,
                _mul_div(n_tokens - 1, total, child_total) + 1,
                -_mul_div(-n_tokens, total, child_total),
            )
        return n_tokens


class MixtureSchedule:
    """A schedule over *groups* of queues that hold ``totals`` tokens and are served in proportion to their ``weights``.

    The groups form the top levels of the tree. Within a group, queues share its capacity in proportion to their sizes,
    so they finish together. When a group is exhausted, a new *phase* begins and the others take over its capacity.
    Zero-weight groups wait until all others are exhausted, then share the capacity in proportion to their sizes.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float]) -> None:
        totals = np.array(totals, np.int64)
        weights = np.array(weights, float)
        finish_times = np.divide(
            totals, weights, out=np.full(len(totals), np.inf), where=weights > 0
        )
        phase_ends = np.unique(finish_times[np.isfinite(finish_times)])[:, None]
        emitted = np.where(
            finish_times <= phase_ends,
            totals,
            np.minimum(np.rint(phase_ends * weights), totals).astype(np.int64),
        )
        # Prefix sums: entry [p, g] is the number of tokens emitted by the groups before g at the start of phase p.
        self._before = np.pad(
            np.vstack([emitted, totals]).cumsum(axis=1), ((1, 0), (1, 0))
        )

    def given(
        self, groups: np.ndarray, queue_paths: TreePaths, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens emitted by each queue, and by all preceding queues, after ``positions`` tokens in total.

        Queues are identified by their ``groups`` and their ``queue_paths`` within those groups.
        """
        phase_starts = self._before[:, -1]
        phases = (
            np.minimum(
                np.searchsorted(phase_starts, positions, "right"), len(phase_starts) - 1
            )
            - 1
        )
        capacity, n_preceding = self._forks(groups, phases).given(
            np.minimum(positions, phase_starts[-1]) - phase_starts[phases]
        )
        group_offsets = self._before[phases, groups]
        n_emitted, n_preceding_in_group = queue_paths.given(
            capacity + self._before[phases, groups + 1] - group_offsets
        )
        return n_emitted, group_offsets + n_preceding + n_preceding_in_group

    def moment(
        self, groups: np.ndarray, queue_paths: TreePaths, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the total tokens emitted at the point each queue reaches ``n_tokens``, which must be at least 1."""
        group_tokens = queue_paths.room_for(n_tokens)
        phases = np.zeros_like(groups)
        for group in np.unique(groups):
            cumulative_tokens = self._before[:, group + 1] - self._before[:, group]
            phases[groups == group] = (
                np.searchsorted(cumulative_tokens, group_tokens[groups == group]) - 1
            )
        tokens_in_phase = group_tokens - (
            self._before[phases, groups + 1] - self._before[phases, groups]
        )
        return self._before[phases, -1] + self._forks(groups, phases).room_for(
            tokens_in_phase
        )

    def _forks(self, groups: np.ndarray, phases: np.ndarray) -> TreePaths:
        """Return the paths from the root to ``groups``, weighted by the tokens each subtree emits in ``phases``."""
        n_groups = self._before.shape[1] - 1
        levels = np.arange((n_groups - 1).bit_length())[::-1, None]
        subtree_start = groups >> levels + 1 << levels + 1
        bounds = np.minimum(
            [
                subtree_start,
                subtree_start + (1 << levels),
                subtree_start + (2 << levels),
            ],
            n_groups,
        )
        low, middle, high = (
            self._before[phases + 1, bounds] - self._before[phases, bounds]
        )
        return TreePaths(
            middle - low, np.maximum(high - low, 1), groups >> levels & 1 == 1
        )


def _mul_div(
    value: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Compute ``value * numerator // denominator`` exactly, even when the product overflows 64 bits.

    A floating-point estimate is corrected using its residual, which is small enough to be exact despite wraparound.
    """
    estimate = (value * (numerator / denominator)).astype(np.int64)
    return estimate + (value * numerator - estimate * denominator) // denominator
