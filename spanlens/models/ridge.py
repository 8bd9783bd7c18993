"""Ridge regression on sparse vectors that are centred on their group mean without being densified.

For a group of n vectors x with sum t, centring subtracts t t' / n from the Gram matrix sum(x x'). Each group's sum
therefore enters the normal equations as one extra sparse row with a negative ``scale``. All folds are solved together
by preconditioned conjugate gradients. Each iteration is one pass over the rows and shuffles only per-feature sums.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanlens.models.features import N_FOLDS
from spanlens.shipping import distribute_library

# Number of highest-variance features whose Gram block is inverted for the preconditioner. This affects convergence
# speed but not the solution. With at most this many features, the solver converges in one iteration.
COUPLED_AXES = 256

# The solver stops once the relative residual reaches TOLERANCE, and raises an error after MAX_ITERATIONS.
TOLERANCE = 1e-9
MAX_ITERATIONS = 1_000


def fit_out_of_fold(rows: DataFrame, n_axes: int, penalty: float) -> np.ndarray:
    """Return one row of coefficients per fold, each fitted on the other folds.

    ``rows`` has a ``fold``, a sparse vector (``axes`` and ``weights``), a ``scale`` and a ``target``. Training examples
    have scale 1. The centring row for a group of n has their vector sum, scale -1/n and their negated mean target.
    Each coefficient's L2 penalty is ``penalty`` times its feature's centred sum of squares, plus 1 to regularise
    near-constant features.
    """
    distribute_library(rows.sparkSession)
    rhs, diagonal = np.split(
        _sum_over_training_folds(
            rows, partial(_rhs_and_diagonal, n_axes=n_axes), 2 * n_axes
        ),
        2,
        axis=1,
    )
    ridge = penalty * diagonal + 1
    coupled = np.sort(np.argsort(-diagonal.sum(axis=0), kind="stable")[:COUPLED_AXES])
    block = _sum_over_training_folds(
        rows, partial(_gram_block, coupled=coupled), len(coupled) ** 2
    ).reshape(N_FOLDS, len(coupled), -1)
    block_inverse = np.linalg.inv(
        block + ridge[:, coupled, None] * np.eye(len(coupled))
    )

    def precondition(residuals: np.ndarray) -> np.ndarray:
        preconditioned = residuals / (diagonal + ridge)
        preconditioned[:, coupled] = np.einsum(
            "fij,fj->fi", block_inverse, residuals[:, coupled]
        )
        return preconditioned

    solutions, residuals, directions = np.zeros_like(rhs), rhs, precondition(rhs)
    sq_norms = initial_sq_norms = _rowwise_dot(residuals, directions)
    for _ in range(MAX_ITERATIONS):
        if (sq_norms <= TOLERANCE**2 * initial_sq_norms).all():
            return solutions
        matvecs = _sum_over_batches(
            rows, partial(_matvec_per_fold, directions=directions), directions.size
        ).reshape(N_FOLDS, -1)
        matvecs += ridge * directions
        step_sizes = _safe_divide(sq_norms, _rowwise_dot(directions, matvecs))
        solutions, residuals = (
            solutions + step_sizes * directions,
            residuals - step_sizes * matvecs,
        )
        preconditioned = precondition(residuals)
        prev_sq_norms = sq_norms
        sq_norms = _rowwise_dot(residuals, preconditioned)
        directions = preconditioned + _safe_divide(sq_norms, prev_sq_norms) * directions
    raise RuntimeError(
        f"the regression did not converge in {MAX_ITERATIONS} steps; raise the penalty"
    )


class _SparseBatch(NamedTuple):
    """A batch of rows with vectors in COO format: row indices (``owners``), column indices (``axes``) and values."""

    fold: np.ndarray
    scale: np.ndarray
    target: np.ndarray
    owners: np.ndarray
    axes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        entries = (
            batch["axes"].value_parent_indices(),
            batch["axes"].flatten(),
            batch["weights"].flatten(),
        )
        return cls(
            *(
                column.to_numpy()
                for column in (batch["fold"], batch["scale"], batch["target"], *entries)
            )
        )


def _rhs_and_diagonal(
    rows: _SparseBatch, counts: np.ndarray, n_axes: int
) -> np.ndarray:
    """Return the right-hand side of the normal equations concatenated with the Gram diagonal.

    ``counts`` is a boolean mask of the rows to include.
    """
    target, scale = (
        (column * counts)[rows.owners] * rows.weights
        for column in (rows.target, rows.scale)
    )
    return np.append(
        np.bincount(rows.axes, target, n_axes),
        np.bincount(rows.axes, scale * rows.weights, n_axes),
    )


def _gram_block(
    rows: _SparseBatch, counts: np.ndarray, coupled: np.ndarray
) -> np.ndarray:
    dense = np.zeros((len(counts), len(coupled)))
    in_block = np.isin(rows.axes, coupled)
    dense[rows.owners[in_block], np.searchsorted(coupled, rows.axes[in_block])] = (
        rows.weights[in_block]
    )
    return dense.T * (rows.scale * counts) @ dense


def _matvec_per_fold(rows: _SparseBatch, directions: np.ndarray) -> list[np.ndarray]:
    """Multiply each fold's search direction by the Gram matrix of its training rows."""
    matvecs = []
    for fold, direction in enumerate(directions):
        dot_products = np.bincount(
            rows.owners, rows.weights * direction[rows.axes], len(rows.fold)
        )
        row_factors = dot_products * rows.scale * (rows.fold != fold)
        matvecs.append(
            np.bincount(
                rows.axes, rows.weights * row_factors[rows.owners], len(direction)
            )
        )
    return matvecs


def _sum_over_training_folds(
    rows: DataFrame,
    batch_fn: Callable[[_SparseBatch, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """For each fold, sum ``batch_fn(batch, mask)`` over all batches, where the mask selects the other folds' rows."""

    def apply_per_fold(batch: _SparseBatch) -> list[np.ndarray]:
        return [batch_fn(batch, batch.fold != fold) for fold in range(N_FOLDS)]

    return _sum_over_batches(rows, apply_per_fold, N_FOLDS * size).reshape(
        N_FOLDS, size
    )


def _sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[_SparseBatch], list[np.ndarray]], size: int
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch and sum the flattened results, each of length ``size``, element-wise."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (np.ravel(batch_fn(_SparseBatch.of(batch))) for batch in batches),
            np.zeros(size),
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    summed = (
        rows.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in summed.columns), size).astype(
        float
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1, keepdims=True)


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive, as for a fully converged fold."""
    return np.divide(
        numerators, denominators, out=np.zeros_like(numerators), where=denominators > 0
    )
