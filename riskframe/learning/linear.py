"""An L2-regularized linear classifier with modified Huber loss (Zhang, 2004), which MLlib lacks.

With ``y`` = +1 or -1 and ``z = y * score``, a row's loss is ``max(0, 1 - z)^2`` for ``z >= -1``
and ``-4z`` otherwise. It is piecewise quadratic, so Newton's method needs only a few passes.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

from riskframe.errors import NotConvergedError
from riskframe.learning.blocks import (
    Block,
    BlockDataset,
    PartialSums,
    TrainingRows,
    add_sums,
)
from riskframe.operators.packed import PackedTable

# Each pass evaluates these fractions of the proposed step, so line search needs no extra pass.
_STEP_SIZES = 0.5 ** np.arange(40)

# Allow the objective to rise slightly, so a step can cross the point where an outlier starts to
# contribute to the loss.
_OBJECTIVE_SLACK = 1 + 1e-6

# Rows are processed in chunks of about this many values, so a pass never copies a whole block.
_CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class LinearModel:
    """A fitted model, ``score = intercept + weights . features``, and its training objective."""

    weights: list[float]
    intercept: float
    objective: float

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's score, using a summation order independent of the row's position."""
        scores = np.full(columns.shape[1], self.intercept)
        for weight, values in zip(self.weights, columns):
            scores += weight * values
        return scores

    @staticmethod
    def probability(margin: str) -> str:
        """Return a SQL expression that converts a margin to a probability."""
        return f"((least(greatest({margin}, -1D), 1D) + 1) / 2)"


@dataclass(frozen=True)
class ModifiedHuber:
    """Minimizes the mean loss plus ``alpha / 2`` times the squared weights, intercept excluded.

    Fitting converges when the next step is predicted to lower the objective by less than
    ``tolerance``. Failing to converge within ``max_passes`` raises ``NotConvergedError``.
    """

    alpha: float = 0.0001
    tolerance: float = 1e-16
    max_passes: int = 5000


class _OptimizerState(NamedTuple):
    """The current coefficients, with the intercept last, and the proposed next step."""

    point: np.ndarray
    step: np.ndarray
    objective: float = math.nan
    done: bool = False


class _LinearFitSpec(NamedTuple):
    settings: ModifiedHuber
    rows: int
    row_set: int


def fit_linear(
    table: PackedTable, learners: Sequence[ModifiedHuber], row_sets: Sequence[str]
) -> list[LinearModel]:
    """Fit each learner on the rows matching its SQL predicate."""
    training_data = TrainingRows(table, row_sets)
    fits = [
        _LinearFitSpec(learners[i], sum(class_sizes), i)
        for i, class_sizes in enumerate(training_data.sizes)
    ]
    states = [
        _OptimizerState(*result)
        for result in training_data.fit(partial(_run_newton, table.width), fits)
    ]
    if not all(state.done for state in states):
        raise NotConvergedError("a linear fit needs more than its max_passes")
    return [
        LinearModel(s.point[:-1].tolist(), float(s.point[-1]), s.objective)
        for s in states
    ]


def _run_newton(
    width: int, blocks: BlockDataset, fits: list[_LinearFitSpec]
) -> list[tuple]:
    zeros = np.zeros(width + 1)
    states = [_OptimizerState(zeros, zeros, done=not fit.rows) for fit in fits]
    for iteration in itertools.count():
        active = {
            i: (fit.row_set, states[i])
            for i, fit in enumerate(fits)
            if not states[i].done and iteration < fit.settings.max_passes
        }
        if not active:
            return [tuple(state) for state in states]
        totals = blocks.total(
            partial(_compute_block_sums, active), len(active) * len(zeros) ** 2 * 8
        )
        for i, sums in totals.items():
            states[i] = _take_newton_step(
                fits[i].settings, states[i], *(s / fits[i].rows for s in sums)
            )


def _modified_huber_loss(z: np.ndarray) -> float:
    hinge = np.maximum(1 - z, 0)
    clipped_hinge = np.minimum(hinge, 2)
    return clipped_hinge @ (2 * hinge - clipped_hinge)


def _compute_block_sums(
    fits: dict[int, tuple[int, _OptimizerState]], block: Block
) -> Iterator[tuple[int, PartialSums]]:
    """Yield each model's loss per step size, and its gradient and Hessian at the full step.

    Runs on the executors.
    """
    for model_idx, (row_set, state) in fits.items():
        row_indices = np.flatnonzero(block.members[row_set])
        chunks = np.array_split(
            row_indices, len(row_indices) * len(state.point) // _CHUNK_SIZE + 1
        )
        yield model_idx, reduce(
            add_sums,
            (_compute_loss_and_derivatives(state, block, chunk) for chunk in chunks),
        )


def _compute_loss_and_derivatives(
    state: _OptimizerState, block: Block, row_indices: np.ndarray
) -> PartialSums:
    signed_features = np.vstack(
        [block.columns.take(row_indices, axis=1), np.ones(len(row_indices))]
    )
    signed_features *= 2.0 * block.labels.take(row_indices) - 1
    z_start = state.point @ signed_features
    z_delta = state.step @ signed_features
    losses = np.array(
        [
            _modified_huber_loss(z_start + step_size * z_delta)
            for step_size in _STEP_SIZES
        ]
    )
    z = z_start + z_delta
    quadratic_rows = signed_features.take(np.flatnonzero(np.abs(z) <= 1), axis=1)
    return (
        losses,
        signed_features @ (-2 * np.clip(1 - z, 0, 2)),
        2 * (quadratic_rows @ quadratic_rows.T),
    )


def _take_newton_step(
    settings: ModifiedHuber,
    state: _OptimizerState,
    losses: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> _OptimizerState:
    """Accept the step and propose the next, or backtrack if the objective rose beyond the slack."""
    penalty = np.append(np.full(len(state.point) - 1, settings.alpha), 0)
    candidates = state.point + _STEP_SIZES[:, None] * state.step
    objectives = losses + np.square(candidates) @ penalty / 2
    if objectives[0] > state.objective * _OBJECTIVE_SLACK:
        longest_step_idx = np.flatnonzero(
            objectives <= objectives.min() * _OBJECTIVE_SLACK
        )[0]
        return state._replace(step=state.step * _STEP_SIZES[max(longest_step_idx, 1)])

    gradient = gradient + penalty * candidates[0]
    damping = 1e-10 * (1 + np.diag(hessian))
    step = -np.linalg.solve(hessian + np.diag(penalty + damping), gradient)
    converged = -(gradient @ step) / 2 <= settings.tolerance
    return _OptimizerState(candidates[0], step, float(objectives[0]), converged)
