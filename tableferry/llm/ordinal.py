"""Cumulative-link (proportional odds) regression on sparse features, with an L1 penalty.

The probability of a grade above ``k`` is ``sigmoid(weights . x - thresholds[k])``: one weight vector is shared
across all the ordered thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np

MIN_THRESHOLD_GAP = 1e-3
# A feature can enter the active set if its negative gradient exceeds this fraction of the penalty.
TOLERANCE = 0.02
# Maximum number of features added to the active set per round.
NEW_FEATURES_PER_ROUND = 100


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        """Return the submatrix of columns selected by a boolean mask."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        shape = self.shape[0], int(column_mask.sum())
        return SparseMatrix(
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
            shape,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, penalty: float, max_steps: int = 1000
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds for grades 0, 1, ..., all of which must occur.

    The penalty leaves most weights at zero, so this uses an active-set method: it starts with no features and adds
    those with the most negative gradients until no remaining feature would reduce the loss.
    """
    num_features = features.shape[1]
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    point = np.concatenate(
        [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    is_active = np.arange(len(point)) >= num_features
    while True:
        gradient = _loss_and_gradient(features, grades, penalty, point)[1]
        candidates = np.flatnonzero(~is_active & (gradient < -TOLERANCE * penalty))
        if not len(candidates):
            return point[:num_features], point[num_features:]
        is_active[
            candidates[
                np.argsort(gradient[candidates], kind="stable")[:NEW_FEATURES_PER_ROUND]
            ]
        ] = True
        point[is_active] = _minimise_loss(
            features.only(is_active[:num_features]),
            grades,
            penalty,
            point[is_active],
            max_steps,
        )


def _loss_and_gradient(
    features: SparseMatrix, grades: np.ndarray, penalty: float, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log likelihood and its gradient at ``point`` (weights, then thresholds)."""
    num_features = features.shape[1]
    scores = features.times(point[:num_features])
    thresholds = np.concatenate([[-np.inf], point[num_features:], [np.inf]])
    upper = thresholds[grades + 1] - scores
    lower = thresholds[grades] - scores
    # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid cancellation and underflow.
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    grad_upper = -sigmoid(-upper) - (1 / gap_factor - 1)
    grad_lower = sigmoid(lower) + (1 / gap_factor - 1)
    grad_thresholds = (
        np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
    )
    gradient = np.concatenate(
        [penalty - features.transposed_times(grad_upper + grad_lower), grad_thresholds]
    )
    return loss + penalty * point[:num_features].sum(), gradient


def _minimise_loss(
    features: SparseMatrix,
    grades: np.ndarray,
    penalty: float,
    initial_point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run accelerated projected gradient descent with diagonal preconditioning and backtracking line search."""
    num_features = features.shape[1]
    counts = np.bincount(grades)
    gaps = MIN_THRESHOLD_GAP * np.arange(len(counts) - 1)
    loss_and_gradient = partial(_loss_and_gradient, features, grades, penalty)

    def project(point: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                point[:num_features].clip(0),
                np.maximum.accumulate(point[num_features:] - gaps) + gaps,
            ]
        )

    curvature = 1 + np.concatenate(
        [
            np.bincount(features.columns, features.values**2, num_features),
            counts[:-1] + counts[1:],
        ]
    )
    best = lookahead = initial_point
    best_loss = np.inf
    step_size = 1.0
    momentum_steps = 0
    for _ in range(max_steps):
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            candidate = project(lookahead - step_size * gradient / curvature)
            delta = candidate - lookahead
            candidate_loss = loss_and_gradient(candidate)[0]
            if (
                candidate_loss
                <= loss
                + gradient @ delta
                + (curvature * delta) @ delta / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        if candidate_loss > best_loss * (1 - 1e-6):
            if not momentum_steps:
                break
            lookahead, momentum_steps = best, 0
            continue
        momentum_steps += 1
        best, lookahead, best_loss, step_size = (
            candidate,
            project(
                candidate + (candidate - best) * momentum_steps / (momentum_steps + 3)
            ),
            candidate_loss,
            step_size * 1.1,
        )
    return best
