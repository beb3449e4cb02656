"""Logistic regression for training the classifiers on bounded-size samples."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from fxtally.llm.batches import lengths_to_offsets, sum_by

_NEWTON_STEPS = 50
_MAX_SWEEPS = 300
_TOLERANCE = 1e-3
# Just enough regularisation to keep the intercept finite when all labels are the same.
_INTERCEPT_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def fit_dense(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearModel,
    sample_weight: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit by Newton's method with an L2 penalty centred on ``prior``. Empty input returns the prior."""
    design = np.column_stack([features, np.ones(len(features))])
    prior_coef = np.append(prior.weights, prior.intercept)
    penalty = np.append(np.ones(features.shape[1]), _INTERCEPT_PENALTY)

    def loss(coef: np.ndarray) -> float:
        logits = design @ coef
        return (
            np.sum(sample_weight * (np.logaddexp(0, logits) - labels * logits))
            + penalty @ (coef - prior_coef) ** 2 / 2
        )

    coef = prior_coef
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coef)
        gradient = design.T @ (sample_weight * (probs - labels)) + penalty * (
            coef - prior_coef
        )
        hessian = (design.T * (sample_weight * probs * (1 - probs))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coef)
        while loss(coef - step) > current_loss and np.abs(step).max() >= _TOLERANCE:
            step /= 2
        coef = coef - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return LinearModel(coef[:-1], float(coef[-1]))


@dataclass(frozen=True)
class SparseColumns:
    """A sparse matrix whose entries are sorted by column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        shape: tuple[int, int],
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> Self:
        order = np.argsort(columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(columns, minlength=shape[1]))
        return cls(shape[0], rows[order], columns[order], values[order], offsets)

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[index], self.bounds[index + 1])
        return self.rows[span], self.values[span]

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return sum_by(
            self.columns, self.values * row_weights[self.rows], len(self.bounds) - 1
        )


def fit_paired(
    examples: SparseColumns,
    labels: np.ndarray,
    pair_diffs: SparseColumns,
    penalties: np.ndarray,
) -> LinearModel:
    """Fit non-negative weights ``w`` by coordinate descent, minimising

        log loss of the examples + penalties . (w + w^2 / 3) + |pair_diffs w|^2

    The L1 term keeps the weights sparse, and the L2 term spreads weight across correlated features.
    Each row of ``pair_diffs`` is the difference between two inputs that should have the same logit.
    """
    weights = np.zeros(len(penalties))
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    logits = np.full(examples.height, intercept)
    logit_diffs = np.zeros(pair_diffs.height)
    for _ in range(_MAX_SWEEPS):
        probs = sigmoid(logits)
        gradients = (
            examples.weighted_sums(probs - labels)
            + 2 * pair_diffs.weighted_sums(logit_diffs)
            + penalties
        )
        max_step = 0.0
        for feature in np.flatnonzero((weights > 0) | (gradients < 0)):
            (rows, values), (pairs, differences) = examples.column(
                feature
            ), pair_diffs.column(feature)
            row_probs = sigmoid(logits[rows])
            gradient = (
                values @ (row_probs - labels[rows])
                + 2 * differences @ logit_diffs[pairs]
            )
            hessian = (
                values**2 @ (row_probs * (1 - row_probs))
                + 2 * differences @ differences
            )
            gradient += penalties[feature] * (1 + 2 * weights[feature] / 3)
            hessian += penalties[feature] * 2 / 3
            step = max(_damped_newton_step(gradient, hessian), -weights[feature])
            weights[feature] += step
            logits[rows] += step * values
            logit_diffs[pairs] += step * differences
            max_step = max(max_step, abs(step))
        if not len(labels):
            break
        probs = sigmoid(logits)
        gradient = (probs - labels).sum() + _INTERCEPT_PENALTY * intercept
        step = _damped_newton_step(gradient, probs @ (1 - probs) + _INTERCEPT_PENALTY)
        intercept = intercept + step
        logits = logits + step
        if max(max_step, abs(step)) < _TOLERANCE:
            break
    return LinearModel(weights, float(intercept))


def _damped_newton_step(gradient: float, hessian: float) -> float:
    """Return a Newton step, clipped to [-1, 1] because the curvature of the log loss changes quickly."""
    return min(max(-gradient / (hessian + 1e-9), -1.0), 1.0)
