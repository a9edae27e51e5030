"""Cumulative-link regression on a bounded sample: P(label > k) = logistic(x . w - threshold[k]).

All thresholds share the weights w (McCullagh, "Regression Models for Ordinal Data", 1980). With two
classes this reduces to logistic regression.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 500
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-9


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``width`` columns, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def fit_cumulative_logit(
    features: SparseMatrix, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds for labels 0, 1, ..., each of which must occur."""
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    base_logits = np.log(cdf / (1 - cdf))

    # Parameterizing by the first threshold and the log of each gap keeps the thresholds ordered.
    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, (first, *log_gaps) = params[: features.width], params[features.width :]
        return weights, np.cumsum([first, *np.exp(log_gaps)])

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        latent = np.bincount(
            features.rows, features.values * weights[features.columns], len(labels)
        )
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        upper = cutpoints[labels + 1] - latent
        lower = cutpoints[labels] - latent
        # P(label) = logistic(upper) * logistic(-lower) * (1 - exp(lower - upper)), in log space.
        upper_loss = np.logaddexp(0, -upper)
        lower_loss = np.logaddexp(0, lower)
        gap_factor = -np.expm1(lower - upper)
        grad_upper = np.expm1(-upper_loss) + 1 - 1 / gap_factor
        grad_lower = -np.expm1(-lower_loss) - 1 + 1 / gap_factor
        grad_entries = -(grad_upper + grad_lower)[features.rows] * features.values
        grad_weights = (
            np.bincount(features.columns, grad_entries, features.width)
            + ridge * weights
        )
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        loss = (
            np.sum(upper_loss + lower_loss - np.log(gap_factor))
            + ridge * (weights @ weights) / 2
        )
        return loss, np.concatenate([grad_weights, grad_gaps])

    initial_params = np.concatenate(
        [np.zeros(features.width), base_logits[:1], np.log(np.diff(base_logits))]
    )
    # A trial step may overflow; its loss is then non-finite and the line search backtracks.
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        return unpack_params(_minimize(compute_loss_and_grad, initial_params))


def _minimize(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, grad = objective(params)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(grad, history)
        if -(step @ grad) <= _TOLERANCE * (1 + loss):
            break
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (step @ grad):
            step = step / 2
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ grad) / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - (grad_diff @ grad) / (step @ grad_diff)) * step
    return grad
