"""A linear-chain conditional random field (CRF) with binary labels: bad and good.

A labeling's score is the sum of ``emissions`` over its good items, plus ``coupling`` for each adjacent pair with the
same label (Lafferty, McCallum and Pereira, 2001, "Conditional Random Fields"). Multiple sequences are concatenated in
one array; ``is_start`` marks the first item of each.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 60.0
_MAX_STEPS = 300
_GRADIENT_TOLERANCE = 1e-5


class Posterior(NamedTuple):
    """Marginals of the good label, the expected number of same-label adjacent pairs, and the log partition function."""

    good: np.ndarray
    agreements: float
    log_partition: float


def _compute_forward_messages(
    odds: np.ndarray, is_start: np.ndarray, transition_odds: float
) -> np.ndarray:
    """Return each item's forward message: the odds of the good label given the preceding items in its sequence."""
    messages, message = [], 1.0
    for item_odds, is_first in zip(odds.tolist(), is_start.tolist(), strict=True):
        message = 1.0 if is_first else message
        messages.append(message)
        belief = item_odds * message
        message = (transition_odds * belief + 1) / (belief + transition_odds)
    return np.array(messages)


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, coupling: float
) -> Posterior:
    """Run exact inference in linear time. Messages are bounded odds, so long sequences cannot underflow."""
    odds, transition_odds = (
        np.exp(np.clip(value, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        for value in (emissions, coupling)
    )
    is_end = np.roll(is_start, -1)
    forward = odds * _compute_forward_messages(odds, is_start, float(transition_odds))
    backward = _compute_forward_messages(
        odds[::-1], is_end[::-1], float(transition_odds)
    )[::-1]
    belief = forward * backward

    left = forward[~is_end]
    right = (odds * backward)[~is_start]
    agree_weight = transition_odds * (1 + left * right)
    log_partition = np.log(forward + np.where(is_end, 1, transition_odds)).sum()
    return Posterior(
        belief / (1 + belief),
        (agree_weight / (agree_weight + left + right)).sum(),
        log_partition,
    )


def objective(
    params: np.ndarray,
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized mean negative log-likelihood and its gradient.

    ``params`` holds the feature weights followed by the coupling.
    """
    emissions = features @ params[:-1]
    coupling = params[-1]
    posterior = forward_backward(emissions, is_start, coupling)
    agreements = np.count_nonzero((labels == np.roll(labels, 1)) & ~is_start)
    observed_score = (
        np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) @ labels
        + coupling * agreements
    )
    gradient = np.append(
        (posterior.good - labels) @ features, posterior.agreements - agreements
    )
    loss = (posterior.log_partition - observed_score) / len(
        labels
    ) + penalty / 2 * params @ params
    return loss, gradient / len(labels) + penalty * params


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a smooth, strictly convex function using BFGS with backtracking line search."""
    inv_hessian = identity = np.eye(len(params))
    loss, gradient = loss_fn(params)
    for _ in range(_MAX_STEPS):
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        step = -inv_hessian @ gradient
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := gradient_delta @ step) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inv_hessian = (
            projection @ inv_hessian @ projection.T + np.outer(step, step) / curvature
        )
    return params


def fit(
    features: np.ndarray, is_start: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the feature weights and coupling that maximize the regularized likelihood of ``labels``."""
    optimum = _minimize(
        lambda params: objective(params, features, is_start, labels, penalty),
        np.zeros(features.shape[1] + 1),
    )
    return optimum[:-1], float(optimum[-1])
