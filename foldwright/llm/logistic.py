"""L2-regularized logistic regression for a bounded sample with few features."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def minimize_logistic_loss(
    signed_rows: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Find the ``w`` minimizing ``sum(log(1 + exp(-row @ w))) + penalty / 2 * |w - prior|^2`` by Newton's method."""

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0.0, -(signed_rows @ candidate)).sum()
            + penalty / 2 * ((candidate - prior) ** 2).sum()
        )

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        residuals = sigmoid(-(signed_rows @ weights))
        hessian = (
            signed_rows.T * (residuals * (1 - residuals))
        ) @ signed_rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, residuals @ signed_rows - penalty * (weights - prior)
        )
        current_loss = compute_loss(weights)
        while np.abs(step).max() > 1e-8 and compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-8:
            break
    return weights
