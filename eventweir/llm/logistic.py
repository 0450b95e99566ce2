"""Logistic regression for datasets that fit in memory on a single machine."""

import numpy as np

_MAX_NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method with step halving.

    Returns the intercept followed by the feature weights. Targets may be any probability, and
    `sample_weights` gives the number of observations each row represents.
    """
    design = np.column_stack([np.ones(len(features)), features])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * (probs - targets)) + ridge * weights
        hessian = design.T * (
            sample_weights * probs * (1 - probs)
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
