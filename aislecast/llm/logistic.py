"""In-memory logistic regression for small datasets."""

import numpy as np

_MAX_ITERATIONS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the weights that minimise L2-regularised log loss, using damped Newton steps.

    Targets may be probabilities. ``sample_weight`` is the number of examples each row represents.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weight * (predicted - targets)) + l2_penalty * weights
        )
        hessian = (
            features.T * (sample_weight * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-10 * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_ITERATIONS} steps"
    )
