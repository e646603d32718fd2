"""Logistic regression on a bounded sample, for fitting small models and calibrating scores."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def with_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([*columns, np.ones(len(columns[0]))])


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 1.0,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit coefficients using the damped Newton method with L2 regularization toward `prior`.

    With no training rows, the result equals `prior`.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(counts * (np.logaddexp(0, logits) - labels * logits))
        return log_loss + l2_penalty * np.sum((weights - prior) ** 2) / 2

    weights = np.array(prior, float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        scaled = features * np.sqrt(counts * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
