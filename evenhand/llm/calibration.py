"""Logistic regression for data that fits on one machine, such as samples and pattern counts."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving.

    Targets must be in [0, 1]. To fit an intercept, include a column of ones in ``features``.
    Empty input returns all-zero coefficients.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + 0.5 * penalty * coefficients @ coefficients

    coef = np.zeros(features.shape[1])
    for _ in range(100):
        p = sigmoid(features @ coef)
        gradient = features.T @ (weights * (p - targets)) + penalty * coef
        hessian = (features.T * (weights * p * (1 - p))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(coef)), gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
        if np.abs(step).max() < 1e-9:
            break
    return coef
