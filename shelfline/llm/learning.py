"""Numerical routines shared by the model-based operators."""

from __future__ import annotations

import numpy as np

_TINY = 1e-300


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def relative_entropy(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the elementwise Kullback-Leibler divergence terms ``p ln(p / q)``, which are 0 where ``p`` is 0."""
    observed = np.maximum(observed, 0)
    return observed * np.log(np.maximum(observed, _TINY) / np.maximum(expected, _TINY))


def bernoulli_divergence(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the KL divergence between the observed and expected Bernoulli rates, in nats per trial."""
    return relative_entropy(observed, expected) + relative_entropy(
        1 - observed, 1 - expected
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior_mean: np.ndarray,
    precision: float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression using damped Newton's method, with a Gaussian prior centred on ``prior_mean``.

    The prior keeps the weights finite on linearly separable data. With no training rows, the result is ``prior_mean``.
    """

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ weights)
        return (
            np.logaddexp(0, -margins).sum()
            + precision / 2 * np.square(weights - prior_mean).sum()
        )

    weights = prior_mean.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + precision * (
            weights - prior_mean
        )
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + precision * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-7 and loss(weights - step) > current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-7:
            break
        weights = weights - step
    return weights
