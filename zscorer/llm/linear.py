"""A small logistic regression, for models fitted on a bounded number of rows."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(
    features: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 0.01, turns: int = 25
) -> tuple[np.ndarray, float]:
    """Coefficients and intercept by Newton's method; targets may be probabilities."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(turns):
        p = logistic(x @ beta)
        slope = x.T @ (weight * (target - p)) - ridge * beta
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return beta[:-1], float(beta[-1])


def fit_logistic_of_sets(
    sets: list[np.ndarray], features: int, target: np.ndarray, weight: np.ndarray, penalty: float = 0.01, turns: int = 25
) -> tuple[np.ndarray, float]:
    """The same model where each row is the set of its features, of which there may be very many.

    Newton's steps are found by conjugate gradients, which only need products with the rows.
    """
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # The intercept is one more feature, which every row has.
    column = np.concatenate([*(np.asarray(s, np.int64) for s in sets), np.full(len(sets), features)])
    row = np.append(row, np.arange(len(sets)))
    ridge = np.append(np.full(features, penalty), 1e-6)
    beta = np.zeros(features + 1)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.bincount(column, values[row], features + 1)

    def scores(beta: np.ndarray) -> np.ndarray:
        return np.bincount(row, beta[column], len(sets))

    for _ in range(turns):
        p = logistic(scores(beta))
        slope = sums(weight * (target - p)) - ridge * beta
        curve = weight * np.maximum(p * (1 - p), 1e-6)
        scale = 1 / (sums(curve) + ridge)
        step, rest = np.zeros_like(beta), slope.copy()
        way = scale * rest
        size = rest @ way
        for _ in range(200):
            if size < 1e-14:
                break
            bent = sums(curve * scores(way)) + ridge * way
            length = size / (way @ bent)
            step += length * way
            rest -= length * bent
            size, before = rest @ (scale * rest), size
            way = scale * rest + size / before * way
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return beta[:-1], float(beta[-1])
