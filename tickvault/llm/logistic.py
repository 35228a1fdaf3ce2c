"""Small logistic models, fitted on a bounded sample and applied by column arithmetic."""

from __future__ import annotations

import numpy as np


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The model's probability for each row of ``features``; the last weight is the constant."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -40, 40)))


def fit(features: np.ndarray, target: np.ndarray, row_weights: np.ndarray | None = None, ridge: float = 0.1,
        rounds: int = 40) -> np.ndarray:
    """Weights by Newton's method with a ridge on all but the constant.

    ``target`` may be anything from 0 to 1. Without rows all weights are 0.
    """
    rows = np.column_stack([features, np.ones(len(features))])
    worth = np.ones(len(rows)) if row_weights is None else row_weights
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([ridge] * (rows.shape[1] - 1) + [1e-3])
    for _ in range(rounds if len(rows) else 0):
        guess = probability(features, weights)
        slope = rows.T @ (worth * (target - guess)) - penalty @ weights
        curve = (rows * (worth * np.maximum(guess * (1 - guess), 1e-6))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights
