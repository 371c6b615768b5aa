"""A small logistic regression for bounded samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights (last one: intercept) of a ridge-regularised logistic regression, by Newton
    steps.  With one class only, the weights give that class's smoothed share everywhere."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    penalty = ridge * np.eye(design.shape[1])
    penalty[-1, -1] = 1e-9
    for _ in range(steps):
        chance = sigmoid(design @ weights)
        gradient = design.T @ (labels - chance) - penalty @ weights
        curvature = (design * (chance * (1 - chance))[:, None]).T @ design + penalty
        step = np.linalg.solve(curvature, gradient)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))
