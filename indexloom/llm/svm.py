"""A linear support vector machine for training sets that fit in memory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_NEWTON_STEPS = 30


class Examples(NamedTuple):
    """Feature rows that share a class label (``sign``, 1 or -1) and a margin violation penalty (``cost``)."""

    features: np.ndarray
    sign: int
    cost: float


def fit_svm(examples: Sequence[Examples]) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using Newton's method (Keerthi and DeCoste, 2005).

    Return the feature weights followed by the bias.
    """
    signed_features = np.vstack(
        [
            sign * np.pad(rows, ((0, 0), (0, 1)), constant_values=1)
            for rows, sign, _ in examples
        ]
    )
    costs = np.concatenate([np.full(len(rows), cost) for rows, _, cost in examples])

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights + costs @ (1 - signed_features @ weights).clip(min=0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        is_active = signed_features @ weights < 1
        scales = np.sqrt(costs[is_active])
        support = signed_features[is_active] * scales[:, None]
        step = (
            np.linalg.solve(
                support.T @ support + np.eye(len(weights)), scales @ support
            )
            - weights
        )
        previous_loss = objective(weights)
        while (loss := objective(weights + step)) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - loss < 1e-4 * previous_loss:
            break
    return weights
