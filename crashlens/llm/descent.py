"""Gradient descent for the small text models that are trained here."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray,
             steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Adam with a step size that falls to zero; ``gradient`` covers all rows."""
    x, m, v = start.astype(float).copy(), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        x -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-9)
    return x


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))
