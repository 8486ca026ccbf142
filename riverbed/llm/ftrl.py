"""Follow-the-regularised-leader (FTRL-proximal) logistic regression on sparse rows.

Every coordinate has its own learning rate, which shrinks with the squared gradients
it has seen. The L1 penalty keeps weights at exactly zero until the evidence for them
exceeds it, so the fitted model is compact; the L2 penalty shrinks the others.
"""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Multinomial model; two classes need only one column."""

    def __init__(self, features: int, classes: int, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(self, rows=slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, rows: np.ndarray, values: np.ndarray, target: np.ndarray) -> None:
        """One step on one example: its distinct feature rows, their values, and the wanted probabilities."""
        w = self.weights(rows)
        error = probabilities(values @ w) - target
        gradient = values[:, None] * error
        n = self.n[rows]
        grown = n + gradient ** 2
        self.z[rows] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[rows] = grown


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis; the logistic function if it has one entry."""
    if scores.shape[-1] == 1:
        return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)
