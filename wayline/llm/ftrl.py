"""Logistic regression over sparse binary features, trained with FTRL-Proximal on one shard of examples.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with the per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`.

    Rare features therefore learn quickly. A weight is exactly zero while its accumulator `z` satisfies `|z| <= l1`.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1
    epochs: int = 5

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        values: np.ndarray,
        emphasis: float = 1.0,
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return its weights and intercept.

        Each example lists its distinct feature indices, and feature `i` has the value `values[i]`.
        `emphasis` is the positive class weight. Zero-valued features have no gradient and are skipped.
        """
        # Model the intercept as an extra feature, starting from the prior log-odds of the labels.
        intercept_index = np.array([len(values)], np.int32)
        values = np.append(values, np.float32(1))
        prior_log_odds = math.log(
            emphasis * (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        is_nonzero = values != 0
        values = values[is_nonzero]
        coordinates = np.cumsum(is_nonzero, dtype=np.int32) - 1
        nonzero_positions = [
            np.flatnonzero(is_nonzero.take(np.append(example, intercept_index))).astype(
                np.min_scalar_type(len(example))
            )
            for example in examples
        ]
        z, grad_sq_sums = np.zeros((2, len(values)), np.float32)
        for _ in range(self.epochs):
            for example, positions, label in zip(
                examples, map(np.intp, nonzero_positions), labels.tolist()
            ):
                features = np.concatenate((example, intercept_index))
                active = coordinates.take(features[positions]).astype(np.intp)
                old_z = z[active]
                old_sq_sums = grad_sq_sums[active]
                inputs = values[active]
                weights = self._weights(old_z, old_sq_sums)
                margin = prior_log_odds + _sparse_dot(
                    weights, inputs, positions, len(features)
                )
                gradients = (
                    float(sigmoid(margin) - label) * (emphasis if label else 1) * inputs
                )
                grad_sq_sums[active] = new_sq_sums = old_sq_sums + gradients**2
                z[active] = (
                    old_z
                    + gradients
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        weights = np.zeros(len(is_nonzero), np.float32)
        weights[is_nonzero] = self._weights(z, grad_sq_sums)
        return weights[:-1], prior_log_odds + float(weights[-1])

    def stays_at_zero(
        self, values: np.ndarray, counts: np.ndarray, emphasis: float = 1.0
    ) -> np.ndarray:
        """Return a mask of features whose `|z|` would stay within `l1` even if all their examples were always misclassified.

        Feature `i` occurs in `counts[0, i]` negative and `counts[1, i]` positive examples, whose gradients have
        opposite signs.
        """
        z_bound = np.maximum(counts[0], emphasis * counts[1]) * np.abs(values)
        # Allow for rounding error, which can increase `|z|` on each update.
        z_bound += counts.sum(axis=0) * (8 * np.finfo(np.float32).eps * self.l1)
        return self.epochs * z_bound <= self.l1

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def _sparse_dot(
    weights: np.ndarray, inputs: np.ndarray, positions: np.ndarray, length: int
) -> np.floating:
    """Return the dot product of two vectors that are zero outside `positions`.

    The vectors are densified because floating-point rounding depends on the position of each term.
    """
    dense_weights = np.zeros(length, weights.dtype)
    dense_inputs = np.zeros(length, inputs.dtype)
    dense_weights[positions], dense_inputs[positions] = weights, inputs
    return dense_weights @ dense_inputs


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
