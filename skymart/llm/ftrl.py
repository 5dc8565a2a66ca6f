"""Logistic regression with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)."""

from dataclasses import dataclass

import numpy as np

# Skip the update for examples whose absolute prediction error is below this tolerance.
_NEGLIGIBLE_ERROR = 2e-3


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A weight is exactly 0
    while the magnitude of its adjusted gradient sum is at most ``l1``.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 4


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


class FtrlLearner:
    """Online learner that tracks each coordinate's adjusted gradient sum (z) and gradient L2 norm (sqrt(n))."""

    def __init__(self, num_features: int, settings: FtrlSettings):
        self._settings = settings
        self._sums, self._roots, self.weights = np.zeros((3, num_features), np.float32)

    def learn(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: bool,
        sample_weight: float = 1.0,
    ) -> None:
        """Update the weights from one sparse example. ``indices`` must not contain duplicates."""
        settings = self._settings
        weights = self.weights.take(indices)
        error = float(sigmoid((weights * values).sum())) - label
        if abs(error) < _NEGLIGIBLE_ERROR:
            return
        gradients = sample_weight * error * values
        sqrt_n = self._roots.take(indices)
        new_sqrt_n = np.sqrt(sqrt_n**2 + gradients**2)
        z = (
            self._sums.take(indices)
            + gradients
            - (new_sqrt_n - sqrt_n) / settings.alpha * weights
        )
        self._sums[indices], self._roots[indices] = z, new_sqrt_n
        thresholded_z = z - z.clip(-settings.l1, settings.l1)
        self.weights[indices] = -thresholded_z / (
            (settings.beta + new_sqrt_n) / settings.alpha + settings.l2
        )
