"""The Adam optimiser (Kingma and Ba, 2015) for the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.999
_EPSILON = 1e-8


class Adam:
    """Updates ``parameters`` in place, with linear learning rate decay to zero over ``n_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._learning_rate = learning_rate
        self._n_steps = n_steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update. ``gradients`` must be in the same order as the parameters."""
        step_size = self._learning_rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        step_size *= (1 - _BETA2**self._taken) ** 0.5 / (1 - _BETA1**self._taken)
        states = zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        )
        for param, first_moment, second_moment, gradient in states:
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
