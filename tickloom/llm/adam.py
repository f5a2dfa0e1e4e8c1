"""Adam optimiser for gradient-based model training."""

import numpy as np

# Each step makes about a dozen passes over the weights, so process them in chunks that fit in the CPU cache.
_UPDATE_CHUNK_SIZE = 2**15


class Adam:
    """In-place gradient ascent on an array (Kingma and Ba, 2015). ``lr_scales`` scales the learning rate per weight."""

    def __init__(self, weights: np.ndarray, lr_scales: np.ndarray | float = 1.0):
        self._weights = weights
        self._paces = np.broadcast_to(
            np.asarray(lr_scales, weights.dtype), weights.shape
        )
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self.steps = 0

    def ascend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        bias_corrected_lr = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for start in range(0, len(gradient), _UPDATE_CHUNK_SIZE):
            chunk = slice(start, start + _UPDATE_CHUNK_SIZE)
            grad = gradient[chunk]
            first_moment = self._mean[chunk]
            second_moment = self._square[chunk]
            delta = grad - first_moment
            first_moment += np.multiply(delta, 0.1, out=delta)
            np.square(grad, out=delta)
            delta -= second_moment
            second_moment += np.multiply(delta, 0.01, out=delta)

            update = bias_corrected_lr * self._paces[chunk]
            denominator = second_moment + 1e-6
            update *= first_moment
            update /= np.sqrt(denominator, out=denominator)
            self._weights[chunk] += update
