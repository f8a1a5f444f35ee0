"""A small convolutional network that classifies windows of bytes.

The layers are a byte embedding, convolutions of several kernel sizes, global max pooling and a
softmax output (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
"""

from collections.abc import Sequence

import numpy as np

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_EMBEDDING_SIZE = 8
# Small enough for a batch's activations to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32


class ByteNetwork:
    """A byte-level CNN with ``filters`` filters per kernel size, in one zero-padded matrix."""

    def __init__(
        self,
        num_classes: int,
        kernel_sizes: Sequence[int] = (2, 3, 5),
        filters: int = 16,
        seed: int = 0,
    ):
        self._rng = np.random.default_rng(seed)
        self._width = max(kernel_sizes)
        taps = np.repeat(np.arange(self._width), _EMBEDDING_SIZE)
        self._used_taps = taps[:, None] < np.repeat(kernel_sizes, filters)
        num_features = len(kernel_sizes) * filters
        initial_weights = {
            "embedding": self._rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            "filters": self._rng.normal(0, 0.2, self._used_taps.shape)
            * self._used_taps,
            "filter_bias": np.zeros(num_features),
            "output": self._rng.normal(0, 0.1, (num_features, num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.weights["filter_bias"])), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int = 800,
        batch_size: int = 64,
    ) -> None:
        """Minimize cross-entropy with Adam, randomly truncating windows to simulate short texts."""
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        length = windows.shape[1]
        for step in range(1, steps + 1):
            indices = self._rng.integers(len(windows), size=batch_size)
            mask = np.arange(length) < self._rng.integers(
                4, 2 * length, (batch_size, 1)
            )
            gradients = self.gradients(
                np.where(mask, windows[indices], PADDING), labels[indices]
            )
            step_size = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to all weights."""
        patches, activations = self._convolve(windows)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.weights["output"].T * (hidden > 0))[
            :, :, None
        ]

        # Max pooling backpropagates only through each filter's argmax position.
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        byte_ids = self._tapped_bytes(windows)[max_positions, rows].ravel()
        grad_embed = (grad_pooled * self.weights["filters"].T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_embed.T], axis=1
            ),
            "filters": (patches[max_positions, rows] * grad_pooled).sum(axis=0).T
            * self._used_taps,
            "filter_bias": grad_pooled.sum(axis=(0, 2)),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _tapped_bytes(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes covered by the widest filter, indexed by position, window and tap."""
        padded = np.full((windows.shape[1] + self._width - 1, len(windows)), PADDING)
        padded[: windows.shape[1]] = windows.T
        return np.lib.stride_tricks.sliding_window_view(padded, self._width, axis=0)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filters = self.weights["filters"]
        output_shape = (*windows.T.shape, -1)
        patches = self.weights["embedding"].take(self._tapped_bytes(windows), axis=0)
        activations = patches.reshape(-1, len(filters)) @ filters
        return patches.reshape(output_shape), activations.reshape(output_shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
