"""A small convolutional classifier for byte windows: convolution, max pooling and softmax.

Input bytes are one-hot encoded, so each filter is a table with one weight per byte value and
offset, and the convolution is a sum of table lookups.
"""

from dataclasses import dataclass

import numpy as np

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
# Pads a window after the end of its text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

BATCH_WINDOWS = 64
TRAINING_STEPS = 600
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteConvNet:
    """Convolution filters followed by a linear layer over their max-pooled activations.

    `filters` holds one array per filter width, indexed by offset, byte and filter.
    """

    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteConvNet":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [
            init_weights(width, 256, filters_per_width) for width in FILTER_WIDTHS
        ]
        return cls(
            filters,
            init_weights(len(filters) * filters_per_width, num_classes),
            init_weights(num_classes),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.weights)), self.weights.dtype)
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            pooled[batch] = np.hstack(
                [feature_map.max(0) for feature_map in self._responses(windows[batch])]
            )
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each array in `parameters`."""
        feature_maps = self._responses(windows)
        features = np.maximum(
            np.hstack([feature_map.max(0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        # Max pooling backpropagates a filter's gradient only to the bytes at its argmax position.
        feature_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        for filter_grad, feature_map, feature_grad in zip(
            filter_grads, feature_maps, feature_grads
        ):
            max_positions = feature_map.argmax(0)
            for offset, table in enumerate(filter_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(table, (input_bytes, np.arange(table.shape[1])), feature_grad)
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, indexed by position, window and filter."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for bank in self.filters:
            num_positions = len(columns) - len(bank) + 1
            feature_map = bank[0].take(columns[:num_positions], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    columns[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds the same way regardless of which windows share a batch.
        logits = np.einsum("wf,fc->wc", features, self.weights) + self.biases
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)


def to_padded_windows(texts: list[bytes]) -> np.ndarray:
    """Return one padded row per text. Each text must be at most `WINDOW_BYTES` long."""
    padded = b"".join(text.ljust(WINDOW_BYTES, bytes([PADDING_BYTE])) for text in texts)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int = TRAINING_STEPS,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> ByteConvNet:
    """Train a network with Adam on random mini-batches of windows. The result is deterministic."""
    rng = np.random.default_rng(0)
    network = ByteConvNet.untrained(labels.max() + 1, filters_per_width, rng)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter))
        for parameter in network.parameters
    ]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=BATCH_WINDOWS)
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        gradients = network.gradients(windows[batch_indices], labels[batch_indices])
        for parameter, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            parameter -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return network
