"""A small byte-level convolutional classifier for fixed-length windows, based on Kim (2014).

The network consists of a byte embedding, 1D convolutions with several kernel widths, global max pooling over the
window, and a softmax layer that outputs class probabilities.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
KERNEL_WIDTHS = (2, 3, 5)
# Read a few bytes past the window so that the widest kernel can be applied at every position in it.
READ_BYTES = WINDOW_BYTES + max(KERNEL_WIDTHS) - 1
EMBEDDING_SIZE = 8
PAD_TOKEN_ID = 256

WINDOWS_PER_BATCH = 64
LEARNING_RATE = 0.02
# Fraction of training windows to truncate, so that the network learns to classify short texts, with lower confidence.
TRUNCATION_RATE = 0.3


def extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per window, beginning at its start offset and padded past the end of its text."""
    positions = starts + np.arange(READ_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int64(PAD_TOKEN_ID)
    )


class ByteConvNet:
    def __init__(
        self, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ):
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in, fan_out), np.float32) * fan_in**-0.5

        self.embedding = (
            rng.standard_normal((PAD_TOKEN_ID + 1, EMBEDDING_SIZE), np.float32) * 0.1
        )
        self.kernels = [
            init_weights(width * EMBEDDING_SIZE, filters_per_width)
            for width in KERNEL_WIDTHS
        ]
        self.filter_bias = np.zeros(len(KERNEL_WIDTHS) * filters_per_width, np.float32)
        self.output = init_weights(len(self.filter_bias), num_classes)
        self.output_bias = np.zeros(num_classes, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            *self.kernels,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, indexed by (position, window, filter)."""
        patches = self.embedding.take(
            sliding_window_view(windows, max(KERNEL_WIDTHS), axis=0), axis=0
        )
        patches = patches.reshape(-1, max(KERNEL_WIDTHS) * EMBEDDING_SIZE)
        shape = (WINDOW_BYTES, windows.shape[1], -1)
        return [
            (patches[:, : len(kernel)] @ kernel).reshape(shape)
            for kernel in self.kernels
        ]

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            + self.filter_bias,
            0,
        )
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps)
        window_idx = np.arange(len(labels))
        grad_logits[window_idx, labels] -= 1
        grad_logits /= len(labels)
        grad_features = grad_logits @ self.output.T * (features > 0)

        grad_embedding = np.zeros_like(self.embedding)
        grad_kernels = []
        by_width = zip(
            KERNEL_WIDTHS,
            self.kernels,
            feature_maps,
            np.hsplit(grad_features, len(KERNEL_WIDTHS)),
        )
        for width, kernel, feature_map, grad_pooled in by_width:
            # Max pooling backpropagates the gradient only to the argmax position.
            argmax_tokens = windows[
                feature_map.argmax(axis=0)[:, :, None] + np.arange(width),
                window_idx[:, None, None],
            ]
            patches = self.embedding[argmax_tokens]
            grad_kernels.append(
                np.einsum("bfwe,bf->wef", patches, grad_pooled).reshape(kernel.shape)
            )
            np.add.at(
                grad_embedding,
                argmax_tokens,
                (grad_pooled[:, :, None] * kernel.T).reshape(patches.shape),
            )
        return [
            grad_embedding,
            *grad_kernels,
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in self.parameters()
        ]
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(labels), size=WINDOWS_PER_BATCH)
            is_truncated = rng.random(WINDOWS_PER_BATCH) < TRUNCATION_RATE
            lengths = np.where(
                is_truncated,
                rng.integers(4, WINDOW_BYTES // 2, WINDOWS_PER_BATCH),
                READ_BYTES,
            )
            batch = np.where(
                np.arange(READ_BYTES)[:, None] < lengths,
                windows[:, batch_idx],
                PAD_TOKEN_ID,
            )
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(batch, labels[batch_idx])
            for parameter, gradient, (first_moment, second_moment) in zip(
                self.parameters(), gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
