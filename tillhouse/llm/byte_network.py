"""A byte-level CNN text classifier (based on Kim, 2014), implemented in NumPy.

Each window of bytes passes through an embedding layer, convolutional filters of several widths, max-over-time
pooling, and a softmax layer that outputs class probabilities.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 64
FILTER_WIDTHS = np.repeat([2, 3, 4, 5], 16)
PADDING = b"\xff"
_MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
_WINDOW_BYTES = WINDOW + _MAX_FILTER_WIDTH - 1
_EMBEDDING_DIM = 8
_BATCH_SIZE = 64
# All filters share one matrix. The mask zeroes the weights beyond each filter's width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_DIM)[:, None] < FILTER_WIDTHS
).astype(np.float32)


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, num_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        num_filters = len(FILTER_WIDTHS)
        params = (
            rng.normal(0, 1, (256, _EMBEDDING_DIM)),
            rng.normal(0, 1, _FILTER_MASK.shape)
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(axis=0)),
            np.zeros(num_filters),
            rng.normal(0, 0.01, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window, computed in batches that fit the CPU cache."""
        batches = (
            windows[start : start + _BATCH_SIZE]
            for start in range(0, len(windows), _BATCH_SIZE)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[2].max(axis=0) for batch in batches])
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to the argmax position."""
        byte_ids, patches, activations = self._convolve(windows)
        features, logit_grads = self._classify(activations.max(axis=0))
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        feature_grads = (logit_grads @ self.weights.T) * (features > 0)

        max_indices = activations.argmax(axis=0), np.arange(len(labels))[:, None]
        embedding_grads = (feature_grads[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        pooled_byte_ids = byte_ids[max_indices].ravel()
        return ByteNetwork(
            np.column_stack(
                [
                    np.bincount(pooled_byte_ids, column, minlength=256)
                    for column in embedding_grads.T
                ]
            ),
            np.einsum("wfk,wf->kf", patches[max_indices], feature_grads) * _FILTER_MASK,
            feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input bytes, their embeddings and the filter activations, indexed by position and window."""
        byte_ids = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(byte_ids, axis=0).reshape(
            WINDOW, len(windows), -1
        )
        activations = patches.reshape(WINDOW * len(windows), -1) @ self.filters
        return byte_ids, patches, activations.reshape(WINDOW, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows and the index of each text's first window. Every byte starts exactly one convolution."""
    counts = np.array([max(1, -(-len(text) // WINDOW)) for text in texts])
    padded = b"".join(
        text.ljust((count + 1) * WINDOW, PADDING)
        for text, count in zip(texts, counts.tolist())
    )
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), _WINDOW_BYTES)[
        ::WINDOW
    ]
    return (
        windows[np.arange(counts.sum()) + np.arange(len(texts)).repeat(counts)],
        counts.cumsum() - counts,
    )


def train_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on random windows. About half are truncated so the model also learns to classify short texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.initial(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    lengths = np.array([len(text) for text in texts])
    corpus = np.frombuffer(b"".join(texts) + PADDING, np.uint8)
    text_starts = lengths.cumsum() - lengths
    offsets = np.arange(_WINDOW_BYTES)
    for step in range(1, steps + 1):
        idx = rng.integers(len(texts), size=2 * _BATCH_SIZE)
        sizes = np.minimum(
            rng.integers(8, 2 * _WINDOW_BYTES, len(idx)), _WINDOW_BYTES
        ).clip(max=lengths[idx])
        starts = text_starts[idx] + rng.integers(lengths[idx] - sizes + 1)
        windows = corpus[
            np.where(offsets < sizes[:, None], starts[:, None] + offsets, -1)
        ]
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            network,
            network.gradients(windows, labels[idx]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
