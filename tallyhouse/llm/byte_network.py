"""A small byte-level CNN text classifier with multiple filter widths, max pooling and a softmax output."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import enumerate_runs
from tallyhouse.llm.learning import optimize_adam, softmax

WINDOW = 96
FILTER_WIDTHS = np.repeat([2, 3, 5], 16)
_MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
_EMBEDDING_SIZE = 8
_PADDING_ID = 256
# Sized so that a batch's activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. All filters are stored in one matrix, with narrower filters zero-padded at the end."""

    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int = 0,
    ) -> "ByteNetwork":
        """Train on non-empty texts labelled 0, 1, ..., sampling windows with random offsets and lengths."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        filter_mask = (
            np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
            < FILTER_WIDTHS * _EMBEDDING_SIZE
        )
        network = cls(
            0.3 * rng.standard_normal((_PADDING_ID + 1, _EMBEDDING_SIZE), np.float32),
            0.2 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask,
            0.1
            * rng.standard_normal((len(FILTER_WIDTHS), len(class_counts)), np.float32),
            np.zeros(len(class_counts), np.float32),
        )
        class_balanced_probs = 1 / (class_counts[labels] * len(class_counts))

        def compute_batch_gradients() -> list[np.ndarray]:
            rows = rng.choice(len(labels), _WINDOWS_PER_BATCH, p=class_balanced_probs)
            lengths = rng.integers(WINDOW // 6, 2 * WINDOW, len(rows)).clip(
                max=np.diff(offsets)[rows]
            )
            starts = rng.integers(
                offsets[rows], offsets[rows + 1] - lengths, endpoint=True
            )
            embedding_grad, filter_grad, *other_grads = network.gradients(
                _extract_ngrams(data, starts, starts + lengths), labels[rows]
            )
            return [embedding_grad, filter_grad * filter_mask, *other_grads]

        optimize_adam(
            [network.embedding, network.filters, network.output, network.bias],
            compute_batch_gradients,
            steps,
            rate=0.02,
        )
        return network

    def classify(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's class probabilities, averaged over all its windows and weighted by their byte length."""
        lengths = np.diff(offsets)
        text_indices, window_indices = enumerate_runs(-(-lengths // WINDOW))
        starts = offsets[text_indices] + window_indices * WINDOW
        ends = offsets[text_indices + 1]
        pooled = np.empty((len(text_indices), len(FILTER_WIDTHS)), np.float32)
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(
                _extract_ngrams(data, starts[batch], ends[batch])
            )[1].max(axis=0)
        window_weights = np.minimum(ends - starts, WINDOW) / lengths[text_indices]
        weighted_probs = softmax(pooled @ self.output + self.bias).T * window_weights
        return np.column_stack(
            [
                np.bincount(text_indices, class_probs, len(lengths))
                for class_probs in weighted_probs
            ]
        )

    def gradients(self, ngrams: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient for each weight array. Only each filter's argmax backpropagates."""
        inputs, activations = self._convolve(ngrams)
        pooled = activations.max(axis=0)
        max_indices = (activations.argmax(axis=0), np.arange(len(labels))[:, None])
        logit_grad = softmax(pooled @ self.output + self.bias)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        pooled_grad = logit_grad @ self.output.T
        input_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        argmax_bytes = ngrams[max_indices].ravel()
        return [
            np.column_stack(
                [
                    np.bincount(argmax_bytes, column, _PADDING_ID + 1)
                    for column in input_grad.T
                ]
            ),
            np.einsum("wfi,wf->if", inputs[max_indices], pooled_grad),
            pooled.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _convolve(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return inputs.reshape(*ngrams.shape[:2], -1), (inputs @ self.filters).reshape(
            *ngrams.shape[:2], -1
        )


def _extract_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by position and window and padded past ``ends``."""
    positions = starts + np.arange(WINDOW + _MAX_FILTER_WIDTH - 1)[:, None]
    token_ids = np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING_ID)
    )
    return sliding_window_view(token_ids, _MAX_FILTER_WIDTH, axis=0)
