"""A small neural network that predicts a word's class from the classes in its context window.

Word classes are arranged in a square grid. A two-level hierarchical softmax predicts the row and
then the column within that row; a flat softmax over all classes would be 32 times larger.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np

GRID_SIZE = 64
NUM_CLASSES = GRID_SIZE * GRID_SIZE

# Pads context positions beyond the start or end of a text.
PADDING_CLASS = NUM_CLASSES

CONTEXT_RADIUS = 2
EMBEDDING_DIM = 12
HIDDEN_DIM = 32

_PARAM_SHAPES = {
    "embeddings": (NUM_CLASSES + 1, EMBEDDING_DIM),
    "mixer": (HIDDEN_DIM, 2 * CONTEXT_RADIUS * EMBEDDING_DIM),
    "row_weights": (GRID_SIZE, HIDDEN_DIM),
    "row_bias": (GRID_SIZE, 1),
    "gates": (HIDDEN_DIM, GRID_SIZE),
    "column_weights": (GRID_SIZE, HIDDEN_DIM),
    "column_bias": (GRID_SIZE, GRID_SIZE),
}
_PARAM_OFFSETS = (0, *accumulate(math.prod(shape) for shape in _PARAM_SHAPES.values()))
_LEARNING_RATE = 0.08

_ONE_HOT_ROWS = np.eye(GRID_SIZE, dtype=np.float32)

# Indices of each class's float pairs in the flattened complex view of the embeddings.
_PAIR_INDICES = np.arange((NUM_CLASSES + 1) * EMBEDDING_DIM // 2).reshape(
    NUM_CLASSES + 1, EMBEDDING_DIM // 2
)


class WindowNetwork:
    """A context-window model whose parameters are views into one flat array, `values`.

    The flat layout makes model replicas easy to average. Activations have one column per example.
    """

    def __init__(self, values: np.ndarray | None = None):
        if values is None:
            self.values = np.zeros(_PARAM_OFFSETS[-1], np.float32)
        else:
            # After unpickling in a task, the dtype of `values` equals NumPy's built-in dtype but
            # is a different object. `copy` would preserve it, making `np.add.at` many times slower.
            self.values = values.astype(values.dtype.type)
        for (name, shape), (start, end) in zip(
            _PARAM_SHAPES.items(), pairwise(_PARAM_OFFSETS)
        ):
            setattr(self, name, self.values[start:end].reshape(shape))

    @classmethod
    def untrained(cls, class_counts: np.ndarray, seed: int) -> WindowNetwork:
        """Initialize a network that predicts the class frequencies regardless of context."""
        network, rng = cls(), np.random.default_rng(seed)
        grid = class_counts.reshape(GRID_SIZE, GRID_SIZE) + 1e-3
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.mixer[:] = rng.normal(0, 0.15, network.mixer.shape)
        network.gates[:] = 1
        network.row_bias[:, 0] = np.log(grid.sum(axis=1) / grid.sum())
        network.column_bias[:] = np.log(grid.T / grid.sum(axis=1))
        return network

    def log_probabilities(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target class in `cells`, given its context.

        Each row of `contexts` holds the `2 * CONTEXT_RADIUS` classes around the target.
        """
        rows, columns = np.divmod(cells, GRID_SIZE)
        _, hidden, gates = self._forward(contexts, rows)
        row_probs = _target_probabilities(self._row_scores(hidden), rows)
        column_probs = _target_probabilities(
            self._column_scores(hidden * gates, rows), columns
        )
        return np.log(row_probs.astype(float) * column_probs + 1e-90)

    def gradient(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss on `cells`, laid out like `values`."""
        rows, columns = np.divmod(cells, GRID_SIZE)
        inputs, hidden, gates = self._forward(contexts, rows)
        grad = WindowNetwork()

        # Backpropagate one softmax at a time, while its gradients are still in the CPU cache.
        logits_grad = _cross_entropy_gradient(self._row_scores(hidden), rows)
        grad.row_weights[:] = logits_grad @ hidden.T
        grad.row_bias[:, 0] = logits_grad.sum(axis=1)
        hidden_grad = self.row_weights.T @ logits_grad

        gated = hidden * gates
        logits_grad = _cross_entropy_gradient(self._column_scores(gated, rows), columns)
        grad.column_weights[:] = logits_grad @ gated.T
        gated_grad = self.column_weights.T @ logits_grad
        one_hot_rows = _ONE_HOT_ROWS.take(rows, axis=0)
        grad.column_bias[:] = logits_grad @ one_hot_rows
        grad.gates[:] = np.multiply(gated_grad, hidden, out=gated) @ one_hot_rows

        hidden_grad += np.multiply(gated_grad, gates, out=gated)
        hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grad.mixer[:] = hidden_grad @ inputs
        indices = _PAIR_INDICES.take(contexts, axis=0).ravel()
        np.add.at(
            _view_as_complex(grad.embeddings),
            indices,
            _view_as_complex(hidden_grad.T @ self.mixer),
        )
        grad.values /= len(cells)
        return grad.values

    def learn(
        self, contexts: np.ndarray, cells: np.ndarray, grad_sq_sum: np.ndarray
    ) -> None:
        """Run one AdaGrad step, accumulating squared gradients in `grad_sq_sum` in place."""
        grad = self.gradient(contexts, cells)
        buffer = np.square(grad)
        grad_sq_sum += buffer
        grad *= _LEARNING_RATE
        grad /= np.sqrt(grad_sq_sum, out=buffer)
        self.values -= grad

    def _forward(
        self, contexts: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(rows), -1)
        hidden = self.mixer @ inputs.T
        # Row indices are always in range; clipping only avoids the slower bounds check.
        return (
            inputs,
            np.tanh(hidden, out=hidden),
            self.gates.take(rows, axis=1, mode="clip"),
        )

    def _row_scores(self, hidden: np.ndarray) -> np.ndarray:
        logits = self.row_weights @ hidden
        logits += self.row_bias
        return logits

    def _column_scores(self, gated: np.ndarray, rows: np.ndarray) -> np.ndarray:
        logits = self.column_weights @ gated
        logits += self.column_bias.take(rows, axis=1, mode="clip")
        return logits


def _view_as_complex(array: np.ndarray) -> np.ndarray:
    """View adjacent float pairs as complex numbers to halve the iterations of `np.add.at`."""
    return array.astype(np.float32, copy=False).reshape(-1).view(np.complex64)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each example's target in the flattened logits."""
    return targets * len(targets) + np.arange(len(targets))


def _exponentiate_in_place(logits: np.ndarray) -> np.ndarray:
    """Exponentiate max-shifted `logits` in place and return the softmax normalization factors."""
    logits -= logits.max(axis=0)
    return 1 / np.exp(logits, out=logits).sum(axis=0)


def _target_probabilities(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the softmax probability of each example's target. Overwrites `logits`."""
    norm_factors = _exponentiate_in_place(logits)
    return logits.take(_flat_target_indices(targets)) * norm_factors


def _cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the softmax of `logits` minus the one-hot targets. Overwrites `logits`."""
    logits *= _exponentiate_in_place(logits)
    logits.reshape(-1)[_flat_target_indices(targets)] -= 1
    return logits
