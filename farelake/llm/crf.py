"""A linear-chain conditional random field (CRF) that labels words using context window features.

Words with identical features share a *type*. A corpus has few types, so scores are computed once
per type and scoring a word takes only a few lookups. Decoding is vectorised across sequences, one
time step at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farelake.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Context window: a word's label depends on the words at these relative positions.
OFFSETS = (-2, -1, 0, 1, 2)

_FORBIDDEN_TRANSITION_SCORE = -1e4
_BATCH_SEQUENCES = 64
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 2e-4

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class Crf:
    """A trained CRF. Label 0 is both the background label and the start state of every sequence.

    `weights` has one row per feature, plus a final row of zeros for unknown features. `edge` scores
    neighbour positions outside the sequence. Both are indexed by offset and label.
    """

    feature_rows: dict[str, int]
    weights: np.ndarray
    edge: np.ndarray
    transitions: np.ndarray

    def decode(self, types: Features, sequences: RaggedArray) -> np.ndarray:
        """Return the Viterbi path labels for each sequence of indexes into `types`."""
        if not len(sequences.values):
            return np.zeros(0, np.int64)
        # Sort longest first so each step's active sequences are a prefix of the previous step's.
        longest_first = np.argsort(-sequences.lengths, kind="stable")
        n_active = np.bincount(sequences.lengths)[::-1].cumsum()[::-1][1:]
        steps = np.repeat(np.arange(len(n_active)), n_active)
        word_idx = sequences.offsets[longest_first][concat_ranges(0, n_active)] + steps
        scores = self._emissions(
            self._rows_of(types), _get_neighbour_types(sequences)[:, word_idx]
        )
        scores = np.ascontiguousarray(scores.T)
        bounds = lengths_to_offsets(n_active).tolist()

        transitions = self.transitions[:, :, None]
        scores[:, : bounds[1]] += transitions[0]
        for prev, start, end in zip(bounds, bounds[1:], bounds[2:]):
            scores[:, start:end] += (
                scores[:, None, prev : prev + end - start] + transitions
            ).max(0)
        labels = np.empty(len(word_idx), np.int64)
        next_labels = np.zeros(0, np.int64)
        for start, end in zip(bounds[-2::-1], bounds[:0:-1]):
            scores[:, start : start + len(next_labels)] += self.transitions[
                :, next_labels
            ]
            labels[word_idx[start:end]] = next_labels = scores[:, start:end].argmax(0)
        return labels

    def _rows_of(self, types: Features) -> np.ndarray:
        return np.array(
            [[self.feature_rows.get(name, -1) for name in names] for names in types]
        )

    def _emissions(self, rows: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        scores = np.concatenate([self.weights[rows].sum(axis=1), self.edge[None]])
        return sum(
            scores[:, i].take(type_ids, axis=0) for i, type_ids in enumerate(neighbours)
        )


def train_crf(
    types: Features,
    sequences: RaggedArray,
    labels: np.ndarray,
    allowed: np.ndarray,
    epochs: int = 5,
) -> Crf:
    """Train a CRF with AdaGrad, maximising the conditional likelihood of the per-word `labels`.

    All types must have the same number of features. `allowed[a, b]` is true if label b may follow a.
    """
    feature_names = sorted({name for features in types for name in features})
    shape = (len(OFFSETS), len(allowed))
    crf = Crf(
        {name: row for row, name in enumerate(feature_names)},
        np.zeros((len(feature_names) + 1, *shape), np.float32),
        np.zeros(shape, np.float32),
        np.where(allowed, 0, _FORBIDDEN_TRANSITION_SCORE).astype(np.float32),
    )
    rows = crf._rows_of(types)
    neighbours = _get_neighbour_types(sequences)
    starts = sequences.offsets
    params = crf.weights, crf.edge, crf.transitions
    grad_sq_sums = [np.full_like(param, 1e-3) for param in params]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = rng.permutation(np.flatnonzero(sequences.lengths))
        for batch_start in range(0, len(shuffled), _BATCH_SEQUENCES):
            batch = shuffled[batch_start : batch_start + _BATCH_SEQUENCES]
            lengths = sequences.lengths[batch]
            word_idx = concat_ranges(starts[batch], lengths)
            grads = _compute_gradients(
                crf,
                rows,
                neighbours[:, word_idx],
                RaggedArray(labels[word_idx], lengths),
            )
            for param, grad_sq_sum, grad in zip(params, grad_sq_sums, grads):
                grad = grad / len(batch) + _WEIGHT_DECAY * param
                grad_sq_sum += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return crf


def _get_neighbour_types(sequences: RaggedArray) -> np.ndarray:
    """Return the neighbour's type for each offset and word, or -1 if outside the sequence."""
    padding = max(map(abs, OFFSETS))
    positions = np.arange(len(sequences.values)) + padding * (sequences.owners + 1)
    padded = np.full(
        len(positions) + padding * (len(sequences.lengths) + 1), -1, np.int32
    )
    padded[positions] = sequences.values
    return np.array([padded[positions + offset] for offset in OFFSETS])


def _compute_gradients(
    crf: Crf, rows: np.ndarray, neighbours: np.ndarray, labels: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute expected minus observed feature counts with a scaled forward-backward pass."""
    mask = np.arange(labels.lengths.max()) < labels.lengths[:, None]
    one_hot = np.eye(len(crf.transitions))
    exp_transitions = np.exp(crf.transitions.astype(float))
    emissions = crf._emissions(rows, neighbours).astype(float)
    potentials = np.ones((*mask.shape, len(exp_transitions)))
    potentials[mask] = np.exp(emissions - emissions.max(axis=1, keepdims=True))

    forward = [one_hot[np.zeros(len(mask), int)]]
    for step in range(mask.shape[1]):
        predicted = forward[-1] @ exp_transitions
        potentials[:, step] /= (predicted * potentials[:, step]).sum(
            axis=1, keepdims=True
        )
        forward.append(predicted * potentials[:, step])
    marginals = np.empty_like(potentials)
    backward = np.ones_like(forward[0])
    transition_grad = np.zeros_like(exp_transitions)
    for step in reversed(range(mask.shape[1])):
        marginals[:, step] = forward[step + 1] * backward
        message = potentials[:, step] * backward * mask[:, step, None]
        transition_grad += forward[step].T @ message * exp_transitions
        backward = np.where(mask[:, step, None], message @ exp_transitions.T, 1.0)

    prev_labels = np.roll(labels.values, 1)
    prev_labels[labels.offsets[:-1]] = 0
    np.subtract.at(transition_grad, (prev_labels, labels.values), 1)
    errors = marginals[mask] - one_hot[labels.values]
    weight_grad = np.empty(crf.weights.shape)
    edge_grad = np.empty(crf.edge.shape)
    for i, type_ids in enumerate(neighbours):
        has_feature = np.zeros((len(type_ids), len(crf.weights)))
        np.put_along_axis(has_feature, rows[type_ids], type_ids[:, None] >= 0, axis=1)
        weight_grad[:, i], edge_grad[i] = has_feature.T @ errors, errors[
            type_ids < 0
        ].sum(axis=0)
    return weight_grad, edge_grad, transition_grad
