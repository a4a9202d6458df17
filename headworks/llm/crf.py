"""A linear-chain conditional random field (CRF), vectorized over batches of chains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from headworks.llm.arrays import (
    lengths_to_offsets,
    ragged_range,
    offsets_to_row_indices,
)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's marginal label probabilities and the expected transition counts between labels.

    ``scores`` has one row per item, with chains delimited by ``offsets``. Items are reordered by time step,
    longest chain first, so that one matrix product advances all chains by a step.
    """
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    sorted_starts = offsets[np.argsort(-lengths, kind="stable")]
    order = sorted_starts[ragged_range(0, active_counts)] + offsets_to_row_indices(
        step_offsets
    )

    emissions = scores[order]
    emissions = np.exp(emissions - emissions.T.copy().max(axis=0)[:, None])
    exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            active_counts[1:].tolist(),
        )
    )

    prior = np.ones_like(emissions)
    beta = np.ones_like(emissions)
    alpha = _normalize_rows(emissions)
    for prev_start, start, count in steps:
        current = slice(start, start + count)
        prior[current] = alpha[prev_start : prev_start + count] @ exp_transitions
        alpha[current] = _normalize_rows(prior[current] * emissions[current])
    for prev_start, start, count in reversed(steps):
        current = slice(start, start + count)
        beta[prev_start : prev_start + count] = _normalize_rows(
            (beta[current] * emissions[current]) @ exp_transitions.T
        )

    posterior = _normalize_rows(alpha * beta)
    prev_indices = ragged_range(step_offsets[:-2], active_counts[1:])
    expected_counts = exp_transitions * (
        alpha[prev_indices].T @ (posterior / prior)[len(order) - len(prev_indices) :]
    )
    marginals = np.empty_like(posterior)
    marginals[order] = posterior
    return marginals, expected_counts


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse binary features of ``n_items`` items in COO format: item ``items[i]`` has feature ``columns[i]``."""

    items: np.ndarray
    columns: np.ndarray
    n_items: int


@dataclass(frozen=True)
class ChainBatch:
    """A mini-batch of labelled chains."""

    features: SparseFeatures
    labels: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF parameters, indexed as ``weights[label, feature]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: SparseFeatures) -> np.ndarray:
        sums = [
            np.bincount(features.items, row.take(features.columns), features.n_items)
            for row in self.weights
        ]
        return np.stack(sums, axis=1).astype(np.float32)


def _adagrad_step(
    weights: np.ndarray,
    grad_sq_sum: np.ndarray,
    index: np.ndarray | slice,
    grad: np.ndarray,
    lr: float,
):
    grad_sq_sum[index] += grad**2
    weights[index] += lr * grad / np.sqrt(grad_sq_sum[index])


def fit_crf(
    batches: Sequence[ChainBatch],
    n_labels: int,
    n_features: int,
    epochs: int,
    lr: float = 0.2,
) -> Crf:
    """Maximize the conditional log-likelihood with AdaGrad. The gradient is observed minus expected counts."""
    model = Crf(
        np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
    )
    grad_sq_sum = Crf(np.ones_like(model.weights), np.ones_like(model.transitions))
    for batch in list(batches) * epochs:
        marginals, expected_counts = forward_backward(
            model.scores(batch.features), batch.offsets, model.transitions
        )
        is_active = np.zeros(n_features, bool)
        is_active[batch.features.columns] = True
        active_features = np.flatnonzero(is_active)
        for label in range(n_labels):
            residuals = (batch.labels == label) - marginals[:, label]
            weight_grad = np.bincount(
                batch.features.columns, residuals[batch.features.items]
            )[active_features]
            _adagrad_step(
                model.weights[label],
                grad_sq_sum.weights[label],
                active_features,
                weight_grad,
                lr,
            )

        prev_indices = np.flatnonzero(
            np.diff(offsets_to_row_indices(batch.offsets)) == 0
        )
        transition_grad = -expected_counts
        np.add.at(
            transition_grad,
            (batch.labels[prev_indices], batch.labels[prev_indices + 1]),
            1,
        )
        # Each item has many features but only one transition, so transitions need a higher learning rate to compensate.
        _adagrad_step(
            model.transitions,
            grad_sq_sum.transitions,
            slice(None),
            transition_grad,
            10 * lr,
        )
    return model
