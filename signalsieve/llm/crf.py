"""A linear-chain conditional random field (Lafferty et al., 2001) over batched word sequences."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from signalsieve.llm import ragged

# Decay rates for Adam's first and second moments, using the defaults from the paper.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


class Chains(NamedTuple):
    """A batch of word sequences. Vocabulary entry ``holders[i]`` has feature ``features[i]``."""

    holders: np.ndarray
    features: np.ndarray
    distinct: int
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class CRFModel:
    """CRF parameters: emission weights per label and feature, and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word label marginals and expected transition counts."""
        word_ids, features, vocab_size, *_ = chains
        label_scores = [
            np.bincount(word_ids, row[features], vocab_size) for row in self.weights
        ]
        scores = np.stack(label_scores, axis=1)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        return forward_backward(
            potentials, np.exp(self.transitions), chains.codes, chains.bounds
        )


def forward_backward(
    potentials: np.ndarray,
    transitions: np.ndarray,
    word_ids: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact marginals over full sequences from vocabulary and transition potentials.

    Words are packed in time-major order, longest sequence first, so each step is vectorized across
    sequences. Messages are normalized to sum to 1 for numerical stability at any sequence length.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_bounds = ragged.lengths_to_bounds(batch_sizes)
    position = ragged.parent_indices(step_bounds)
    pack_indices = (
        bounds[longest_first][np.arange(len(word_ids)) - step_bounds[position]]
        + position
    )
    emissions = potentials.take(word_ids[pack_indices], axis=0)
    transitions = transitions.astype(emissions.dtype)
    ones = np.ones_like(transitions)

    def iter_step_slices(steps: Iterable[int]) -> Iterator[tuple[slice, slice]]:
        for step in steps:
            prev_start, start, end = step_bounds[step - 1 : step + 2].tolist()
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    forward = emissions / (emissions @ ones)
    for prev, curr in iter_step_slices(range(1, len(batch_sizes))):
        message = (forward[prev] @ transitions) * emissions[curr]
        scale = message @ ones
        np.divide(message, scale, out=forward[curr])
        emissions[curr] /= scale
    backward = np.ones_like(emissions)
    pair_sums = np.zeros_like(transitions)
    for prev, curr in iter_step_slices(range(len(batch_sizes) - 1, 0, -1)):
        message = emissions[curr] * backward[curr]
        np.matmul(message, transitions.T, out=backward[prev])
        pair_sums += forward[prev].T @ message

    forward *= backward
    unpack_indices = np.empty_like(pack_indices)
    unpack_indices[pack_indices] = np.arange(len(word_ids))
    return (forward / (forward @ ones)).take(
        unpack_indices, axis=0
    ), pair_sums * transitions


def fit(
    chains: Chains,
    labels: np.ndarray,
    shape: tuple[int, int],
    n_epochs: int = 30,
    learning_rate: float = 0.1,
    l2_penalty: float = 1.0,
) -> CRFModel:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with Adam.

    ``shape`` is ``(n_labels, n_features)``.
    """
    n_labels, _ = shape
    active_features, features = np.unique(chains.features, return_inverse=True)
    chains = chains._replace(features=features)
    model = CRFModel(
        np.zeros((n_labels, len(active_features))), np.zeros((n_labels, n_labels))
    )
    bigram_starts = ragged.window_starts(chains.bounds, 2)
    observed_transitions = np.zeros_like(model.transitions)
    np.add.at(
        observed_transitions, (labels[bigram_starts], labels[bigram_starts + 1]), 1
    )

    parameters = (model.weights, model.transitions)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, n_epochs + 1):
        residuals, expected_transitions = model.marginals(chains)
        residuals[np.arange(len(labels)), labels] -= 1
        word_gradients = [
            np.bincount(chains.codes, column, chains.distinct) for column in residuals.T
        ]
        feature_gradients = [
            np.bincount(features, sums[chains.holders], len(active_features))
            for sums in word_gradients
        ]
        gradients = (
            np.array(feature_gradients),
            expected_transitions - observed_transitions,
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            gradient = gradient + l2_penalty * param
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-8
            param -= learning_rate * first_moment / (1 - MEAN_DECAY**step) / denominator

    weights = np.zeros(shape, np.float32)
    weights[:, active_features] = model.weights
    return CRFModel(weights, model.transitions)
