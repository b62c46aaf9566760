"""A two-label linear-chain conditional random field over categorical features.

Many chains are handled at once: position ``t`` of every chain that is long enough is one
numpy step. Label 0 has emission score 0; label 1 has the sum of its features' weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCORE_LIMIT = 30.0


@dataclass
class ChainModel:
    """Weights per feature id and the 2 × 2 transition scores (from, to)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Score of label 1 per position; ``features`` is positions × feature ids."""
        return self.weights[features].sum(axis=1)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray):
    """Marginal probability of label 1 per position, and the expected transition counts.

    ``scores`` holds the chains one after the other, ``lengths`` their (positive) lengths.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    emit = np.exp(np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT))
    move = np.exp(transitions)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    longest = int(sizes[0])
    # active[t]: how many chains, longest first, have a position t
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    ahead, behind = np.empty(len(scores)), np.full(len(scores), 0.5)
    at = starts
    ahead[at] = emit[at] / (1 + emit[at])
    for t in range(1, longest):
        at = starts[: active[t]] + t
        one = ahead[at - 1]
        up = ((1 - one) * move[0, 1] + one * move[1, 1]) * emit[at]
        ahead[at] = up / (up + (1 - one) * move[0, 0] + one * move[1, 0])
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        up, down = behind[at] * emit[at], 1 - behind[at]
        one, none = move[1, 0] * down + move[1, 1] * up, move[0, 0] * down + move[0, 1] * up
        behind[at - 1] = one / (one + none)
    both = ahead * behind
    marginals = both / (both + (1 - ahead) * (1 - behind))
    follows = np.ones(len(scores), bool)
    follows[starts] = False
    to = np.flatnonzero(follows)
    pair = np.empty((len(to), 2, 2))
    for i, left in enumerate((1 - ahead[to - 1], ahead[to - 1])):
        for j, right in enumerate((1 - behind[to], behind[to] * emit[to])):
            pair[:, i, j] = left * move[i, j] * right
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return marginals, pair.sum(axis=0)


def fit_chain(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int,
              steps: int = 80, rate: float = 0.3, penalty: float = 1e-4, silent: int | None = None) -> ChainModel:
    """Fit by gradient ascent on the penalised likelihood, with Adam step sizes.

    The weight of the feature ``silent`` stays zero.
    """
    model = ChainModel(np.zeros(n_features), np.zeros((2, 2)))
    if not len(features):
        return model
    follows = np.ones(len(labels), bool)
    follows[np.concatenate(([0], np.cumsum(lengths)[:-1]))] = False
    to = np.flatnonzero(follows)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[to - 1], labels[to]), 1)
    flat, width, n = features.ravel(), features.shape[1], len(labels)
    first, second = np.zeros(n_features + 4), np.zeros(n_features + 4)
    for step in range(1, steps + 1):
        marginals, expected = forward_backward(model.emissions(features), lengths, model.transitions)
        slope = np.concatenate((np.bincount(flat, np.repeat(labels - marginals, width), n_features),
                                (seen - expected).ravel())) / n
        slope -= penalty * np.concatenate((model.weights, model.transitions.ravel()))
        if silent is not None:
            slope[silent] = 0
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.weights += move[:n_features]
        model.transitions += move[n_features:].reshape(2, 2)
    return model
