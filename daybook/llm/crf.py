"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

The score of a label sequence is the sum of its positive tokens' scores, plus a transition weight
for each pair of adjacent positive tokens. With two labels, this is as general as a full transition
matrix.
"""

from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Clip token scores to this bound so that products of odds do not overflow.
_MAX_SCORE = 60.0
_TOKENS_AT_ONCE = 65_536


class Weights(NamedTuple):
    features: np.ndarray
    bias: float
    transition: float


class Posterior(NamedTuple):
    marginals: np.ndarray
    expected_transitions: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transition: float
) -> Posterior:
    """Compute exact positive-label marginals for the chains delimited by ``offsets``."""
    is_continuation = _chain_continuation_mask(offsets)
    # Process a few chains at a time so that the arrays fit in the CPU cache.
    chunk_starts = np.unique(
        offsets[offsets.searchsorted(np.arange(0, len(scores), _TOKENS_AT_ONCE))]
    )
    marginals = np.empty(len(scores))
    transitions = 0.0
    log_partition = 0.0
    for start, end in pairwise([*chunk_starts, len(scores)]):
        odds = np.exp(np.clip(scores[start:end], -_MAX_SCORE, _MAX_SCORE))
        coupling = np.where(is_continuation[start : end + 1], np.exp(transition), 1.0)
        ones = np.ones_like(odds)
        forward = _prefix_scan(odds * coupling[:-1], odds, ones)
        backward = _prefix_scan((odds * coupling[1:])[::-1], odds[::-1], ones)[::-1]
        marginals[start:end] = 1 / (1 + odds / (forward * backward))
        pair_odds = (
            forward[:-1]
            * backward[1:]
            * coupling[1:-1]
            * is_continuation[start + 1 : end]
        )
        transitions += np.sum(pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds))
        log_partition += np.log1p(forward).sum()
    return Posterior(marginals, transitions, log_partition)


def fit(
    features: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> Weights:
    """Fit weights that maximize the L2-regularized log-likelihood of the boolean ``labels``.

    ``words`` holds each token's word index, and ``features[:, word]`` holds that word's features.
    """
    n_features = features.max(initial=-1) + 1
    n_words = features.shape[1]
    transitions = np.sum(
        labels[:-1] & labels[1:] & _chain_continuation_mask(offsets)[1:-1]
    )

    def count_features(per_token: np.ndarray, n_transitions: float) -> np.ndarray:
        per_word = np.bincount(words, per_token, n_words)
        per_feature = np.bincount(
            features.ravel(), np.tile(per_word, len(features)), n_features
        )
        return np.concatenate([per_feature, [per_word.sum(), n_transitions]])

    observed = count_features(labels, transitions)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (weights[features].sum(axis=0) + weights[-2])[words]
        posterior = forward_backward(scores, offsets, weights[-1])
        loss = posterior.log_partition - weights @ (observed - l2_penalty / 2 * weights)
        expected = count_features(posterior.marginals, posterior.expected_transitions)
        return loss, expected - observed + l2_penalty * weights

    initial_weights = np.zeros(n_features + 2)
    initial_weights[-2] = np.log((labels.sum() + 0.001) / (len(labels) + 1))
    solution = minimize(
        loss_and_gradient, initial_weights, scale=1 / np.sqrt(observed + 1)
    )
    return Weights(solution[:-2], float(solution[-2]), float(solution[-1]))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    scale: np.ndarray,
    memory: int = 6,
    tolerance: float = 3e-3,
) -> np.ndarray:
    """Minimize a positive loss with L-BFGS until the relative improvement is within ``tolerance``."""
    loss, gradient = objective(point)
    history = deque(maxlen=memory)
    while True:
        step, alphas = -gradient, []
        for point_delta, grad_delta in reversed(history):
            alphas.append(point_delta @ step / (point_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        step *= scale
        if history:
            point_delta, grad_delta = history[-1]
            step *= point_delta @ grad_delta / (grad_delta @ (scale * grad_delta))
        for point_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (point_delta @ grad_delta)
            ) * point_delta

        step *= min(1, 10 / np.abs(step).max(initial=1))
        while (trial := objective(point + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= tolerance * max(loss, 1):
            return point + step
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial


def _chain_continuation_mask(offsets: np.ndarray) -> np.ndarray:
    """Flag tokens in the same chain as the previous token, plus a trailing False sentinel."""
    is_continuation = np.ones(offsets[-1] + 1, bool)
    is_continuation[offsets] = False
    return is_continuation


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every value of the recurrence ``x = (a * x + b) / (c * x + 1)``, starting from 0.

    The recurrence is one step of the forward algorithm, expressed as odds between the two labels.
    Two steps compose into one of the same form, so recursive halving solves a chain of length n in
    O(log n) array operations.
    """
    if len(b) <= 1:
        return b
    first = slice(0, -1, 2)
    second = slice(1, None, 2)
    rest = slice(2, None, 2)
    scale = 1 / (c[second] * b[first] + 1)
    values = np.empty(len(b))
    values[0] = b[0]
    values[second] = _prefix_scan(
        (a[second] * a[first] + b[second] * c[first]) * scale,
        (a[second] * b[first] + b[second]) * scale,
        (c[second] * a[first] + c[first]) * scale,
    )
    previous = values[1:-1:2]
    values[rest] = (a[rest] * previous + b[rest]) / (c[rest] * previous + 1)
    return values
