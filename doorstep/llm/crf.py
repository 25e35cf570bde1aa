"""A linear-chain conditional random field with two tags, 0 and 1, vectorized over many sequences.

With two tags, each message is a single odds ratio and each step of the chain is a 2x2 matrix. The matrix products are
computed blockwise, so even one very long sequence of n tokens needs only about sqrt(n) NumPy calls.
"""

import math
from dataclasses import dataclass

import numpy as np

from doorstep.llm.linear import minimize

_MAX_LOG_ODDS = 30.0


def _forward_messages(
    odds: np.ndarray, is_first: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Return the odds of tag 1 at each token, given only the preceding tokens in its sequence."""
    block_size = max(1, math.isqrt(len(odds)) // 4)
    padding = -len(odds) % block_size

    def to_blocks(values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            np.append(np.where(is_first, 1, values), np.ones(padding))
            .reshape(-1, block_size)
            .T
        )

    # Each step maps the odds x at the previous token to (a x + b) / (c x + d), or to 1 at the start of a sequence.
    prev_odds = np.roll(odds, 1)
    coefficients = (
        prev_odds * transition_potentials[1, 1],
        transition_potentials[0, 1],
        prev_odds * transition_potentials[1, 0],
        transition_potentials[0, 0],
    )
    steps = list(zip(*map(to_blocks, coefficients), strict=True))
    top_row, bottom_row = np.eye(2)[:, :, None]
    for a, b, c, d in steps:
        top_row, bottom_row = a * top_row + b * bottom_row, c * top_row + d * bottom_row
        scale = 1 / (bottom_row[0] + bottom_row[1])
        top_row = top_row * scale
        bottom_row = bottom_row * scale

    block_start_odds = [1.0]
    for a, b, c, d in zip(*top_row.tolist(), *bottom_row.tolist(), strict=True):
        block_start_odds.append(
            (a * block_start_odds[-1] + b) / (c * block_start_odds[-1] + d)
        )
    current = np.array(block_start_odds[:-1])
    columns = []
    for a, b, c, d in steps:
        columns.append(current := (a * current + b) / (c * current + d))
    return np.stack(columns, axis=1).ravel()[: len(odds)]


@dataclass(frozen=True)
class Posterior:
    """The result of forward-backward: each token's emission ``odds`` of tag 1 and its forward and backward messages."""

    odds: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    is_first: np.ndarray
    moves: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 at each token."""
        posterior_odds = self.forward * self.odds * self.backward
        return posterior_odds / (1 + posterior_odds)

    def log_partition(self) -> float:
        """Return the log partition function: the log of the total weight of all tag sequences."""
        filtered_odds = self.forward * self.odds
        is_last = np.roll(self.is_first, -1)
        return np.log(
            np.where(
                is_last,
                1 + filtered_odds,
                self.moves[0, 0] + filtered_odds * self.moves[1, 0],
            )
        ).sum()

    def expected_moves(self) -> np.ndarray:
        """Return the expected transition count for each pair of tags."""
        non_first_indices = np.flatnonzero(~self.is_first)
        left = np.stack(
            [
                np.ones(len(non_first_indices)),
                (self.forward * self.odds)[non_first_indices - 1],
            ]
        )
        right = np.stack(
            [
                np.ones(len(non_first_indices)),
                (self.odds * self.backward)[non_first_indices],
            ]
        )
        return self.moves * (left / (left * (self.moves @ right)).sum(axis=0) @ right.T)


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior from the emission ``scores`` of tag 1 and the i-to-j scores ``transitions[i, j]``."""
    odds, transition_potentials = (
        np.exp(np.clip(values, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        for values in (scores, transitions)
    )
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[offsets] = True
    forward = _forward_messages(odds, is_boundary[:-1], transition_potentials)
    backward = _forward_messages(
        odds[::-1], is_boundary[:0:-1], transition_potentials.T
    )[::-1]
    return Posterior(odds, forward, backward, is_boundary[:-1], transition_potentials)


def fit_crf(
    features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximise the L2-regularised likelihood of ``tags``. ``features`` has one row of feature indices per token.

    Returns the feature weights, the bias and the transition scores.
    """
    num_features = int(features.max()) + 1
    non_first_indices = np.setdiff1d(np.arange(len(tags)), offsets)
    transition_counts = np.bincount(
        2 * tags[non_first_indices - 1] + tags[non_first_indices], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias,), transitions = np.split(
            params, [num_features, num_features + 1]
        )
        scores = np.clip(
            weights[features].sum(axis=1) + bias, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        transitions = np.clip(transitions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        posterior = forward_backward(scores, offsets, transitions.reshape(2, 2))
        loss = (
            posterior.log_partition() - scores @ tags - transitions @ transition_counts
        )
        residuals = posterior.marginals() - tags
        weight_gradient = np.bincount(
            features.ravel(), residuals.repeat(features.shape[1]), num_features
        )
        gradient = np.concatenate(
            [
                weight_gradient,
                [residuals.sum()],
                posterior.expected_moves().ravel() - transition_counts,
            ]
        )
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    weights, (bias,), transitions = np.split(
        minimize(objective, num_features + 5, tolerance=1e-4),
        [num_features, num_features + 1],
    )
    return weights, float(bias), transitions.reshape(2, 2)
