"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into flat arrays, and ``opens`` marks the first token of each. The forward and backward
messages are prefix products of 2 x 2 matrices, computed pairwise, so any batch needs only a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_START_STATE = 2


class Features(NamedTuple):
    """Sparse (token, feature) index pairs and a mask of the tokens that start a sequence."""

    token: np.ndarray
    feature: np.ndarray
    opens: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with feature ``weights`` for tag 1 and ``transitions`` scores from tag 0, tag 1 or the start."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: Features) -> np.ndarray:
        """Return the marginal probability of tag 1 at each token, given its whole sequence."""
        _, forward, backward = self._messages(features)
        joint = forward * backward
        return joint[1] / (joint[0] + joint[1])

    def _messages(
        self, features: Features
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unnormalized potentials [previous tag, tag, token] and forward and backward messages [tag, token]."""
        scores = np.bincount(
            features.token, self.weights[features.feature], len(features.opens)
        )
        exp_transitions = np.exp(self.transitions)
        # The first token of a sequence ignores the previous tag, which keeps the sequences independent.
        potentials = np.where(
            features.opens,
            exp_transitions[_START_STATE, None, :, None],
            exp_transitions[:_START_STATE, :, None],
        )
        potentials[:, 1] *= np.exp(scores)
        forward = _prefix_products(potentials)[0]
        backward = np.ones_like(forward)
        backward[:, :-1] = _prefix_products(
            potentials[:, :, :0:-1].transpose(1, 0, 2)
        ).sum(axis=0)[:, ::-1]
        return potentials, forward, backward

    def loss(self, features: Features, tags: np.ndarray) -> tuple[float, ChainCrf]:
        """Return the negative log-likelihood of the tags and its gradient as a ``ChainCrf``."""
        potentials, forward, backward = self._messages(features)
        incoming = (
            np.roll(forward / forward.sum(axis=0), 1, axis=1)[:, None] * potentials
        )
        prev_tags = np.roll(tags, 1)
        loss = np.log(
            incoming.sum(axis=(0, 1))
            / potentials[prev_tags, tags, np.arange(len(tags))]
        ).sum()

        pair_marginals = incoming * backward
        pair_marginals /= pair_marginals.sum(axis=(0, 1))
        start_counts = pair_marginals[:, :, features.opens].sum(axis=2)
        expected = np.vstack(
            [pair_marginals.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
        )
        observed = np.bincount(
            2 * np.where(features.opens, _START_STATE, prev_tags) + tags, minlength=6
        ).reshape(3, 2)
        residuals = pair_marginals[0, 1] + pair_marginals[1, 1] - tags
        weight_gradient = np.bincount(
            features.feature, residuals[features.token], len(self.weights)
        )
        return loss, ChainCrf(weight_gradient, expected - observed)

    @classmethod
    def fit(
        cls,
        features: Features,
        tags: np.ndarray,
        n_features: int,
        l2: float,
        iterations: int,
    ) -> ChainCrf:
        """Fit the MAP estimate under a Gaussian prior whose mean makes tag 1 unlikely at every token."""
        prior_mean = np.concatenate([np.zeros(n_features), np.tile([0.0, -6.0], 3)])

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:n_features], params[n_features:].reshape(3, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            (loss, gradient), delta = (
                build_model(params).loss(features, tags),
                params - prior_mean,
            )
            return (
                loss + l2 * delta @ delta / 2,
                np.append(gradient.weights, gradient.transitions) + l2 * delta,
            )

        return build_model(
            _minimize_lbfgs(objective, prior_mean, iterations)
            if len(tags)
            else prior_mean
        )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the cumulative matrix products along the last axis, each up to a positive scale factor."""
    count = matrices.shape[2]
    if count < 2:
        return matrices
    products = np.empty((2, 2, count))
    products[:, :, 0] = matrices[:, :, 0]
    products[:, :, 1::2] = _prefix_products(
        _multiply(matrices[:, :, :-1:2], matrices[:, :, 1::2])
    )
    products[:, :, 2::2] = _multiply(products[:, :, 1:-1:2], matrices[:, :, 2::2])
    return products


def _multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
    product *= 1 / (product[0, 0] + product[0, 1] + product[1, 0] + product[1, 1])
    return product


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, iterations: int, history_size: int = 10
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search on a strictly convex objective that returns (value, gradient)."""
    value, gradient = objective(params)
    history = []
    for _ in range(iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step = direction / max(1.0, np.abs(direction).max() / 4)
        while (trial := objective(params + step))[
            0
        ] > value + 1e-4 * step @ gradient and np.abs(step).max() > 1e-9:
            step = step / 2
        if value - trial[0] <= 1e-6 * abs(value):
            break
        history = [*history[1 - history_size :], (step, trial[1] - gradient)]
        params, (value, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector
