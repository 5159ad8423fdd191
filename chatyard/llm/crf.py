"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A batch consists of concatenated sequences, their offsets (``bounds``), and one row of feature
indices per token. Sequences are processed in time-major order, longest first, so each time step is
a single vectorized operation and no padding is needed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np

from chatyard.llm.arrays import sizes_to_offsets, parent_indices, ranges

log = logging.getLogger(__name__)

CHUNK_TOKENS = 1 << 12
BATCH_SEQUENCES = 128
LEARNING_RATE = 0.5
#: Training stops once an epoch reduces the per-token loss by less than this.
TOLERANCE = 3e-4


def _time_major_order(bounds: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in time-major order and the slice for each time step."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = sizes_to_offsets(step_sizes)
    order = bounds[longest_first][
        ranges(np.zeros_like(step_sizes), step_sizes)
    ] + parent_indices(offsets)
    return order, [slice(start, end) for start, end in pairwise(offsets.tolist())]


def _continuing_slice(step: slice, next_step: slice) -> slice:
    """Return the part of ``step`` whose sequences continue into ``next_step``."""
    return slice(step.start, step.start + next_step.stop - next_step.start)


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF that scores paths with ``weights[feature, state]`` and ``transitions[state, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the Viterbi-decoded state of each token. Ties resolve to the lowest state."""
        order, steps = _time_major_order(bounds)
        trellis = np.empty((len(self.transitions), len(order)), self.weights.dtype)
        for start in range(0, len(order), CHUNK_TOKENS):
            chunk = slice(start, start + CHUNK_TOKENS)
            trellis[:, chunk] = self._emissions(features[order[chunk]]).T
        transitions = self.transitions[:, :, None]
        for prev_step, step in pairwise(steps):
            trellis[:, step] += (
                trellis[:, None, _continuing_slice(prev_step, step)] + transitions
            ).max(axis=0)

        # Recomputing the backpointer for just the chosen state is cheaper than storing them all.
        path = np.zeros(len(order), np.int64)
        next_states = np.zeros(0, np.int64)
        for step in reversed(steps):
            scores = trellis[:, step]
            scores[:, : len(next_states)] += self.transitions[:, next_states]
            path[order[step]] = next_states = scores.argmax(axis=0)
        return path

    def slopes(
        self, features: np.ndarray, bounds: np.ndarray, states: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its gradients for the weights and transitions."""
        order, steps = _time_major_order(bounds)
        features = features[order]
        states = states[order]
        token_indices = np.arange(len(order))
        emissions = self._emissions(features).astype(float)
        emissions -= emissions.max(axis=1, keepdims=True)
        potentials = np.exp(emissions)
        exp_transitions = np.exp(self.transitions.astype(float))

        forward = potentials.copy()
        scale = np.zeros((len(order), 1))
        for prev_step, step in pairwise([None, *steps]):
            if prev_step:
                forward[step] *= (
                    forward[_continuing_slice(prev_step, step)] @ exp_transitions
                )
            scale[step] = forward[step].sum(axis=1, keepdims=True)
            forward[step] /= scale[step]

        backward = np.ones_like(forward)
        expected = np.zeros_like(exp_transitions)
        observed = np.zeros_like(exp_transitions)
        for step, prev_step in pairwise(reversed(steps)):
            prev_step = _continuing_slice(prev_step, step)
            message = potentials[step] * backward[step] / scale[step]
            backward[prev_step] = message @ exp_transitions.T
            expected += forward[prev_step].T @ message * exp_transitions
            np.add.at(observed, (states[prev_step], states[step]), 1)

        errors = forward * backward
        errors[token_indices, states] -= 1
        feature_ids = features.ravel()
        width = features.shape[1]
        state_grads = [
            np.bincount(feature_ids, e.repeat(width), len(self.weights))
            for e in errors.T
        ]
        gold_score = (
            emissions[token_indices, states].sum() + (observed * self.transitions).sum()
        )
        return (
            np.log(scale).sum() - gold_score,
            np.column_stack(state_grads),
            expected - observed,
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        states: np.ndarray,
        shape: tuple[int, int],
        penalty: float,
    ) -> LinearChainCrf:
        """Maximise the L2-penalised likelihood with AdaGrad, for weights of the given ``shape``."""
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        params = (model.weights, model.transitions)
        lengths = np.diff(bounds)
        accumulators = [np.full_like(param, 0.1) for param in params]
        prev_loss = np.inf
        if not len(states):
            return model
        n_batches = -(-len(lengths) // BATCH_SEQUENCES)
        for epoch in count(1):
            epoch_loss = 0.0
            shuffled = np.random.default_rng(epoch).permutation(len(lengths))
            for batch in np.array_split(shuffled, n_batches):
                token_indices = ranges(bounds[batch], lengths[batch])
                batch_bounds = sizes_to_offsets(lengths[batch])
                loss, *grads = model.slopes(
                    features[token_indices], batch_bounds, states[token_indices]
                )
                for param, grad, accumulator in zip(params, grads, accumulators):
                    grad += penalty / n_batches * param
                    accumulator += grad**2
                    param -= LEARNING_RATE * grad / np.sqrt(accumulator)
                epoch_loss += loss / len(states)
            if prev_loss - epoch_loss < TOLERANCE:
                break
            prev_loss = epoch_loss
        log.info(
            "conditional random field: loss %.4f after %d epochs", epoch_loss, epoch
        )
        return model

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[:, 0], axis=0)
        for column in features.T[1:]:
            scores += self.weights.take(column, axis=0)
        return scores
