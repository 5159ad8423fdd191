"""A factorization machine for binary classification over sparse features (Rendle, 2010).

The log odds are the sum of a bias, a weight per feature, and the dot product of the latent factors
of each feature pair, with the last two scaled by the feature values. The pairwise term is computed
in linear time as half the difference between the squared sum and the sum of squares of the factors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from chatyard.llm.arrays import sizes_to_offsets, ranges, segment_sums

log = logging.getLogger(__name__)

STEPS_PER_EPOCH = 50
#: Training stops once an epoch changes the mean loss by less than this.
TOLERANCE = 1e-3
WEIGHT_RATE, FACTOR_RATE = 1.0, 0.2


class SparseRows(NamedTuple):
    """Feature indices and values in compressed sparse row (CSR) format."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        sizes = np.diff(self.bounds)[indices]
        entries = ranges(self.bounds[indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with one entry in ``weights`` and one ``factors`` column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return self._forward(rows)[0]

    def slopes(
        self, rows: SparseRows, labels: np.ndarray, sample_weight: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the weighted logistic loss and its gradients for the bias, weights and factors."""
        logits, factor_sums = self._forward(rows)
        errors = sample_weight * (probability(logits) - labels)
        sizes = np.diff(rows.bounds)
        entry_grads = errors.repeat(sizes) * rows.values

        def sum_by_feature(entries: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, entries, len(self.weights))

        factor_grads = -sum_by_feature(entry_grads * rows.values) * self.factors
        for grad, factor_sum in zip(factor_grads, factor_sums):
            grad += sum_by_feature(entry_grads * factor_sum.repeat(sizes))
        loss = sample_weight @ (np.logaddexp(0, logits) - labels * logits)
        return loss, [errors.sum(), sum_by_feature(entry_grads), factor_grads]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        shape: tuple[int, int],
        penalty: float,
    ) -> FactorizationMachine:
        """Minimise the L2-penalised loss with AdaGrad, for factors of the given ``shape``."""
        rng = np.random.default_rng(0)
        sample_weight = sample_weight / sample_weight.mean()
        prior = (sample_weight @ labels + 0.5) / (len(labels) + 1)
        params = (
            np.log([prior / (1 - prior)]),
            np.zeros(shape[1]),
            rng.normal(0, 0.1, shape),
        )
        model = cls(*params)
        accumulators = [np.full_like(param, 0.1) for param in params]
        steps = min(STEPS_PER_EPOCH, len(labels))
        prev_loss = np.inf
        rates = (WEIGHT_RATE, WEIGHT_RATE, FACTOR_RATE)
        decays = (0, *[penalty / steps] * 2)

        for epoch in count(1):
            epoch_loss = 0.0
            for batch in np.array_split(rng.permutation(len(labels)), steps):
                loss, grads = model.slopes(
                    rows.take(batch), labels[batch], sample_weight[batch]
                )
                for param, grad, accumulator, rate, decay in zip(
                    params, grads, accumulators, rates, decays
                ):
                    grad = grad + decay * param
                    accumulator += grad**2
                    param -= rate * grad / np.sqrt(accumulator)
                epoch_loss += loss / len(labels)
            if abs(prev_loss - epoch_loss) < TOLERANCE:
                break
            prev_loss = epoch_loss
        log.info("factorization machine: loss %.4f after %d epochs", epoch_loss, epoch)
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        unary_terms = self.weights[rows.features] * rows.values
        factor_sums = []
        for factor in self.factors:
            entries = factor[rows.features] * rows.values
            factor_sums.append(segment_sums(entries, rows.bounds))
            unary_terms -= entries**2 / 2
        logits = (
            self.bias
            + segment_sums(unary_terms, rows.bounds)
            + sum(total**2 / 2 for total in factor_sums)
        )
        return logits, factor_sums


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
