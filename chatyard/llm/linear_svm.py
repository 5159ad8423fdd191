"""Multiclass classification with one-vs-one linear support vector machines (SVMs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np

#: The indices and values of an example's non-zero features.
SparseVector = tuple[np.ndarray, np.ndarray]

#: Training stops when no example violates the optimality conditions by more than this.
TOLERANCE = 0.05
#: Chosen so that an example on the margin has a confidence of 0.95.
CONFIDENCE_SLOPE = 3.0


def fit_svm(
    examples: Sequence[SparseVector],
    labels: Sequence[int],
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised squared hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008). The problem is strictly convex, so
    convergence is linear even if the classes overlap.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    hessian_diag = [float(values @ values) + ridge for _, values in examples]
    for epoch in count():
        max_violation = 0.0
        for i in np.random.default_rng(epoch).permutation(len(examples)).tolist():
            features, values = examples[i]
            gradient = (
                labels[i] * float(weights[features] @ values) - 1 + ridge * duals[i]
            )
            if delta := max(-gradient / hessian_diag[i], -duals[i]):
                max_violation, duals[i] = (
                    max(max_violation, abs(gradient)),
                    duals[i] + delta,
                )
                weights[features] += delta * labels[i] * values
        if max_violation < TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """A one-vs-one classifier with sorted ``classes`` and a ``weights`` column per class pair."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, list[SparseVector]], n_features: int, cost: float
    ) -> OneVersusOne:
        """Fit a binary SVM for each class pair, using only the examples of those two classes."""
        classes = sorted(examples)
        pair_weights = [
            fit_svm(
                positives + negatives,
                [1] * len(positives) + [-1] * len(negatives),
                n_features,
                cost,
            )
            for positives, negatives in combinations(map(examples.get, classes), 2)
        ]
        return cls(
            classes, np.array(pair_weights, np.float32).reshape(-1, n_features).T
        )

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each row, and a confidence from 0 to 1.

        Confidence increases with the class's minimum pairwise margin, which also breaks ties.
        Any remaining tie goes to the first class.
        """
        margins = np.full((len(vectors), len(self.classes), len(self.classes)), np.inf)
        i, j = np.triu_indices(len(self.classes), 1)
        margins[:, i, j] = np.einsum("ij,jk->ik", vectors, self.weights)
        margins[:, j, i] = -margins[:, i, j]
        confidence = (1 + np.tanh(CONFIDENCE_SLOPE * margins.min(axis=2) / 2)) / 2
        predicted = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return (
            np.array(self.classes, object)[predicted],
            confidence[np.arange(len(predicted)), predicted],
        )
