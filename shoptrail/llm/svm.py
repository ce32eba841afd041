"""One-vs-one linear support vector machines (SVMs) for L2-normalised sparse vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# The indices and values of a vector's non-zero components.
SparseVector = tuple[np.ndarray, np.ndarray]

_PENALTY = 1.0
_EPOCHS = 12


@dataclass(frozen=True)
class PairwiseMachines:
    """One-vs-one SVM classifier.

    ``weights`` has one row per pair of ``labels``, which gives the log-odds of the pair's first label.
    """

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, SparseVector]], num_features: int
    ) -> "PairwiseMachines":
        """Train a binary SVM for each pair of labels on the examples with those labels."""
        labels = sorted({label for label, _ in examples})
        pair_weights = []
        for pair in combinations(labels, 2):
            example_labels, vectors = zip(
                *[example for example in examples if example[0] in pair]
            )
            targets = np.array(
                [1 if label == pair[0] else -1 for label in example_labels]
            )
            pair_weights.append(
                _apply_platt_scaling(
                    _fit_linear_svm(vectors, targets, num_features), vectors, targets
                )
            )
        return cls(labels, np.array(pair_weights, np.float32).reshape(-1, num_features))

    def predict(self, vector: SparseVector) -> tuple[str, float]:
        """Return the label with the most pairwise votes and its lowest pairwise probability.

        Ties are broken by the highest minimum log-odds, then by label order.
        """
        indices, values = vector
        pairwise_log_odds = np.full((len(self.labels),) * 2, np.inf)
        pairs = combinations(range(len(self.labels)), 2)
        for (i, j), log_odds in zip(pairs, self.weights.take(indices, axis=1) @ values):
            pairwise_log_odds[i, j], pairwise_log_odds[j, i] = log_odds, -log_odds
        min_log_odds = pairwise_log_odds.min(axis=1)
        best_index = np.lexsort([-min_log_odds, -(pairwise_log_odds > 0).sum(axis=1)])[
            0
        ]
        return self.labels[best_index], float(
            1 / (1 + np.exp(-min_log_odds[best_index]))
        )


def _fit_linear_svm(
    vectors: Sequence[SparseVector], targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes have the same total weight regardless of size.
    """
    class_fractions = np.where(targets > 0, (targets > 0).mean(), (targets < 0).mean())
    upper_bounds = _PENALTY / (2 * class_fractions)
    weights = np.zeros(num_features)
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(vectors)):
            indices, values = vectors[row]
            margin_violation = 1 - targets[row] * (weights[indices] @ values)
            if (
                step := min(max(duals[row] + margin_violation, 0), upper_bounds[row])
                - duals[row]
            ):
                duals[row] += step
                weights[indices] += step * targets[row] * values
    return weights


def _apply_platt_scaling(
    weights: np.ndarray, vectors: Sequence[SparseVector], targets: np.ndarray
) -> np.ndarray:
    """Scale the weights so that margins become log-odds (Platt, 1999)."""
    margins = targets * np.array(
        [weights[indices] @ values for indices, values in vectors]
    )
    scales = np.geomspace(0.25, 32, 57)
    log_odds = scales[:, None] * margins
    losses = np.logaddexp(0, -log_odds) + log_odds / (len(margins) + 2)
    return weights * scales[losses.sum(axis=1).argmin()]
