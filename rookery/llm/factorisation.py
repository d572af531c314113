"""A second-order factorisation machine with a logistic link (Rendle, "Factorization machines", 2010)."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix with no empty rows. Row i spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum per-entry ``terms`` by row, along the last axis."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """Models log-odds as the sum of a bias, linear terms and pairwise interactions of latent factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        get_batch: Callable[[np.ndarray], SparseRows],
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        steps: int,
        seed: int,
    ) -> Self:
        """Minimise the log loss with Adam. ``penalties`` holds each feature's L2 penalty.

        ``get_batch`` returns the rows at the given indices, so only one mini-batch is materialised at a time.
        """
        rng = np.random.default_rng(seed)
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        factors = rng.normal(0, 0.01 if len(labels) else 0, (rank, len(penalties)))
        model = cls(np.log([prior_odds]), np.zeros(len(penalties)), factors)
        parameters = model.bias, model.weights, model.factors
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, steps + 1) if len(labels) else ():
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = model.gradients(
                get_batch(batch_indices), labels[batch_indices], penalties
            )
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row, in time linear in the number of stored entries."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, penalties: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the L2-regularised mean log loss with respect to bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_lengths = np.diff(rows.offsets)
        entry_grads = np.repeat(errors, row_lengths) * rows.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, terms, len(self.weights))

        interaction_grads = np.array(
            [
                sum_by_feature(entry_grads * np.repeat(row_sums, row_lengths))
                for row_sums in factor_sums
            ]
        )
        factor_grads = interaction_grads + self.factors * (
            penalties - sum_by_feature(entry_grads * rows.values)
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads) + penalties * self.weights,
            factor_grads,
        ]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        # The sum of pairwise interactions equals (square of the sum - sum of squares) / 2.
        factor_sums = rows.sums(self.factors.take(rows.features, axis=1) * rows.values)
        sum_of_squares = rows.sums(
            (self.factors**2).sum(axis=0)[rows.features] * rows.values**2
        )
        linear = self.bias + rows.sums(self.weights[rows.features] * rows.values)
        log_odds = linear + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums
