"""A second-order factorization machine for sparse rows (Rendle, ICDM 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix of ``size`` rows in coordinate (COO) format, sorted by ``row``."""

    size: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def between(self, start: int, end: int) -> "SparseRows":
        end = min(end, self.size)
        span = slice(*np.searchsorted(self.row, [start, end]))
        return SparseRows(
            end - start, self.row[span] - start, self.feature[span], self.value[span]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum each row of ``values`` by group."""
    return np.array([np.bincount(group_ids, row, num_groups) for row in values], float)


@dataclass
class FactorizationMachine:
    """Models log-odds as ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``.

    The first row of ``parameters`` holds the linear weights w; the rest hold the latent factors v.
    """

    bias: float
    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.feature, axis=1) * rows.value
        sums = _sum_by(rows.row, terms, rows.size)
        sum_of_squares = np.bincount(rows.row, (terms[1:] ** 2).sum(axis=0), rows.size)
        interactions = 0.5 * ((sums[1:] ** 2).sum(axis=0) - sum_of_squares)
        return sigmoid(self.bias + sums[0] + interactions), terms, sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict each row's probability of label 1, in time linear in its non-zero entries."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean logistic loss for the bias and the parameters."""
        probabilities, terms, sums = self._forward(rows)
        residuals = (probabilities - labels) / rows.size
        partials = sums.take(rows.row, axis=1) - terms
        partials[0] = 1
        entry_grads = partials * (residuals[rows.row] * rows.value)
        return residuals.sum(), _sum_by(
            rows.feature, entry_grads, self.parameters.shape[1]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Mini-batch AdaGrad hyperparameters. A ``rank`` of 0 reduces to logistic regression."""

    rank: int = 8
    steps: int = 1000
    batch_rows: int = 256
    weight_rate: float = 0.5
    factor_rate: float = 0.1
    # L2 penalties, relative to the loss summed over all rows.
    weight_penalty: float = 0.1
    factor_penalty: float = 1.0
    seed: int = 0

    def fit(
        self, rows: SparseRows, labels: np.ndarray, num_features: int
    ) -> FactorizationMachine:
        """Fit a model on pre-shuffled rows. With no non-zero entries, it predicts the base rate."""
        parameters = np.random.default_rng(self.seed).normal(
            0, 0.01, (1 + self.rank, num_features)
        )
        parameters[0] = 0
        prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        model = FactorizationMachine(float(np.log(prior_odds)), parameters)
        if not len(rows.row):
            return model
        learning_rates = np.array(
            [[self.weight_rate]] + [[self.factor_rate]] * self.rank
        )
        penalties = np.array(
            [[self.weight_penalty]] + [[self.factor_penalty]] * self.rank
        )
        bias_accumulator = 1e-6
        accumulators = np.full_like(parameters, 1e-6)
        batch_starts = range(0, rows.size, self.batch_rows)
        for step in range(self.steps):
            start = batch_starts[step % len(batch_starts)]
            end = start + self.batch_rows
            bias_grad, grads = model.gradients(
                rows.between(start, end), labels[start:end]
            )
            grads += penalties / rows.size * model.parameters
            bias_accumulator += bias_grad**2
            accumulators += grads**2
            model.bias -= self.weight_rate * bias_grad / np.sqrt(bias_accumulator)
            model.parameters -= learning_rates * grads / np.sqrt(accumulators)
        return model
