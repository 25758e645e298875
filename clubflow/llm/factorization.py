"""A second-order factorization machine for sparse binary features."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 200
# Penalties are relative to the summed (not mean) loss, so regularization weakens as the dataset grows.
_WEIGHT_L1_PENALTY = 0.3
_FACTOR_L2_PENALTY = 2.0


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse matrix in coordinate (COO) format whose stored entries are all 1."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, column_weights[self.columns], self.n_rows)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.rows], self.n_columns)


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine classifier. `factors` has shape (n_factors, n_features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseBinaryMatrix) -> np.ndarray:
        return self.forward(features)[0]

    def forward(
        self, features: SparseBinaryMatrix
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and each factor's per-row sums.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        factor_sums = [features.row_sums(factor) for factor in self.factors]
        linear_terms = features.row_sums(
            self.weights - (self.factors**2).sum(axis=0) / 2
        )
        logits = (
            self.bias
            + linear_terms
            + sum(factor_sum**2 for factor_sum in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorization_machine(
    features: SparseBinaryMatrix, labels: np.ndarray, n_factors: int
) -> FactorizationMachine:
    """Minimize the logistic loss, with an L1 penalty on weights and an L2 penalty on factors.

    The L1 penalty concentrates weight on the few features that explain many examples and zeroes out those
    that merely co-occur with them. The linear weights are fitted first, so that the factors capture only
    what a linear model cannot explain.
    """
    base_log_odds = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.6))
    )
    bias_only_model = FactorizationMachine(
        base_log_odds, np.zeros(features.n_columns), np.zeros((0, features.n_columns))
    )
    linear_model = _optimize_with_adam(bias_only_model, features, labels, peak_rate=1.0)
    factors = np.random.default_rng(0).normal(0, 0.01, (n_factors, features.n_columns))
    return _optimize_with_adam(
        replace(linear_model, factors=factors), features, labels, peak_rate=0.1
    )


def _optimize_with_adam(
    model: FactorizationMachine,
    features: SparseBinaryMatrix,
    labels: np.ndarray,
    peak_rate: float,
) -> FactorizationMachine:
    """Run full-batch Adam, soft-thresholding the weights toward their initial values after each step."""
    initial_weights = model.weights
    first_moment = 0
    second_moment = 0
    for step in range(1, _TRAINING_STEPS + 1):
        probabilities, factor_sums = model.forward(features)
        errors = probabilities - labels
        weight_grad = features.column_sums(errors)
        factor_grads = [
            features.column_sums(errors * factor_sum)
            + (_FACTOR_L2_PENALTY - weight_grad) * factor
            for factor, factor_sum in zip(model.factors, factor_sums)
        ]
        gradient = np.array([weight_grad, *factor_grads])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        # Linear warmup, then decay: without warmup, updating all features at once would overshoot early on.
        learning_rate = peak_rate * min(step / 30, 1 - step / (_TRAINING_STEPS + 1))
        step_sizes = learning_rate / (np.sqrt(second_moment / (1 - 0.9**step)) + 1)
        updated_params = np.vstack(
            [model.weights, model.factors]
        ) - step_sizes * first_moment / (1 - 0.9**step)
        l1_threshold = step_sizes[0] * _WEIGHT_L1_PENALTY
        weights = updated_params[0] - np.clip(
            updated_params[0] - initial_weights, -l1_threshold, l1_threshold
        )
        newton_step = errors.sum() / (1 + (probabilities * (1 - probabilities)).sum())
        model = FactorizationMachine(
            model.bias - float(np.clip(newton_step, -learning_rate, learning_rate)),
            weights,
            updated_params[1:],
        )
    return model
