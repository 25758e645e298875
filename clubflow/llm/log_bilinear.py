"""A log-bilinear next-symbol model trained with noise-contrastive estimation (NCE).

The predicted embedding is the sum of the context symbols' embeddings, each multiplied by a position-specific
matrix. A symbol's logit is the dot product of the prediction with its output embedding, plus a bias and its
log prior. Noise is sampled from the same prior, so an untrained model approximates the prior.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_BATCH_SIZE = 1024
_SCORING_BATCH_SIZE = 512
_NOISE_SAMPLES = 64
# Added to the AdaGrad accumulator so that a rare symbol's first gradient does not cause a full-size step.
_DAMPING = 10


@dataclass
class LogBilinear:
    """A log-bilinear model with all parameters packed into one matrix, so replicas are easy to average.

    Context arrays have one row per context position. Symbol id `len(prior)` is the start-of-text padding.
    """

    prior: np.ndarray
    n_before: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, n_before: int, n_dimensions: int
    ) -> "LogBilinear":
        # The last column holds the biases; every predicted embedding has a constant 1 there.
        shape = (2 * len(prior) + 1 + n_before * (n_dimensions + 1), n_dimensions + 1)
        model = cls(
            prior,
            n_before,
            np.random.default_rng(0).normal(0, 0.03, shape).astype(np.float32),
        )
        _, output_embeddings, context_weights = model._parts(model.parameters)
        output_embeddings[:, -1], context_weights[:] = (
            0,
            np.eye(n_dimensions + 1) / n_before**0.5,
        )
        return model

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, using a full softmax."""
        _, output_embeddings, _ = self._parts(self.parameters)
        weights = output_embeddings.T.copy()
        context_tables = self._context_tables()
        weights[-1] += np.log(self.prior)
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits = _predict_embeddings(context_tables, contexts[:, batch]) @ weights
            # Clipping prevents overflow in exp and is much cheaper than subtracting each row's maximum.
            np.clip(logits, -60, 60, out=logits)
            target_logits = logits[np.arange(len(logits)), targets[batch]]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits) @ np.ones(len(self.prior), np.float32)
            )
        return log_probs

    def train(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
        squared_grad_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled AdaGrad epoch, updating `squared_grad_sums` in place for reuse across calls."""
        shuffled_indices = rng.permutation(len(targets))
        batches = np.array_split(
            shuffled_indices, -(-len(shuffled_indices) // _TRAINING_BATCH_SIZE)
        )
        # Systematic sampling tracks the prior closely, which matters because a whole batch shares the samples.
        quantiles = (
            np.arange(_NOISE_SAMPLES) + rng.random((len(batches), 1))
        ) / _NOISE_SAMPLES
        noise_batches = np.searchsorted(np.cumsum(self.prior)[:-1], quantiles)
        for batch, noise in zip(batches, noise_batches):
            gradient = self.gradient(contexts[:, batch], targets[batch], noise)
            squared_grad_sums += gradient**2
            self.parameters -= (
                learning_rate * gradient / np.sqrt(squared_grad_sums + _DAMPING)
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE logistic loss, with the `noise` samples shared across the batch."""
        input_embeddings, output_embeddings, context_weights = self._parts(
            self.parameters
        )
        predicted = _predict_embeddings(self._context_tables(), contexts)
        target_embeddings = output_embeddings.take(targets, axis=0)
        noise_embeddings = output_embeddings[noise]
        log_odds = float(np.log(len(noise)))
        target_errors = (
            _sigmoid(np.einsum("ij,ij->i", predicted, target_embeddings) - log_odds)[
                :, None
            ]
            - 1
        )
        noise_errors = _sigmoid(predicted @ noise_embeddings.T - log_odds)
        predicted_grad = (
            target_errors * target_embeddings + noise_errors @ noise_embeddings
        )
        predicted_grad[:, -1] = 0

        gradient = np.zeros_like(self.parameters)
        input_grad, output_grad, context_weight_grad = self._parts(gradient)
        output_grad += _sum_by_key(
            targets, target_errors * predicted, len(output_embeddings)
        )
        output_grad += _sum_by_key(
            noise, noise_errors.T @ predicted, len(output_embeddings)
        )
        for position, context in enumerate(contexts):
            table_grad = _sum_by_key(context, predicted_grad, len(input_embeddings))
            input_grad += table_grad @ context_weights[position].T
            context_weight_grad[position] = input_embeddings.T @ table_grad
        return gradient

    def _parts(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_symbols = len(self.prior)
        width = matrix.shape[1]
        input_embeddings, output_embeddings, context_weights = np.split(
            matrix, [n_symbols + 1, 2 * n_symbols + 1]
        )
        return (
            input_embeddings,
            output_embeddings,
            context_weights.reshape(self.n_before, width, width),
        )

    def _context_tables(self) -> np.ndarray:
        input_embeddings, _, context_weights = self._parts(self.parameters)
        return input_embeddings @ context_weights


def _predict_embeddings(context_tables: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    predicted = sum(
        table.take(context, axis=0) for table, context in zip(context_tables, contexts)
    )
    predicted[:, -1] = 1
    return predicted


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, n_keys: int) -> np.ndarray:
    width = rows.shape[1]
    flat_indices = (keys[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, rows.ravel(), n_keys * width)
        .reshape(n_keys, width)
        .astype(rows.dtype)
    )
