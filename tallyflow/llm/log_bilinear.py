"""A log-bilinear language model trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012)."""

from __future__ import annotations

import numpy as np

_BATCH_SIZE = 1024
# Number of examples that share one set of noise samples, so their noise scores are a single matrix product.
_NOISE_GROUP = 64
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.1


class LogBilinear:
    """Predicts a symbol from the two preceding symbols.

    The two context embeddings are linearly projected to a predicted embedding. A symbol's score is the dot product
    of that prediction and its target embedding, plus a bias, plus its log probability under `unigram`, which is also
    the noise distribution. `state` holds all learned values: a row of weights and a row of AdaGrad accumulators.
    """

    def __init__(
        self, unigram: np.ndarray, dimensions: int = 16, state: np.ndarray | None = None
    ):
        self.unigram = unigram
        self.dimensions = dimensions
        n_symbols = len(unigram)
        self._shapes = (
            (n_symbols, dimensions),
            (2 * dimensions, dimensions),
            (n_symbols, dimensions + 1),
        )
        if state is None:
            state = np.ones((2, sum(rows * columns for rows, columns in self._shapes)))
            state[0] = np.random.default_rng(0).normal(0, 0.05, state.shape[1])
        self.state = state.astype(np.float32)

    def train(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Train for one shuffled pass over rows of two context symbols and a target symbol."""
        order = np.resize(
            rng.permutation(len(trigrams)),
            -(-len(trigrams) // _NOISE_GROUP) * _NOISE_GROUP,
        )
        noise = rng.choice(
            len(self.unigram),
            (len(order) // _NOISE_GROUP, _NOISE_SAMPLES),
            p=self.unigram,
        )
        weights, squared_grad_sums = self.state
        for start in range(0, len(order), _BATCH_SIZE):
            batch_noise = noise[
                start // _NOISE_GROUP : (start + _BATCH_SIZE) // _NOISE_GROUP
            ]
            gradient = self.gradient(
                trigrams[order[start : start + _BATCH_SIZE]], batch_noise
            )
            squared_grad_sums += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the gradient of the NCE log likelihood, contrasting each target with its group's noise samples."""
        contexts, projection, targets = self._layers()
        history, predicted = self._predict(trigrams)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        positives = targets.take(trigrams[:, 2], axis=0)
        negatives = targets.take(noise, axis=0)
        log_samples = np.float32(np.log(noise.shape[1]))
        positive_grads = _sigmoid(
            log_samples - np.einsum("ij,ij->i", predicted, positives)
        )[:, None]
        negative_grads = -_sigmoid(grouped @ negatives.swapaxes(1, 2) - log_samples)
        prediction_grads = (
            positive_grads * positives
            + (negative_grads @ negatives).reshape(positives.shape)
        )[:, :-1]
        target_grads = np.vstack(
            [positive_grads * predicted, *(negative_grads.swapaxes(1, 2) @ grouped)]
        )
        layer_grads = [
            _accumulate_gradients(
                trigrams[:, :2].ravel(), prediction_grads @ projection.T, contexts.shape
            ),
            (history.T @ prediction_grads).ravel(),
            _accumulate_gradients(
                np.append(trigrams[:, 2], noise), target_grads, targets.shape
            ),
        ]
        return np.concatenate(layer_grads, dtype=np.float32)

    def log_normalisers(self) -> np.ndarray:
        """Return the log-sum-exp of all symbol scores for every pair of context symbols.

        Scores are additive over the two context positions, so all sums reduce to a single matrix product.
        """
        contexts, projection, targets = (
            layer.astype(float) for layer in self._layers()
        )
        first, second = (
            np.exp(contexts @ weights @ targets[:, :-1].T)
            for weights in np.split(projection, 2)
        )
        first *= self.unigram * np.exp(targets[:, -1])
        return np.log(first @ second.T).astype(np.float32)

    def log_lifts(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of each target symbol's normalised probability to its unigram probability."""
        targets = self._layers()[2]
        lifts = np.empty(len(trigrams))
        for start in range(0, len(trigrams), 8 * _BATCH_SIZE):
            batch = trigrams[start : start + 8 * _BATCH_SIZE]
            scores = np.einsum(
                "ij,ij->i", self._predict(batch)[1], targets.take(batch[:, 2], axis=0)
            )
            lifts[start : start + len(batch)] = (
                scores - log_normalisers[batch[:, 0], batch[:, 1]]
            )
        return lifts

    def _layers(self) -> list[np.ndarray]:
        """Return context embeddings, both positions' projections, and target embeddings (bias in the last column)."""
        ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        return [
            layer.reshape(shape)
            for layer, shape in zip(np.split(self.state[0], ends[:-1]), self._shapes)
        ]

    def _predict(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        contexts, projection, _ = self._layers()
        history = contexts.take(trigrams[:, :2], axis=0).reshape(len(trigrams), -1)
        return history, np.hstack(
            [history @ projection, np.ones((len(trigrams), 1), np.float32)]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _accumulate_gradients(
    rows: np.ndarray, gradients: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Scatter-add `gradients` into `rows` of a zero matrix of `shape`, and return it flattened."""
    flat_indices = rows[:, None] * shape[1] + np.arange(shape[1])
    return np.bincount(flat_indices.ravel(), gradients.ravel(), shape[0] * shape[1])
