"""A convolutional text classifier (Kim, 2014) on hashed word embeddings, in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from tallyflow.llm.arrays import is_run_start, lengths_to_parent_indices
from tallyflow.llm.words import Words, hash_strings

WIDTHS = (1, 2, 3)
DIMENSIONS = 8

_FILTERS_PER_WIDTH = 8
_STEM_BYTES = 4
_BUCKET_BITS = 32
_BATCH_SIZE = 16
_EMBEDDING_LEARNING_RATE = 0.02
_DENSE_LEARNING_RATE = 0.1
_WORD_DROPOUT = 0.1
# Pad the end of each text so that no filter spans two texts.
_PADDING = max(WIDTHS)


def word_buckets(words: Words) -> np.ndarray:
    """Return two hash buckets per distinct word: one for the word and one for its prefix, shared by inflected forms."""
    hashes = hash_strings(words.vocabulary), ~hash_strings(
        pc.binary_slice(words.vocabulary, 0, _STEM_BYTES)
    )
    return (np.column_stack(hashes) >> (64 - _BUCKET_BITS)).astype(np.uint32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class TextCnn:
    """A text CNN with multiple filter widths, max-over-time pooling and a logistic output unit.

    A word's embedding is the sum of its two bucket embeddings. Only buckets seen in multiple training texts are stored;
    all others map to the last row, which is zero. The first dimension is initialized to the bucket's naive Bayes log
    ratio, so the filters can find discriminative words even with only a few long examples.
    """

    def __init__(
        self,
        buckets: np.ndarray,
        doc_counts: np.ndarray,
        pos_counts: np.ndarray,
        pos_rate: float,
    ):
        """Initialize an untrained network for buckets that occur in `doc_counts` texts, `pos_counts` with label 1.

        `pos_rate` is the fraction of all texts with label 1.
        """
        rng = np.random.default_rng(0)
        self.buckets = buckets
        self.embeddings = np.zeros((len(buckets) + 1, DIMENSIONS), np.float32)
        self.embeddings[:-1, 0] = np.log(
            (pos_counts / pos_rate + 10)
            / ((doc_counts - pos_counts) / (1 - pos_rate) + 10)
        )
        # Each filter is a column with one block of weights per word; narrower filters mask the trailing blocks to zero.
        self._taps = (
            np.arange(_PADDING * DIMENSIONS)[:, None]
            < np.repeat(WIDTHS, _FILTERS_PER_WIDTH) * DIMENSIONS
        )
        self.filters = (rng.normal(0, 0.1, self._taps.shape) * self._taps).astype(
            np.float32
        )
        self.filters[0] += 0.5
        self.filter_biases = np.full(self.filters.shape[1], -0.5)
        self.output = np.full(self.filters.shape[1], 0.1)
        self.output_bias = np.array([np.log(pos_rate / (1 - pos_rate))])
        self._squares = [np.ones_like(weights) for weights in self._dense]

    def state(self) -> np.ndarray:
        """Return a copy of the model parameters and optimizer state, in rows of `DIMENSIONS` values."""
        flat = np.concatenate(
            [tensor.ravel() for tensor in self._parts], dtype=np.float32
        )
        return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def move(self, delta: np.ndarray) -> None:
        """Apply `delta`, the difference between two states, in place."""
        for tensor, update in zip(
            self._parts,
            np.split(delta.ravel(), np.cumsum([tensor.size for tensor in self._parts])),
        ):
            tensor += update.reshape(tensor.shape)

    def rows_of(self, words: Words) -> list[np.ndarray]:
        """Return one array per text with the two embedding indices of each word."""
        return np.split(
            self._rows(word_buckets(words))[words.codes], words.bounds[1:-1]
        )

    def train(
        self,
        texts: Sequence[np.ndarray],
        labels: Sequence[int],
        rng: np.random.Generator,
    ) -> None:
        """Train for one epoch on texts encoded by `rows_of`, minimizing log loss.

        Dense weights are updated with AdaGrad. Embeddings of the words selected by max pooling use plain SGD.
        """
        for batch in np.array_split(
            rng.permutation(len(texts)), -(-len(texts) // _BATCH_SIZE)
        ):
            grads = [self._learn(texts[i], labels[i], rng) for i in batch]
            for weights, grad_sq_sum, grad in zip(
                self._dense, self._squares, map(sum, zip(*grads))
            ):
                grad_sq_sum += grad**2
                weights += _DENSE_LEARNING_RATE * grad / np.sqrt(grad_sq_sum)

    def logits(self, words: Words, chunk_size: int = 1 << 14) -> np.ndarray:
        """Return the log odds of label 1 for each text, without truncation."""
        vectors = self.embeddings[self._rows(word_buckets(words))].sum(axis=1)
        vectors = np.vstack([vectors, self.embeddings[-1]])
        codes = np.insert(words.codes, np.repeat(words.bounds[1:], _PADDING), -1)
        text_indices = lengths_to_parent_indices(words.counts + _PADDING)
        # Each window belongs to the text of its first word. Of the windows that start in padding, only the first is used.
        starts = np.flatnonzero(
            text_indices[: len(text_indices) - _PADDING + 1]
            == text_indices[_PADDING - 1 :]
        )
        pooled = np.full(
            (self.filters.shape[1], len(words.counts)), -np.inf, np.float32
        )
        for chunk in np.split(starts, range(chunk_size, len(starts), chunk_size)):
            windows = vectors.take(codes[chunk[:, None] + np.arange(_PADDING)], axis=0)
            feature_maps = (
                self.filters.T @ windows.reshape(len(chunk), len(self.filters)).T
            )
            text_starts = np.flatnonzero(is_run_start(text_indices[chunk]))
            chunk_texts = text_indices[chunk[text_starts]]
            pooled[:, chunk_texts] = np.maximum(
                pooled[:, chunk_texts],
                np.maximum.reduceat(feature_maps, text_starts, axis=1),
            )
        return (
            np.maximum(pooled.T + self.filter_biases, 0) @ self.output
            + self.output_bias
        )

    @property
    def _dense(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.output, self.output_bias]

    @property
    def _parts(self) -> list[np.ndarray]:
        return [self.embeddings, *self._dense, *self._squares]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.buckets)

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        return (
            self._index.get_indexer(buckets.ravel())
            .reshape(buckets.shape)
            .astype(np.int32)
        )

    def _learn(
        self, indices: np.ndarray, label: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Update the embeddings for one text and return its log-likelihood gradients for the dense weights."""
        dropout_mask = rng.random((len(indices), 1)) < _WORD_DROPOUT
        indices = np.vstack(
            [np.where(dropout_mask, -1, indices), np.full((_PADDING, 2), -1)]
        )
        vectors = self.embeddings.take(indices[:, 0], axis=0) + self.embeddings.take(
            indices[:, 1], axis=0
        )
        windows = np.hstack(
            [
                vectors[offset : len(vectors) - _PADDING + 1 + offset]
                for offset in range(_PADDING)
            ]
        )
        feature_maps = self.filters.T @ windows.T
        argmax = feature_maps.argmax(axis=1)
        features = np.maximum(
            feature_maps[np.arange(len(argmax)), argmax] + self.filter_biases, 0
        )
        error = label - sigmoid(features @ self.output + self.output_bias)
        pooled_grad = error * self.output * (features > 0)
        updates = (self.filters * (_EMBEDDING_LEARNING_RATE * pooled_grad)).T.reshape(
            len(argmax), _PADDING, 1, DIMENSIONS
        )
        np.add.at(
            self.embeddings,
            indices[argmax[:, None] + np.arange(_PADDING)],
            updates.astype(np.float32),
        )
        self.embeddings[-1] = 0
        return (
            windows[argmax].T * pooled_grad * self._taps,
            pooled_grad,
            error * features,
            error,
        )
