"""A convolutional text classifier with a static and a trainable channel (Kim, 2014), in NumPy.

Both channels are hashed word embeddings. Max pooling backpropagates to one window per filter, so a
rare predictive word in a long text would hardly ever be learned from a random initialization. The
static channel therefore gives each word and its stem an evidence score: a scaled log-likelihood
ratio computed from the labelled texts that contain it.

Each filter keeps its top ``POOL_TOP_K`` activations (k-max pooling; Kalchbrenner et al., 2014). The
maximum alone cannot distinguish a text with one ambiguous word from a text with several.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from corpusfreq.llm.arrays import (
    sizes_to_offsets,
    mix,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from corpusfreq.llm.words import tokenize_normalized

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOL_TOP_K = 3
STEM_BYTES = 6
STATIC_SLOTS = 1 << 22
TRAINED_SLOTS = 1 << 16
TRAINED_DIMENSIONS = 6

# To count as evidence, a word must occur in several more positive texts than expected by chance.
EVIDENCE_SCALE = 12.0
PURITY = 0.95

BATCH_TEXTS = 32
EPOCHS = 3
MIN_STEPS = 400
LEARNING_RATE = 0.03
EMBEDDING_RATE = 0.02
WEIGHT_DECAY = 1e-4

_STATIC_DIMENSIONS = 2
_MAX_FILTER_WIDTH = max(WIDTHS)
_WINDOW_BATCH_SIZE = 1 << 14


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) row per word, and each text's offsets into those rows."""
    words = tokenize_normalized(texts)
    return (
        np.column_stack([words.hashes(), mix(words.hashes(STEM_BYTES))]),
        words.bounds,
    )


class TextCnn:
    """A text CNN with embeddings, multi-width filters, k-max pooling and a logistic output."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        dimensions = _STATIC_DIMENSIONS + TRAINED_DIMENSIONS
        self._mask = (np.arange(_MAX_FILTER_WIDTH)[:, None, None] < widths).astype(
            np.float32
        )
        self.static = np.zeros(STATIC_SLOTS, np.uint8)
        self.trained = self._noise(0.05, TRAINED_SLOTS, TRAINED_DIMENSIONS)
        self.filters = (
            self._noise(0.2, _MAX_FILTER_WIDTH, dimensions, len(widths)) * self._mask
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = self._noise(0.2, len(widths), POOL_TOP_K) / POOL_TOP_K
        self.output_bias = np.full(1, -4, np.float32)
        # Initialize the first filter to respond only to the static channel's evidence scores.
        self.filters[0, :, 0] = [1.5] * _STATIC_DIMENSIONS + [0] * TRAINED_DIMENSIONS
        self.output[0] = [2.5] + [0] * (POOL_TOP_K - 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1, using only the bias if it has no words."""
        features, offsets = extract_word_features(texts)
        evidence = np.minimum(
            *self.static[_hash_static_indices(features)]
        ) / np.float32(255)
        inputs, _, offsets = self._embed(evidence, features[:, 0], offsets)
        window_rows = offsets_to_row_indices(offsets)
        pooled = np.zeros((len(texts), *self.output.shape), np.float32)
        for start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            rows = window_rows[start : start + _WINDOW_BATCH_SIZE]
            activations = self._convolve(
                inputs[start : start + len(rows) + _MAX_FILTER_WIDTH - 1]
            )
            for first, end in pairwise(find_run_offsets(rows).tolist()):
                candidates = np.hstack([pooled[rows[first]], activations[:, first:end]])
                pooled[rows[first]] = np.partition(candidates, -POOL_TOP_K)[
                    :, -POOL_TOP_K:
                ]
        return self._probability(np.sort(pooled)[..., ::-1]).astype(np.float64)

    def fit(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> TextCnn:
        """Train on per-text features from :func:`extract_word_features`.

        Uses Adam for the filters and output layer, and SGD for the embeddings.
        """
        if not any(labels):
            self.output[:] = 0
            return self
        evidence = self._count_evidence(examples, labels)
        dense_params = [self.filters, self.filter_bias, self.output, self.output_bias]
        moments = [
            np.zeros((2, *weights.shape), np.float32) for weights in dense_params
        ]
        n_steps = max(MIN_STEPS, EPOCHS * len(examples) // BATCH_TEXTS)
        batches = np.resize(
            self._random.permutation(len(examples)), (n_steps, BATCH_TEXTS)
        )
        for step, batch in enumerate(batches, 1):
            gradients = self._learn(
                np.concatenate([evidence[i] for i in batch]) / np.float32(255),
                np.concatenate([examples[i][:, 0] for i in batch]),
                sizes_to_offsets([len(examples[i]) for i in batch]),
                labels[batch],
            )
            lr = (
                LEARNING_RATE
                * (1 - step / n_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, (mean, mean_square) in zip(
                dense_params, gradients, moments
            ):
                gradient = gradient / BATCH_TEXTS + WEIGHT_DECAY * weights
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                weights -= lr * mean / (np.sqrt(mean_square) + 1e-4)
        return self

    def _count_evidence(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> list:
        """Populate the static channel and return leave-one-out evidence scores for each example.

        Training on these avoids target leakage: the scores are as strong as those of unseen text.
        """
        n_words = np.array([len(np.unique(features[:, 0])) for features in examples])
        prior = (n_words @ labels + 1) / (n_words.sum() + 2)
        weights = np.log([(1 - PURITY) / (1 - prior), PURITY / prior]).astype(
            np.float32
        )
        log_ratio = np.zeros(STATIC_SLOTS, np.float32)
        for features, label in zip(examples, labels):
            # Each bucket is updated only once per text, even if its index is repeated.
            log_ratio[_hash_static_indices(features)] += weights[
                label
            ] * _count_feature_votes(features)

        def quantize(values: np.ndarray) -> np.ndarray:
            return (255 * np.tanh(np.maximum(values, 0) / EVIDENCE_SCALE)).astype(
                np.uint8
            )

        self.static[log_ratio > 0] = quantize(log_ratio[log_ratio > 0])
        return [
            quantize(
                np.minimum(*log_ratio[_hash_static_indices(features)])
                - weights[label] * _count_feature_votes(features)
            )
            for features, label in zip(examples, labels)
        ]

    def _learn(
        self,
        evidence: np.ndarray,
        word_hashes: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> list[np.ndarray]:
        """Update the embeddings on a batch and return log-loss gradients for the other layers."""
        inputs, buckets, offsets = self._embed(evidence, word_hashes, offsets)
        activations = self._convolve(inputs)
        filter_indices = np.arange(len(self.output))
        top_indices = np.zeros((len(labels), *self.output.shape), np.int64)
        pooled = np.zeros(top_indices.shape, np.float32)
        for row in np.flatnonzero(np.diff(offsets)):
            row_activations = activations[:, offsets[row] : offsets[row + 1]]
            for rank in range(POOL_TOP_K):
                max_indices = row_activations.argmax(axis=1)
                top_indices[row, :, rank] = offsets[row] + max_indices
                pooled[row, :, rank] = np.maximum(
                    row_activations[filter_indices, max_indices], 0
                )
                row_activations[filter_indices, max_indices] = 0

        error = self._probability(pooled) - labels
        pooled_grad = error[:, None, None] * self.output * (pooled > 0)
        windows = np.minimum(
            np.add.outer(np.arange(_MAX_FILTER_WIDTH), top_indices), len(inputs) - 1
        )
        embed_grad = np.einsum(
            "tfk,pdf->ptfkd", pooled_grad, self.filters[:, _STATIC_DIMENSIONS:]
        )
        is_word = buckets[windows] >= 0
        np.subtract.at(
            self.trained,
            buckets[windows][is_word],
            EMBEDDING_RATE * embed_grad[is_word],
        )
        filter_grad = (
            np.einsum("tfk,ptfkd->pdf", pooled_grad, inputs[windows]) * self._mask
        )
        output_grad = np.tensordot(error, pooled, 1)
        return [
            filter_grad,
            pooled_grad.sum(axis=(0, 2)),
            output_grad,
            error.sum(keepdims=True),
        ]

    def _embed(
        self, evidence: np.ndarray, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return input vectors, embedding buckets and window offsets, zero-padding each text."""
        sizes = np.diff(offsets)
        offsets = sizes_to_offsets(sizes + (_MAX_FILTER_WIDTH - 1) * (sizes > 0))
        positions = concat_ranges(offsets[:-1], sizes)
        buckets = np.full(offsets[-1] + _MAX_FILTER_WIDTH - 1, -1)
        buckets[positions + _MAX_FILTER_WIDTH - 1] = word_hashes & (TRAINED_SLOTS - 1)
        inputs = np.zeros((len(buckets), self.filters.shape[1]), np.float32)
        inputs[positions + _MAX_FILTER_WIDTH - 1, :_STATIC_DIMENSIONS] = evidence
        inputs[:, _STATIC_DIMENSIONS:] = self.trained.take(buckets, axis=0)
        inputs[buckets < 0] = 0
        return inputs, buckets, offsets

    def _convolve(self, inputs: np.ndarray) -> np.ndarray:
        """Return the activation of each filter (rows) for each window (columns)."""
        n_windows = len(inputs) - _MAX_FILTER_WIDTH + 1
        shifted = (
            self.filters[p].T @ inputs[p : p + n_windows].T
            for p in range(_MAX_FILTER_WIDTH)
        )
        return sum(shifted, self.filter_bias[:, None])

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (np.tensordot(pooled, self.output) + self.output_bias) / 2
        )

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, scale, shape).astype(np.float32)


def _count_feature_votes(features: np.ndarray) -> np.ndarray:
    """Return a text's feature counts: 1 for a word, and the number of distinct forms for a stem."""
    _, unique_word_indices = np.unique(features[:, 0], return_index=True)
    _, stem_ids = np.unique(features[:, 1], return_inverse=True)
    counts = np.ones(features.shape, np.float32)
    counts[:, 1] = np.bincount(stem_ids[unique_word_indices])[stem_ids]
    return counts


def _hash_static_indices(features: np.ndarray) -> np.ndarray:
    """Map each hash to two buckets of the static channel.

    Callers take the minimum of the two, so a single collision cannot inflate a word's score.
    """
    return (np.stack([features >> 16, features >> 40]) & (STATIC_SLOTS - 1)).view(
        np.int64
    )
