"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's vector is the sum of three embedding rows. Two are indexed by hashes of the word, limiting
the impact of a single collision, and one by a hash of its prefix, which inflected forms share.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress, product

import numpy as np
import pyarrow as pa

from cupcast.llm.arrays import mix64
from cupcast.llm.words import Words

ROW_BITS = 19
ROWS_PER_WORD = 3
STEM_BYTES = 5
WINDOWS_AT_ONCE = 8192
MIN_PAIR_EVIDENCE = 0.5

# Padding token. All of its indices point to embedding row 0, which is kept at zero.
NO_WORD = np.uint64(0)


@dataclass(frozen=True)
class CnnParams:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    weight_decay: float = 0.003
    seed: int = 0


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's three row indices packed into 64 bits, and each text's word offset."""
    words = Words.of(texts)
    stems = words.hashes(STEM_BYTES) >> (64 - ROW_BITS)
    return words.hashes() >> (64 - 2 * ROW_BITS) << ROW_BITS | stems, words.offsets


@dataclass
class TextCnn:
    """Binary CNN text classifier.

    `filters` has axes (filter, word, dimension); `taps` masks unused positions in narrower filters.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    taps: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @staticmethod
    def fit(
        texts: Sequence[np.ndarray], labels: np.ndarray, params: CnnParams
    ) -> TextCnn:
        """Minimise log loss, using sparse SGD for the embeddings and Adam for dense parameters.

        If either class is missing, the model predicts the smoothed positive rate for every text.
        """
        rng = np.random.default_rng(params.seed)
        model = _init_model(texts, labels, params, rng)
        if labels.all() or not labels.any():
            model.weights[:] = 0
            return model
        dense_params = (model.filters, model.biases, model.weights, model.intercept)
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        for step in range(1, params.steps + 1):
            batch = rng.integers(len(texts), size=params.batch_size)
            windows = model._strongest_windows([texts[example] for example in batch])
            word_grads, *gradients = model._gradients(
                windows, labels[batch], params.weight_decay
            )
            lr_scale = 1 - (step - 1) / params.steps
            for rows in _rows(windows):
                np.subtract.at(
                    model.embeddings,
                    rows,
                    lr_scale * params.embedding_rate * word_grads,
                )
            model.embeddings[0] = 0
            for param, gradient, (mean, mean_square) in zip(
                dense_params, gradients, moments
            ):
                mean += 0.1 * (gradient - mean)
                mean_square += 0.001 * (gradient**2 - mean_square)
                rms = np.sqrt(mean_square / (1 - 0.999**step)) + 1e-8
                param -= lr_scale * params.learning_rate * mean / (1 - 0.9**step) / rms
        return model

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the positive-class probability of each text, given as hashed words."""
        return self._forward(self._strongest_windows(texts))[-1]

    def _embed(self, words: np.ndarray) -> np.ndarray:
        return self.embeddings.take(_rows(words), axis=0).sum(axis=0)

    def _strongest_windows(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Convolve and max-pool, returning the highest-activation window per text and filter."""
        num_filters, width, _ = self.filters.shape
        kernels = self.filters.reshape(num_filters, -1)
        padding = np.full(width, NO_WORD)
        windows = np.empty((len(texts), num_filters, width), np.uint64)
        for i, words in enumerate(texts):
            padded = np.concatenate([padding[1:], words, padding])
            running_max = -np.inf
            for start in range(0, len(padded) - width + 1, WINDOWS_AT_ONCE):
                vectors = self._embed(
                    padded[start : start + WINDOWS_AT_ONCE + width - 1]
                )
                num_windows = len(vectors) - width + 1
                activations = (
                    kernels
                    @ np.hstack([vectors[n : n + num_windows] for n in range(width)]).T
                )
                best = activations.argmax(axis=1)
                chunk_max = activations[np.arange(num_filters), best]
                is_new_max = chunk_max > running_max
                running_max = np.maximum(chunk_max, running_max)
                windows[i, is_new_max] = padded[
                    start + best[is_new_max, None] + np.arange(width)
                ]
        return windows

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self._embed(windows)
        pooled = np.maximum((vectors * self.filters).sum(axis=(2, 3)) + self.biases, 0)
        logits = (pooled * self.weights).sum(axis=1, dtype=np.float64) + self.intercept
        return vectors, pooled, np.exp(-np.logaddexp(0, -logits))

    def _gradients(
        self, windows: np.ndarray, labels: np.ndarray, decay: float
    ) -> list[np.ndarray]:
        """Return mean-loss gradients for the windows' word vectors, then each dense parameter."""
        vectors, pooled, probs = self._forward(windows)
        logit_grads = (probs - labels) / len(labels)
        conv_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        expanded_grads = conv_grads[:, :, None, None]
        return [
            expanded_grads * self.filters,
            (expanded_grads * vectors).sum(axis=0) * self.taps + decay * self.filters,
            conv_grads.sum(axis=0),
            logit_grads @ pooled + decay * self.weights,
            logit_grads.sum(keepdims=True),
        ]


def _rows(words: np.ndarray) -> np.ndarray:
    shifts = np.arange(ROWS_PER_WORD).reshape(-1, *[1] * words.ndim) * ROW_BITS
    return words.view(np.int64) >> shifts & (1 << ROW_BITS) - 1


def _init_model(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    params: CnnParams,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise a model whose filters detect unigrams and bigrams typical of the positive class.

    Max pooling backpropagates to only one window per filter, so random initialisation would rarely
    find the few predictive words in a long text. The first embedding dimension starts as a word's
    unigram evidence, and the next two as its extra evidence as a bigram's first and second word.
    """
    prior = (labels.sum() + 0.1) / (len(labels) + 1)
    embeddings = np.zeros((1 << ROW_BITS, params.dimensions), np.float32)
    embeddings[:, 0] = unigram_scores = _compute_evidence(
        map(_rows, texts), labels, prior
    )
    bigram_scores = _compute_evidence(map(_hash_bigrams, texts), labels, prior)
    for words in compress(texts, labels):
        rows = _rows(words)
        word_scores = unigram_scores[rows].max(axis=0)
        gains = (
            bigram_scores[_hash_bigrams(words)].min(axis=0)
            - word_scores[:-1]
            - word_scores[1:]
        )
        predictive = np.flatnonzero(gains > MIN_PAIR_EVIDENCE)
        for offset, row_ids in product((0, 1), rows):
            np.maximum.at(
                embeddings[:, 1 + offset],
                row_ids[predictive + offset],
                gains[predictive],
            )
    embeddings[0] = 0

    widths = np.repeat(params.widths, params.filters_per_width)
    taps = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    filters = rng.normal(0, 0.1, (*taps.shape[:2], params.dimensions))
    filters[:, :, 0] += 1 / np.sqrt(widths[:, None])
    for offset in range(min(2, widths.max())):
        filters[widths > 1, offset, 1 + offset] += 0.5
    return TextCnn(
        embeddings,
        filters=(filters * taps).astype(np.float32),
        taps=taps,
        biases=np.full(len(widths), 0.01),
        weights=np.full(len(widths), 1 / len(widths)),
        intercept=np.log([prior / (1 - prior)]),
    )


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return _rows(mix64(mix64(words[:-1]) ^ words[1:]))


def _compute_evidence(
    rows_by_text: Iterable[np.ndarray], labels: np.ndarray, prior: float
) -> np.ndarray:
    """Score each embedding row by how far its positive rate's lower bound exceeds the base rate."""
    counts = np.zeros((2, 1 << ROW_BITS), np.float32)
    for rows, label in zip(rows_by_text, labels):
        counts[int(label)][rows] += 1
    total = counts.sum(axis=0, dtype=float)
    base_rate = (counts[1].sum(dtype=float) + prior) / (total.sum() + 1)

    # Lower bound of the Wilson score interval with z = 3.
    margin = 3 * np.sqrt(counts[0] * counts[1] / np.maximum(total, 1) + 9 / 4)
    lower_bound = (counts[1] + 9 / 2 - margin) / (total + 9)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
