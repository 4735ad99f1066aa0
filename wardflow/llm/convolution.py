"""A convolutional text classifier in numpy (Kim, "Convolutional neural networks for sentence classification", 2014).

Each word vector concatenates the hashed embeddings of the whole word and of its prefixes, so that unseen
inflections resemble known ones. Each embedding is the element-wise minimum of two rows of one table, so
that a single hash collision can't make two words identical. Filters of several widths are convolved over
the whole text, max-pooled, and fed to a logistic output unit.

All parameters are trained by gradient descent, from random filters and zero embeddings. Max pooling would
backpropagate to only one window in hundreds, initially chosen at random. Training therefore starts with
log-sum-exp pooling, where every word receives a gradient, and gradually anneals it towards max pooling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardflow.llm.batches import lengths_to_offsets
from wardflow.llm.words import (
    GOLDEN_RATIO_64,
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    mix64,
)

STEM_BYTES = (4, 6)
KEYS_PER_WORD = 1 + len(STEM_BYTES)
WORDS_PER_PASS = 4096
# For texts with more words than this, a training step uses only the segments around each filter's best window.
MAX_SOFT_TEXT_LENGTH = 4096
SEGMENT_LENGTH = 64


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters: a ``2**table_bits`` by ``dimension`` table, ``filters`` per width, and the training schedule.

    The loss assumes that a fraction ``label_noise`` of the labels is wrong, to avoid overfitting to them.
    ``sharpness`` is the inverse temperature of log-sum-exp pooling at the first and last step.
    """

    table_bits: int = 19
    dimension: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.003
    embedding_rate: float = 0.3
    sharpness: tuple[float, float] = (2.0, 100.0)
    label_noise: float = 0.01
    seed: int = 0

    def keys(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word hashes and text offsets. Padding follows each text so that no window spans two texts."""
        words = TokenizedTexts.split(texts, ALPHANUMERIC_TRANSLATION)
        word_counts = np.diff(words.bounds)
        padding = max(self.widths)
        positions = np.arange(words.bounds[-1]) + np.repeat(
            padding * np.arange(len(texts)), word_counts
        )
        keys = np.zeros(
            (len(positions) + padding * len(texts), KEYS_PER_WORD), np.uint32
        )
        for column, hashes in zip(
            keys.T, [words.hashes(), *map(words.stem_hashes, STEM_BYTES)]
        ):
            column[positions] = hashes
        return keys, lengths_to_offsets(word_counts + padding)

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two embedding table row indices for each key. Padding maps to row 0."""
        return keys >> (32 - self.table_bits), (
            keys * np.uint32(GOLDEN_RATIO_64 >> 32)
        ) >> (32 - self.table_bits)

    @property
    def reach(self) -> np.ndarray:
        """Boolean mask of the window offsets that each filter covers, narrowest filter first."""
        return (
            np.arange(max(self.widths))
            < np.repeat(sorted(self.widths), self.filters)[:, None]
        )


class Gradients(NamedTuple):
    """Gradients of the mean loss for the kernels, biases, weights and intercept, and for the embeddings of ``keys``."""

    dense: list[np.ndarray]
    keys: np.ndarray
    embeddings: np.ndarray


@dataclass
class ConvolutionalClassifier:
    """``kernels[filter, offset]`` holds the weights for that window offset, and is zero beyond the filter's width."""

    architecture: ModelConfig
    table: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, config: ModelConfig
    ) -> ConvolutionalClassifier:
        """Train on texts encoded by ``ModelConfig.keys``. If only one class is present, always predict that class."""
        rng = np.random.default_rng(config.seed)
        model = cls._untrained(config, rng)
        if len(set(labels.tolist())) < 2:
            model.weights[:], model.intercept[:] = 0, 4 if labels.any() else -4
            return model
        train_indices = np.array(_deduplicate_examples(texts, labels))
        model.intercept[:] = (
            np.log(labels[train_indices].sum() / (1 - labels[train_indices]).sum())
            - model.biases @ model.weights
        )
        epochs = ceil(config.steps * config.batch_size / len(train_indices))
        order = np.concatenate(
            [
                train_indices[:0],
                *(rng.permutation(train_indices) for _ in range(epochs)),
            ]
        )

        dense_params = [model.kernels, model.biases, model.weights, model.intercept]
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in dense_params
        ]
        squared_grad_sums = np.full(len(model.table), 1e-20, np.float32)
        for step, sharpness in enumerate(
            np.geomspace(*config.sharpness, config.steps).tolist()
        ):
            batch = order[step * config.batch_size :][: config.batch_size]
            gradients = model.gradients(
                [texts[index] for index in batch], labels[batch], sharpness
            )
            lr_decay = min(1, 2 * (1 - step / config.steps))
            # Use AdaGrad for the embeddings, so that rare words learn as much from a text as common ones.
            for rows in config.rows(gradients.keys):
                squared_grad_sums[rows] += (gradients.embeddings**2).mean(axis=1)
                update = (
                    gradients.embeddings / np.sqrt(squared_grad_sums[rows])[:, None]
                )
                model.table[rows] = np.maximum(
                    model.table[rows] - config.embedding_rate * lr_decay * update, 0
                )
            model.table[0] = 0
            for param, gradient, (first_moment, second_moment) in zip(
                dense_params, gradients.dense, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += max(0.01, 1 / (step + 1)) * (
                    gradient**2 - second_moment
                )
                param -= (
                    config.learning_rate
                    * lr_decay
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-6)
                )
        return model

    @classmethod
    def _untrained(
        cls, config: ModelConfig, rng: np.random.Generator
    ) -> ConvolutionalClassifier:
        mask = config.reach
        kernels = (
            rng.standard_normal(
                (*mask.shape, KEYS_PER_WORD * config.dimension), np.float32
            )
            * mask[..., None]
        )
        kernels /= np.linalg.norm(kernels, axis=(1, 2), keepdims=True)
        table = np.zeros((2**config.table_bits, config.dimension), np.float32)
        weights = rng.uniform(0, 1 / np.sqrt(len(mask)), len(mask)).astype(np.float32)
        return cls(
            config,
            table,
            kernels,
            np.full(len(mask), 0.1, np.float32),
            weights,
            np.zeros(1, np.float32),
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a score from 0 to 1 for each text. Higher scores mean that label 1 is more likely."""
        keys, offsets = self.architecture.keys(texts)
        keys = self._after_blanks(keys)
        pooled = np.full((len(self.kernels), len(texts)), -np.inf, np.float32)
        for start in range(0, offsets[-1], WORDS_PER_PASS):
            responses = self._responses(keys, start)
            first, last = (
                np.searchsorted(
                    offsets, [start, start + responses.shape[1] - 1], "right"
                )
                - 1
            )
            max_responses = np.maximum.reduceat(
                responses, np.maximum(offsets[first : last + 1] - start, 0), axis=1
            )
            pooled[:, first : last + 1] = np.maximum(
                pooled[:, first : last + 1], max_responses
            )
        return self._output(pooled.T)[1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, sharpness: float
    ) -> Gradients:
        """Compute the loss gradients, pooling each filter as ``log(mean(exp(sharpness * response))) / sharpness``."""
        texts = [
            (
                text
                if len(text) <= MAX_SOFT_TEXT_LENGTH
                else self._around_best_windows(text)
            )
            for text in texts
        ]
        lengths = np.array([len(text) for text in texts])
        keys = self._after_blanks(np.concatenate(texts))
        starts = lengths_to_offsets(lengths)[:-1]
        kernels = self.kernels.reshape(len(self.kernels), -1)
        windows = self._windows(keys)
        responses = kernels @ windows.T
        max_responses = np.maximum.reduceat(responses, starts, axis=1)
        exp_responses = np.exp(
            np.maximum(
                sharpness * (responses - max_responses.repeat(lengths, axis=1)), -30
            )
        )
        exp_sums = np.add.reduceat(exp_responses, starts, axis=1)
        activations, scores = self._output(
            (max_responses + np.log(exp_sums / lengths) / sharpness).T
        )

        noise = self.architecture.label_noise
        noisy_probs = noise + (1 - 2 * noise) * scores
        grad_scale = (
            (1 - 2 * noise)
            * scores
            * (1 - scores)
            / np.maximum(noisy_probs * (1 - noisy_probs), 1e-30)
        )
        grad_logits = (grad_scale * (noisy_probs - labels) / len(labels)).astype(
            np.float32
        )
        grad_pooled = grad_logits[:, None] * self.weights * (activations > 0)
        grad_responses = exp_responses * (grad_pooled.T / exp_sums).repeat(
            lengths, axis=1
        )
        grad_kernels = (grad_responses @ windows).reshape(
            self.kernels.shape
        ) * self.architecture.reach[..., None]
        grad_words = np.zeros((len(keys), self.kernels.shape[2]), np.float32)
        for offset in range(self.kernels.shape[1]):
            grad_words[offset : offset + len(windows)] += (
                grad_responses.T @ self.kernels[:, offset]
            )
        unique_keys, inverse = np.unique(keys.ravel(), return_inverse=True)
        grad_embeddings = np.column_stack(
            [
                np.bincount(inverse, column)
                for column in grad_words.reshape(len(inverse), -1).T
            ]
        )
        dense_grads = [
            grad_kernels,
            grad_pooled.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        ]
        return Gradients(dense_grads, unique_keys, grad_embeddings)

    def _around_best_windows(self, text: np.ndarray) -> np.ndarray:
        """Return the segments of a long text that determine its score, scanning the whole text in bounded chunks."""
        keys = self._after_blanks(text)
        num_filters = len(self.kernels)
        max_responses = np.full(num_filters, -np.inf)
        best_positions = np.zeros(num_filters, np.int64)
        for start in range(0, len(text), WORDS_PER_PASS):
            responses = self._responses(keys, start)
            best_positions = np.where(
                responses.max(axis=1) > max_responses,
                start + responses.argmax(axis=1),
                best_positions,
            )
            max_responses = np.maximum(max_responses, responses.max(axis=1))
        return text[
            np.unique(
                (
                    best_positions[:, None] + np.arange(-SEGMENT_LENGTH, SEGMENT_LENGTH)
                ).clip(0, len(text) - 1)
            )
        ]

    def _after_blanks(self, keys: np.ndarray) -> np.ndarray:
        """Left-pad the keys so that window ``n`` ends at word ``n``."""
        return np.pad(keys, ((self.kernels.shape[1] - 1, 0), (0, 0)))

    def _vectors(self, keys: np.ndarray) -> np.ndarray:
        first, second = (
            self.table.take(rows, axis=0) for rows in self.architecture.rows(keys)
        )
        return np.minimum(first, second, out=first).reshape(*keys.shape[:-1], -1)

    def _responses(self, keys: np.ndarray, start: int) -> np.ndarray:
        """Return each filter's responses to the chunk of windows beginning at ``start``."""
        windows = self._windows(
            keys[start : start + WORDS_PER_PASS + self.kernels.shape[1] - 1]
        )
        return self.kernels.reshape(len(self.kernels), -1) @ windows.T

    def _windows(self, keys: np.ndarray) -> np.ndarray:
        vectors = self._vectors(keys)
        return sliding_window_view(vectors.ravel(), self.kernels[0].size)[
            :: vectors.shape[1]
        ].copy()

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.biases, 0)
        logits = (activations * self.weights).sum(
            axis=1, dtype=np.float64
        ) + self.intercept
        return activations, 0.5 + 0.5 * np.tanh(logits / 2)


def _deduplicate_examples(texts: Sequence[np.ndarray], labels: np.ndarray) -> list[int]:
    """Return the indices of texts that match no earlier same-label text on three of four word-bigram MinHashes.

    Without deduplication, every rare word in a heavily duplicated text would appear predictive of its label.
    """
    seen, unique_indices = set(), []
    for index, (text, label) in enumerate(zip(texts, labels.tolist())):
        word_hashes = text[:, 0].astype(np.uint64)
        bigram_hashes = mix64(
            np.roll(word_hashes, 1) * GOLDEN_RATIO_64 + word_hashes + GOLDEN_RATIO_64
        )
        minhashes = bigram_hashes[
            bigram_hashes.view(np.uint16).reshape(-1, 4).argmin(axis=0)
        ].tolist()
        signatures = {
            (label, *triple) for triple in combinations(enumerate(minhashes), 3)
        }
        if seen.isdisjoint(signatures):
            unique_indices.append(index)
        seen |= signatures
    return unique_indices
