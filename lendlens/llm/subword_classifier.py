"""A fastText-style text classifier: linear softmax over averaged embeddings of hashed subwords.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Model size depends
only on the settings and the number of classes, so it can be broadcast to every executor.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlens.llm.arrays import (
    uint64_windows,
    sizes_to_offsets,
    ranges,
    splitmix64_mix,
    segment_sums,
)
from lendlens.llm.batches import text_bytes
from lendlens.llm.words import NON_ALPHABETIC, split_words

SUBWORD_BYTES = (2, 3, 4)

_CALIBRATION_STRIDE = 5
_CALIBRATION_PASSAGES = 4000
_LABEL_NOISE_RATES = (0.0003, 0.003, 0.01, 0.03, 0.1, 0.2, 0.4)


class ClassifierSettings(NamedTuple):
    """Hyperparameters for model size, training and calibration.

    A text is rejected if the calibrated probability of its top class is below ``min_confidence``.
    """

    bucket_bits: int = 17
    dimensions: int = 16
    n_steps: int = 20_000
    learning_rate: float = 1.0
    passage_words: int = 32
    min_confidence: float = 0.6
    seed: int = 42


class Classifier(NamedTuple):
    """A trained model. Logits for a text with n subwords are scaled by ``n / (n + damping)``."""

    embeddings: np.ndarray
    weights: np.ndarray
    damping: float
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated class probabilities for each text, without truncation."""
        corpus = Subwords(texts, len(self.embeddings))
        sums = np.column_stack(
            [corpus.sum_by_text(values) for values in self.embeddings.T.copy()]
        )
        n_subwords = segment_sums(corpus.sizes[corpus.words], corpus.offsets)
        return _softmax(
            sums @ self.weights / np.maximum(n_subwords + self.damping, 1)[:, None]
        )


class Subwords:
    """Hashed byte n-grams for a batch of texts, stored once per distinct word.

    Words are lowercased, exclude ASCII digits and punctuation, and are wrapped in boundary markers.
    """

    def __init__(self, texts: pa.Array, n_buckets: int):
        words = split_words(pc.utf8_lower(texts), NON_ALPHABETIC, lower=False)
        (self.words, vocabulary), self.offsets = words.numbered(), words.offsets
        word_bytes, bounds = text_bytes(vocabulary)
        byte_windows = uint64_windows(np.insert(word_bytes, bounds, ord(" ")))
        starts = bounds[:-1] + np.arange(len(vocabulary))
        counts = [
            np.maximum(np.diff(bounds) + 3 - length, 0) for length in SUBWORD_BYTES
        ]
        self.sizes = sum(counts)
        self.bounds = sizes_to_offsets(self.sizes)
        self.buckets = np.empty(self.bounds[-1], dtype=np.int64)
        write_offsets = self.bounds[:-1]
        for length, count in zip(SUBWORD_BYTES, counts):
            ngrams = byte_windows[ranges(starts, count)] >> (64 - 8 * length)
            self.buckets[ranges(write_offsets, count)] = (
                (splitmix64_mix(ngrams) >> 32) * n_buckets
            ) >> 32
            write_offsets = write_offsets + count

    def sum_by_text(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum ``bucket_values`` over the subwords of each text."""
        word_sums = segment_sums(bucket_values[self.buckets], self.bounds).astype(
            np.float64
        )
        return segment_sums(word_sums[self.words], self.offsets)

    def of_passage(self, start: int, n_words: int) -> np.ndarray:
        """Return the subword hash buckets for ``n_words`` consecutive words from ``start``."""
        word_ids = self.words[start : start + n_words]
        return self.buckets[ranges(self.bounds[word_ids], self.sizes[word_ids])]


def train_classifier(
    texts: pa.Array, labels: np.ndarray, settings: ClassifierSettings
) -> Classifier:
    """Train a classifier by stochastic gradient descent on random passages. Labels start at 0.

    Every fifth text in each class is held out for probability calibration.
    Embeddings are initialized to zero, so subwords unseen in training do not favour any class.
    """
    rng = np.random.default_rng(settings.seed)
    corpus = Subwords(texts, 2**settings.bucket_bits)
    n_classes = labels.max(initial=0) + 1
    embeddings = np.zeros(
        (2**settings.bucket_bits, settings.dimensions), dtype=np.float32
    )
    weights = rng.standard_normal((settings.dimensions, n_classes), dtype=np.float32)
    model = Classifier(
        embeddings, weights, damping=0.0, threshold=settings.min_confidence
    )
    has_words = np.diff(corpus.offsets) > 0
    is_holdout = np.zeros(len(labels), dtype=bool)
    for label in range(n_classes):
        example_idx = np.flatnonzero(has_words & (labels == label))
        is_holdout[example_idx[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    if has_words.any():
        sample_idx = rng.choice(
            np.flatnonzero(has_words & ~is_holdout), settings.n_steps
        )
        passages = _sample_passages(corpus, sample_idx, settings.passage_words, rng)
        lr_schedule = np.linspace(
            settings.learning_rate, 0, settings.n_steps, endpoint=False
        )
        for passage, label, lr in zip(
            passages, labels[sample_idx], lr_schedule.tolist()
        ):
            _sgd_step(model, corpus.of_passage(*passage), label, lr)
    if is_holdout.any():
        sample_idx = rng.choice(np.flatnonzero(is_holdout), _CALIBRATION_PASSAGES)
        passages = _sample_passages(
            corpus, sample_idx, 16 * settings.passage_words, rng
        )
        model = _calibrate(model, corpus, passages, labels[sample_idx])
    return model


def _sample_passages(
    corpus: Subwords, text_idx: np.ndarray, max_words: int, rng: np.random.Generator
) -> list[tuple[int, int]]:
    """Sample a (start, length) passage from each selected text, with log-uniform lengths."""
    word_counts = np.diff(corpus.offsets)[text_idx]
    lengths = np.minimum(
        (max_words + 1) ** rng.random(len(text_idx)), word_counts
    ).astype(int)
    starts = corpus.offsets[text_idx] + rng.integers(word_counts - lengths + 1)
    return list(zip(starts.tolist(), lengths.tolist()))


def _sgd_step(model: Classifier, buckets: np.ndarray, label: int, lr: float) -> None:
    """Apply one in-place SGD update for a single example's cross-entropy loss."""
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    frequencies = (counts / len(buckets)).astype(np.float32)
    mean_embedding = frequencies @ model.embeddings[bucket_ids]
    error = _softmax(mean_embedding @ model.weights)
    error[label] -= 1
    model.embeddings[bucket_ids] -= np.outer(frequencies, lr * (model.weights @ error))
    # Each example updates all weights but few embeddings, so the weights use a lower learning rate.
    model.weights[:] -= np.outer(mean_embedding, lr / len(mean_embedding) * error)


def _calibrate(
    model: Classifier,
    corpus: Subwords,
    passages: list[tuple[int, int]],
    labels: np.ndarray,
) -> Classifier:
    """Grid-search the temperature and damping that maximize the holdout log-likelihood.

    The likelihood allows for label noise, since a passage may be a quotation in another language.
    Otherwise those few outliers would lower the confidence of every unambiguous text.
    """
    sums = np.zeros((len(labels), len(model.weights)))
    sizes = np.zeros((len(labels), 1))
    for i, passage in enumerate(passages):
        buckets = corpus.of_passage(*passage)
        sums[i], sizes[i] = model.embeddings[buckets].sum(axis=0), len(buckets)
    logits = sums @ model.weights
    n_classes = model.weights.shape[1]

    def log_likelihood(params: tuple[float, float]) -> float:
        temperature, damping = params
        label_probs = _softmax(logits / temperature / (sizes + damping))[
            np.arange(len(labels)), labels
        ]
        return max(
            np.log((1 - w) * label_probs + w / n_classes).sum()
            for w in _LABEL_NOISE_RATES
        )

    param_grid = product(2.0 ** np.arange(-2, 3.5, 0.5), [0, *2.0 ** np.arange(1, 9)])
    temperature, damping = max(param_grid, key=log_likelihood)
    return model._replace(weights=model.weights / temperature, damping=damping)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
