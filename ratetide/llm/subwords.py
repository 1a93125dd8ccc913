"""A linear softmax text classifier over averaged character n-gram embeddings.

Each word is represented by itself and its n-grams, as in Joulin et al. (2017), so an unseen
misspelling still shares most of its embeddings with the intended word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratetide.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    extract_substrings,
)
from ratetide.llm.hashing import (
    WHITE_SPACE,
    Spans,
    lowercase_code_points,
    split_lowercase_words,
    span_hashes,
)

N_BUCKETS = 1 << 21

# Other symbols are kept inside words, where they often substitute for letters.
_SEPARATORS = WHITE_SPACE + b'.,;:?"()'
_NGRAM_SIZES = np.array([3, 4, 5])
_SLICE_BYTES = 1 << 17
_VALUES_PER_BATCH = 1 << 17

_LEARNING_RATE = 2.0

# Pseudocount of base-rate occurrences used to smooth each subword's association score.
_PRIOR_COUNT = 5

# Embedding learning rates scale with the association score raised to this power, so subwords
# with spurious associations are barely updated.
_FOCUS = 4

# Contrast vector: the logit of label 1 minus the logit of label 0.
_CONTRAST = np.array([-1.0, 1.0])


def _hash_subwords(words: pa.Array) -> Ragged:
    """Add boundary markers to each word and return the hash buckets of it and its n-grams."""
    chars = lowercase_code_points(
        pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    )
    sizes = np.column_stack([chars.lengths, np.tile(_NGRAM_SIZES, (len(chars), 1))])
    counts = np.maximum(chars.lengths[:, None] - sizes + 1, 0)
    starts = concat_ranges(
        np.repeat(chars.offsets[:-1], sizes.shape[1]), counts.ravel()
    )
    ends = starts + np.repeat(sizes.ravel(), counts.ravel())
    hashes = span_hashes(
        Spans(chars.values, starts, ends, lengths_to_offsets(counts.sum(axis=1)))
    )
    return hashes.with_values((hashes.values % N_BUCKETS).astype(np.int32))


def _gather(indices: Ragged, table: np.ndarray) -> np.ndarray:
    """Sum the entries of ``table`` selected by each row of ``indices``."""
    totals = np.zeros(len(indices))
    for rows, batch in indices.parts(_VALUES_PER_BATCH):
        totals[rows] = batch.with_values(table[batch.values]).sums()
    return totals


def _scatter(indices: Ragged, row_values: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add each row's value to that row's indices (the transpose of ``_gather``)."""
    table = np.zeros(size)
    for rows, batch in indices.parts(_VALUES_PER_BATCH):
        np.add.at(table, batch.values, np.repeat(row_values[rows], batch.lengths))
    return table


@dataclass(frozen=True)
class SubwordBags:
    """Word indices per text (``words``) and hash buckets per distinct word (``subwords``)."""

    words: Ragged
    subwords: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        words, lengths = [], []
        for chunk in iter_slices(texts, _SLICE_BYTES):
            data, starts, ends, offsets = split_lowercase_words(
                texts[chunk], _SEPARATORS
            )
            words.append(extract_substrings(data, starts, ends))
            lengths.append(np.diff(offsets))
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        chunks = iter_slices(encoded.dictionary, _SLICE_BYTES)
        subwords = [
            _hash_subwords(encoded.dictionary[chunk]).to_arrow() for chunk in chunks
        ]
        return cls(
            Ragged(
                encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(lengths))
            ),
            Ragged.from_arrow(pa.chunked_array(subwords, pa.binary()), np.int32),
        )

    def only(self, mask: np.ndarray) -> SubwordBags:
        """Return bags with only the buckets selected by ``mask``, reindexed from 0."""
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        buckets = self.subwords.values
        offsets = lengths_to_offsets(_gather(self.subwords, mask).astype(np.int64))
        return SubwordBags(
            self.words, Ragged(new_indices[buckets[mask[buckets]]], offsets)
        )

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum ``bucket_values`` over all subword occurrences in each text."""
        return _gather(self.words, _gather(self.subwords, bucket_values))

    def spread(self, text_values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Sum ``text_values`` over all occurrences of each bucket (the transpose of ``sums``)."""
        return _scatter(
            self.subwords,
            _scatter(self.words, text_values, len(self.subwords)),
            n_buckets,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text, clamped to at least 1."""
        return np.maximum(_gather(self.words, self.subwords.lengths), 1)


def _positive_association_scores(bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
    """Score each bucket from 0 to 1 by how overrepresented it is in texts with label 1.

    Each distinct word counts once per text. A stem shared by many words in a few texts therefore
    scores high, while a word repeated within a single text does not.
    """
    doc_freqs = np.zeros((2, len(bags.subwords)))
    for row, label in enumerate(labels):
        doc_freqs[label, np.unique(bags.words[row])] += 1
    neg_counts, pos_counts = (
        _scatter(bags.subwords, n, N_BUCKETS).astype(np.float32) for n in doc_freqs
    )
    totals = neg_counts + pos_counts
    base_rate = pos_counts.sum() / max(1, totals.sum())
    scores = np.maximum((pos_counts - base_rate * totals) / (totals + _PRIOR_COUNT), 0)
    return scores / (scores.max() or 1)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates ``values`` in place."""

    def __init__(self, values: np.ndarray, rate: float | np.ndarray):
        self.values = values
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.05 * (gradient**2 - self._square)
        rms = np.sqrt(self._square / (1 - 0.95**self._steps)) + 1e-12
        self.values -= self._rate * self._mean / (1 - 0.8**self._steps) / rms


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference of the logits."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model with one ``embeddings`` row per entry of ``buckets``; others are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, dimension: int = 8, epochs: int = 40
    ) -> SubwordClassifier:
        """Jointly fit the embeddings and softmax layer on 0/1 labels with balanced class weights.

        A few words determine the label of a long text, and standard training tends to overfit to
        the rest. Each embedding's learning rate therefore grows with its association with label 1.
        The loss is the generalized cross-entropy of Zhang and Sabuncu (2018), which is robust to
        label noise. Without positive examples, every text scores close to 0.
        """
        output = np.random.default_rng(0).normal(
            scale=dimension**-0.5, size=(dimension, 2)
        )
        if not labels.any():
            return cls(
                np.zeros(0, int), np.zeros((0, dimension)), output, -_CONTRAST * 10
            )
        bags = SubwordBags.of(texts)
        sizes = bags.sizes()
        associations = _positive_association_scores(bags, labels)
        buckets = np.flatnonzero(associations)
        bags = bags.only(associations > 0)

        learning_rates = _LEARNING_RATE * associations[buckets, None] ** _FOCUS
        embeddings = _Adam(
            np.zeros((len(buckets), dimension), np.float32), learning_rates
        )
        softmax = _Adam(output, _LEARNING_RATE)
        bias = _Adam(np.zeros(2), _LEARNING_RATE / 10)
        sample_weights = 1 / np.bincount(labels)[labels]
        for _ in range(epochs):
            # Averaging and the output layer are both linear, so they can run in either order.
            projection = (softmax.values @ _CONTRAST).astype(np.float32)
            log_odds = (
                bags.sums(embeddings.values @ projection) / sizes
                + bias.values @ _CONTRAST
            )
            errors = _sigmoid(log_odds) - labels
            errors *= sample_weights * np.sqrt(1 - np.abs(errors))
            bucket_grads = bags.spread(errors / sizes, len(buckets)).astype(np.float32)
            softmax.step(np.outer(bucket_grads @ embeddings.values, _CONTRAST))
            embeddings.step(np.outer(bucket_grads, projection))
            bias.step(errors.sum() * _CONTRAST)
        return cls(buckets, embeddings.values, softmax.values, bias.values)

    def scorer(self) -> Scorer:
        """Fold the output layer into the embeddings, giving one weight per bucket (8 MB total)."""
        bucket_log_odds = np.zeros(N_BUCKETS, np.float32)
        bucket_log_odds[self.buckets] = self.embeddings @ (self.output @ _CONTRAST)
        return Scorer(bucket_log_odds, float(self.bias @ _CONTRAST))


@dataclass(frozen=True)
class Scorer:
    log_odds: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Texts without words use only the bias."""
        bags = SubwordBags.of(texts)
        return _sigmoid(bags.sums(self.log_odds) / bags.sizes() + self.bias)
