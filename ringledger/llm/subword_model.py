"""A fastText-style binary text classifier (Joulin et al., 2017), implemented in NumPy.

Subword embeddings are averaged into word vectors, which are averaged into a passage vector and fed
to a linear softmax layer. The embeddings and softmax are trained jointly. An unseen spelling shares
most of its n-grams with the standard spelling, so it gets a similar vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringledger.llm.batches import count_pairs
from ringledger.llm.subwords import NUM_BUCKETS, Subwords, Words

PASSAGE_WORDS = 256
# Shorter texts are treated as padded to this length, so a single n-gram cannot dominate the score.
MIN_PASSAGE_WORDS = 32
# Bytes of text preprocessed at a time during training, to keep intermediate arrays small.
SLICE_BYTES = 2**19
# A two-class softmax depends only on the second logit minus the first.
CLASS_SIGNS = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    dimensions: int = 8
    # Number of subwords to embed, chosen by highest feature score. All others stay zero.
    embedded_subwords: int = 32_768
    epochs: int = 150
    embedding_rate: float = 4.0
    softmax_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """The ``embeddings`` of the selected subword ``buckets``, and the softmax weights and bias."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array, passage_words: int = PASSAGE_WORDS) -> np.ndarray:
        """Return the class 1 probability of each text's highest-scoring passage.

        Passages are sliding windows of ``passage_words`` words, so a long text cannot dilute the
        score. The softmax weights are applied before averaging, which is cheaper and gives the same
        logits.
        """
        words = Words.of(texts)
        subwords = Subwords.of(words.distinct)
        logit_sums = np.bincount(
            subwords.word, self._logits[subwords.bucket], len(words.distinct)
        )
        word_logits = (logit_sums / subwords.per_word)[words.word]
        logits_by_text = np.split(
            word_logits, np.searchsorted(words.text, np.arange(1, len(texts)))
        )
        max_logits = np.array(
            [
                _max_rolling_mean(logits, passage_words)
                for logits in logits_by_text[: len(texts)]
            ]
        )
        return _sigmoid(max_logits + self.bias @ CLASS_SIGNS)

    @cached_property
    def _logits(self) -> np.ndarray:
        logits = np.zeros(NUM_BUCKETS, np.float32)
        logits[self.buckets] = self.embeddings @ self.weights @ CLASS_SIGNS
        return logits


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model by minimising cross-entropy on 0/1 ``labels`` with full-batch Adam.

    Plain Adam updates all embeddings at the same rate, which lets rare words memorise the labels.
    To prevent this, the learning rate drops steeply for subwords with lower feature scores.
    If either class has no examples, the model predicts a probability close to 0 for every text.
    """
    weights = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    if len(np.unique(labels)) < 2:
        empty_embeddings = np.zeros((0, config.dimensions))
        return SubwordModel(
            np.zeros(0, int), empty_embeddings, weights, -10 * CLASS_SIGNS
        )

    buckets, feature_scores, word_bags, passage_bags = _build_features(
        texts, labels, config.embedded_subwords
    )
    embeddings = np.zeros((len(buckets), config.dimensions))
    bias = np.zeros(2)
    lr_scale = (feature_scores[:, None] / feature_scores.max(initial=1)) ** 4
    optimisers = (
        _Adam(embeddings, config.embedding_rate * lr_scale),
        _Adam(weights, config.softmax_rate),
        _Adam(bias, config.softmax_rate),
    )
    for _ in range(config.epochs):
        weight_diff = weights @ CLASS_SIGNS
        logits = (
            passage_bags.pool(word_bags.pool(embeddings @ weight_diff))
            + bias @ CLASS_SIGNS
        )
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        subword_grads = word_bags.spread(passage_bags.spread(logit_grads))
        gradients = (
            np.outer(subword_grads, weight_diff),
            np.outer(subword_grads @ embeddings, CLASS_SIGNS),
            logit_grads.sum() * CLASS_SIGNS,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return SubwordModel(buckets, embeddings, weights, bias)


@dataclass(frozen=True)
class _SparseBags:
    """A sparse COO matrix with value ``weight[i]`` at row ``bag[i]`` and column ``item[i]``."""

    bag: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    shape: tuple[int, int]

    def pool(self, item_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.bag, self.weight * item_values[self.item], self.shape[0]
        )

    def spread(self, bag_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`pool` to backpropagate gradients from bags to items."""
        return np.bincount(self.item, self.weight * bag_values[self.bag], self.shape[1])


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a single parameter array in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, values: np.ndarray, learning_rate: np.ndarray | float) -> None:
        self._values = values
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient**2 - self._square)
        first_moment = self._mean / (1 - self.MEAN_DECAY**self._steps)
        second_moment = self._square / (1 - self.SQUARE_DECAY**self._steps)
        self._values -= self._rate * first_moment / (np.sqrt(second_moment) + 1e-12)


def _build_features(
    texts: pa.Array, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray, _SparseBags, _SparseBags]:
    """Return the buckets to embed, their scores, and the mean-pooling matrices for words and texts."""
    text_ids, word_ids, term_freqs, vocabulary = _compute_term_frequencies(texts)
    class_doc_freqs = [
        np.bincount(word_ids[(labels == c)[text_ids]], minlength=len(vocabulary))
        for c in (0, 1)
    ]
    buckets, feature_scores = _select_top_buckets(
        vocabulary, np.array(class_doc_freqs, np.float32), max_buckets
    )

    bucket_to_row = np.full(NUM_BUCKETS, -1, np.int32)
    entries = []
    bucket_to_row[buckets] = np.arange(len(buckets))
    for offset, batch in _iter_slices(vocabulary):
        subwords = Subwords.of(batch)
        embedding_ids = bucket_to_row[subwords.bucket]
        batch_word_ids, embedding_ids, counts = count_pairs(
            subwords.word[embedding_ids >= 0], embedding_ids[embedding_ids >= 0]
        )
        entries.append(
            (
                offset + batch_word_ids,
                embedding_ids,
                counts / subwords.per_word[batch_word_ids],
            )
        )
    word_bags = _SparseBags(
        *map(np.concatenate, zip(*entries)), (len(vocabulary), len(buckets))
    )
    has_embedding = (np.bincount(word_bags.bag, minlength=len(vocabulary)) > 0)[
        word_ids
    ]
    passage_bags = _SparseBags(
        text_ids[has_embedding],
        word_ids[has_embedding],
        term_freqs[has_embedding],
        (len(texts), len(vocabulary)),
    )
    return buckets, feature_scores, word_bags, passage_bags


def _compute_term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return parallel arrays of text IDs, word IDs and term frequencies, plus the vocabulary."""
    text_id_chunks = []
    word_chunks = []
    freq_chunks = []
    for offset, batch in _iter_slices(texts):
        words = Words.of(batch)
        text_ids, word_ids, counts = count_pairs(words.text, words.word)
        text_id_chunks.append(offset + text_ids)
        word_chunks.append(pa.DictionaryArray.from_arrays(word_ids, words.distinct))
        freq_chunks.append(
            np.float32(
                counts
                / np.maximum(np.bincount(words.text), MIN_PASSAGE_WORDS)[text_ids]
            )
        )
    word_ids = pa.chunked_array(word_chunks).combine_chunks()
    return (
        np.concatenate(text_id_chunks),
        word_ids.indices.to_numpy(),
        np.concatenate(freq_chunks),
        word_ids.dictionary,
    )


def _select_top_buckets(
    words: pa.Array, class_doc_freqs: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the top-scoring buckets and their scores, given each word's document frequency per class."""
    bucket_counts = np.zeros((2, NUM_BUCKETS), np.float32)
    for offset, batch in _iter_slices(words):
        subwords = Subwords.of(batch)
        for class_counts, doc_freqs in zip(bucket_counts, class_doc_freqs):
            np.add.at(class_counts, subwords.bucket, doc_freqs[offset + subwords.word])
    seen_buckets = np.flatnonzero(bucket_counts.any(axis=0))
    feature_scores = _compute_feature_scores(bucket_counts[:, seen_buckets])
    top_indices = np.argsort(-feature_scores, kind="stable")[:max_buckets]
    return seen_buckets[top_indices], feature_scores[top_indices]


def _iter_slices(strings: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Split into one or more slices of about ``SLICE_BYTES``, as ``(start index, slice)`` pairs."""
    slice_ids = np.cumsum(pc.binary_length(strings).to_numpy()) // SLICE_BYTES
    boundaries = [0, *(1 + np.flatnonzero(np.diff(slice_ids))).tolist(), len(strings)]
    return ((start, strings[start:end]) for start, end in pairwise(boundaries))


def _compute_feature_scores(
    counts: np.ndarray, smoothing: float = 4, shrinkage: float = 10
) -> np.ndarray:
    """Score each subword by its absolute smoothed log odds ratio, shrunk when the G-test statistic is low."""
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_odds = CLASS_SIGNS @ np.log(counts / class_priors + smoothing)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(0)
    return (
        np.abs(log_odds)
        * np.maximum(g_statistic, 0)
        / (np.abs(g_statistic) + shrinkage)
    )


def _max_rolling_mean(values: np.ndarray, window_size: int) -> float:
    window_size = min(window_size, len(values))
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return (
        prefix_sums[window_size:] - prefix_sums[: len(prefix_sums) - window_size]
    ).max() / max(window_size, MIN_PASSAGE_WORDS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
