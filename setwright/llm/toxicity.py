"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word embedding is the mean of its hashed character n-gram embeddings, so an unseen misspelling shares most of its
features with the original word. A passage embedding is the mean of its word embeddings, and a linear softmax layer maps
it to a probability. The embeddings and the softmax layer are trained jointly.

Mean pooling over a long text would dilute a single insult, so a document's score is the maximum of its passage scores.
The same max pooling is used in training, where only document-level labels are available.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from setwright.deployment import ship_package
from setwright.llm.batches import (
    release_memory,
    sum_segments,
    iter_slices,
    with_computed_columns,
)
from setwright.llm.columns import bounded_sample, sanitize_text
from setwright.llm.words import Words, plain_words

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A two-class softmax (clean, toxic) depends only on the difference between its logits.
_TOXIC_DIRECTION = np.array([-1, 1], np.float32)

# Pseudo-count used to smooth each subword's toxic document rate towards the overall rate.
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Training runs in a single task on a bounded, hash-based sample: per label, at most ``max_examples`` distinct texts
    of up to ``max_text_bytes`` each and ``max_bytes`` in total. The ``*_rate`` fields are RMSProp learning rates.
    Each step masks a ``dropout`` fraction of all subwords to make the model robust to misspellings.
    """

    max_examples: int = 4000
    max_text_bytes: int = 64 << 10
    max_bytes: int = 8 << 20
    bucket_bits: int = 20
    ngram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    embedding_size: int = 4
    passage_words: int = 8
    steps: int = 25
    dropout: float = 0.2
    embedding_rate: float = 64.0
    softmax_rate: float = 0.05
    bias_rate: float = 0.25
    seed: int = 0


class _SubwordFeatures:
    """A batch of texts split into passages, with each distinct word mapped to its character n-gram hash buckets.

    Passages are sliding windows that start at every word. Windows that extend past the end of a text are zero-padded.
    """

    def __init__(self, texts: pa.Array, config: TrainingConfig):
        self._plan = config
        self._words = Words.joined(
            [plain_words(chunk) for chunk in iter_slices(texts)] or [plain_words(texts)]
        )
        self._subwords = list(_subwords(self._words.spellings(), config))
        sizes = sum(
            np.bincount(word_ids, minlength=len(self._words.distinct))
            for _, word_ids in self._subwords
        )
        self._bag_sizes = np.maximum(sizes, 1)
        unclipped_ends = np.arange(len(self._words.codes)) + config.passage_words
        self._passage_ends = np.minimum(
            unclipped_ends, self._per_word(self._words.bounds[1:])
        )

    def highest_means(self, bucket_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Average bucket values over each passage. Return each text's maximum and a mask of the passages reaching it."""
        n_bags = len(self._bag_sizes)
        sums = sum(
            np.bincount(word_ids, bucket_values[buckets], n_bags)
            for buckets, word_ids in self._subwords
        )
        prefix_sums = np.zeros(len(self._words.codes) + 1)
        np.cumsum((sums / self._bag_sizes)[self._words.codes], out=prefix_sums[1:])
        means = prefix_sums[self._passage_ends]
        means -= prefix_sums[:-1]
        del prefix_sums
        means /= self._plan.passage_words
        # Round off the floating-point error that the prefix sums accumulate from earlier texts.
        means.round(5, out=means)
        has_words = self._words.counts > 0
        max_means = np.zeros(len(has_words))
        max_means[has_words] = np.maximum.reduceat(
            means, self._words.bounds[:-1][has_words]
        )
        return max_means, means == self._per_word(max_means)

    def backward(self, text_grads: np.ndarray, is_max: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients through :meth:`highest_means` to the buckets. Ties split the gradient."""
        n_ties = sum_segments(is_max.astype(np.int64), self._words.bounds)
        deltas = self._per_word(
            text_grads / np.maximum(n_ties, 1) / self._plan.passage_words
        )
        deltas *= is_max
        deltas -= np.bincount(self._passage_ends, deltas, len(deltas) + 1)[:-1]
        word_grads = np.cumsum(deltas, out=deltas)
        bag_grads = (
            np.bincount(self._words.codes, word_grads, len(self._bag_sizes))
            / self._bag_sizes
        )
        n_buckets = 1 << self._plan.bucket_bits
        return sum(
            np.bincount(buckets, bag_grads[word_ids], n_buckets)
            for buckets, word_ids in self._subwords
        )

    def document_counts(self, labels: np.ndarray) -> np.ndarray:
        """Return the document frequency of each bucket, per label."""
        counts = np.zeros((2, 1 << self._plan.bucket_bits), np.int32)
        for buckets, word_ids in self._subwords:
            bags = pa.LargeListArray.from_arrays(
                np.searchsorted(word_ids, np.arange(len(self._bag_sizes) + 1)), buckets
            )
            for label, (start, end) in zip(labels, pairwise(self._words.bounds)):
                counts[
                    label, bags.take(self._words.codes[start:end]).flatten().to_numpy()
                ] += 1
        return counts

    def _per_word(self, text_values: np.ndarray) -> np.ndarray:
        return np.repeat(text_values, self._words.counts)


def _subwords(
    words: list[bytes], config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and word IDs of the character n-grams of each length. ``<`` and ``>`` delimit words."""
    delimited = (b"<%b>" % b"><".join(words) if words else b"").decode()
    characters = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
    word_ids = np.cumsum(characters == ord("<"), dtype=np.int32) - 1
    hashes = np.zeros(len(characters), np.uint32)
    for length in range(1, max(config.ngram_lengths) + 1):
        last_characters = characters[length - 1 :]
        hashes = hashes[: len(last_characters)]
        hashes = ((hashes ^ (hashes >> 15)) + last_characters) * _HASH_MULTIPLIER
        if length in config.ngram_lengths:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield hashes[within_word] >> (32 - config.bucket_bits), word_ids[
                : len(hashes)
            ][within_word]


@dataclass(frozen=True)
class Classifier:
    """Model parameters: subword bucket ``embeddings``, and ``softmax`` weights and ``bias`` for clean and toxic."""

    plan: TrainingConfig
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def probabilities(
        self, features: _SubwordFeatures, mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and flags for its top-scoring passages, using the buckets in ``mask``.

        Mean pooling and the output projection are both linear, so embeddings are projected to scalars before averaging.
        """
        margins, is_max = features.highest_means(
            mask * (self.embeddings @ (self.softmax @ _TOXIC_DIRECTION))
        )
        return np.exp(-np.logaddexp(0, -margins - self.bias @ _TOXIC_DIRECTION)), is_max

    def score(self, texts: pa.Array) -> list:
        return [self.probabilities(_SubwordFeatures(texts, self.plan))[0]]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Classifier:
    """Train on documents labelled 0 (clean) or 1 (toxic) in ``labels``, within the sample limits in ``config``.

    Other or null labels, null IDs and extra columns are ignored. Texts are deduplicated per label, and if several texts
    share an ID, only the first in sort order is used. With no training examples, all texts score 0.5.
    """
    ship_package(docs.sparkSession)
    labelled = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    clean, toxic = (
        bounded_sample(labelled.filter(f"label = {value}"), "id", config.max_examples)
        for value in (0, 1)
    )
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy(xxhash64("text"))
    )
    examples = (
        texts.join(broadcast(clean.union(toxic)), "id")
        .filter(octet_length("text") <= config.max_text_bytes)
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text")
        .distinct()
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= config.max_bytes)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sample = pa.Table.from_batches(batches).sort_by(
                [("label", "ascending"), ("bytes_so_far", "ascending")]
            )
            sample_texts = sample["text"].combine_chunks()
            sample_labels = sample["label"].to_numpy()
            del batches, sample
            classifier = fit(sample_texts, sample_labels, config)
            del sample_texts
            release_memory()
            yield pa.record_batch({"classifier": [pickle.dumps(classifier)]})

    fitted = (
        examples.coalesce(1).mapInArrow(fit_partition, "classifier binary").collect()
    )
    return (
        pickle.loads(fitted[0].classifier)
        if fitted
        else fit(pa.array([], pa.string()), np.zeros(0, int), config)
    )


def fit(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Classifier:
    """Jointly fit the embeddings, softmax weights and bias by full-batch gradient ascent on the log-likelihood.

    Each subword's learning rate is scaled by how specific it is to toxic documents. Otherwise the classifier would
    overfit to a rare word in each toxic document instead of learning the features they share.
    """
    features = _SubwordFeatures(texts, config)
    release_memory()
    rng = np.random.default_rng(config.seed)
    softmax = rng.standard_normal((config.embedding_size, 2), np.float32)
    softmax /= np.linalg.norm(softmax[:, 1] - softmax[:, 0])
    priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    embeddings = np.zeros((1 << config.bucket_bits, config.embedding_size), np.float32)
    model = Classifier(config, embeddings, softmax, np.log(priors))
    bucket_toxicity = _compute_bucket_toxicity(
        features.document_counts(labels), priors[1]
    )

    subword_optimizer = _RmsProp()
    softmax_optimizer = _RmsProp()
    bias_optimizer = _RmsProp()
    for decay in np.linspace(1, 0, config.steps, endpoint=False, dtype=np.float32):
        probabilities, is_max = model.probabilities(
            features, rng.random(len(bucket_toxicity)) >= config.dropout
        )
        errors = labels - probabilities
        grads = features.backward(errors, is_max).astype(np.float32)
        direction = model.softmax @ _TOXIC_DIRECTION
        softmax_step = config.softmax_rate * softmax_optimizer.scale(
            grads @ model.embeddings
        )
        subword_step = (
            config.embedding_rate * bucket_toxicity * subword_optimizer.scale(grads)
        )
        model.embeddings[:] += np.outer(
            decay * subword_step, direction / np.linalg.norm(direction)
        )
        model.softmax[:] += np.outer(decay * softmax_step, _TOXIC_DIRECTION)
        model.bias[:] += (
            decay
            * config.bias_rate
            * bias_optimizer.scale(errors.sum())
            * _TOXIC_DIRECTION
        )
    return model


def _compute_bucket_toxicity(
    document_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Score how specific each bucket is to toxic documents, from 0 to 1 for the most specific bucket."""
    rates = (document_counts[1] + _PRIOR_DOCUMENTS * toxic_prior) / (
        document_counts.sum(axis=0) + _PRIOR_DOCUMENTS
    )
    excess = np.maximum(rates - toxic_prior, 0) ** 2
    return (excess / max(excess.max(), 1e-9)).astype(np.float32)


class _RmsProp:
    """RMSProp scaling: divides each gradient by the square root of a moving average of its squared values."""

    def __init__(self) -> None:
        self._squares = 0.0

    def scale(self, grads: np.ndarray) -> np.ndarray:
        self._squares = 0.8 * self._squares + 0.2 * grads**2
        return grads / np.sqrt(self._squares + 1e-12)


def score_toxicity(
    docs: DataFrame, classifier: Classifier, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on the row's full text. Requires no shuffle.

    All rows are kept, including duplicates, and an existing ``toxicity`` column is replaced. A text that is null, empty
    or has no words gets the score of the zero vector, the same as a text with no informative features.
    """
    return with_computed_columns(
        docs, sanitize_text(text_column), classifier.score, "toxicity double"
    )
