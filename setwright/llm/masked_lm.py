"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

A small network predicts a word from its left and right context. A document's score is the sum, over all its words, of
the log-probability of each word given its context. Fluent text scores high, and junk or shuffled text scores low.

The vocabulary is a table of word counts for the whole corpus. The most frequent words get their own tokens. Rare words
are predicted in two steps: the network gives the probability of the suffix bucket, and the word's count gives its
probability within that bucket. As context, a rare word adds embeddings selected by a hash of the full word.

Training covers every position of every document: each task runs gradient descent on its partition, and the updates are
averaged after each round.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    log,
    md5,
    pmod,
    rint,
    unhex,
    xxhash64,
)

from setwright.deployment import share, ship_package
from setwright.llm.batches import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    sum_segments,
    iter_slices,
    with_computed_columns,
)
from setwright.llm.columns import (
    sanitize_text,
    unwrap_original_columns,
    wrap_original_columns,
)
from setwright.llm.window_network import HASH_BITS, AdaGrad, WindowNetwork
from setwright.llm.words import Words, plain_words
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

# Number of rare-word counts sent to every task. This avoids most of the join and does not affect scores.
BROADCAST_COUNTS = 1 << 17

_SUFFIX_BUCKETS = 64
_SCORING_BATCH = 8192
_UPDATE_BLOCK = 1024

# Updates are summed as fixed-point integers in this unit, so the model does not depend on task completion order.
_UPDATE_UNIT = 2.0**-16
# Log word counts also use fixed point, which keeps scores deterministic.
_LOG_UNIT = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Each of an epoch's ``rounds`` reads a different shard of the documents and masks every word, one at a time, to
    predict it from ``window`` words on either side. The top ``vocabulary_size`` words are predicted in one step, and
    all others in two.
    """

    vocabulary_size: int = 4096
    window: int = 2
    embedding_size: int = 16
    width: int = 32
    n_classes: int = 32
    epochs: int = 1
    rounds: int = 3
    batch_size: int = 1024
    learning_rate: float = 0.1
    seed: int = 0


class Vocabulary:
    """Token ids for frequent words and rare-word suffix buckets, assigned in descending order of frequency."""

    def __init__(self, words: pa.Array, counts: np.ndarray):
        """``counts`` holds the counts of ``words``, followed by the total rare-word count of each suffix bucket."""
        self._words = words
        frequency_order = np.argsort(-counts, kind="stable")
        self._token_of = np.argsort(frequency_order).astype(np.int32)
        self.frequencies = counts[frequency_order] + 1.0
        self.is_ending = frequency_order >= len(words)

    def encode(self, words: Words) -> np.ndarray:
        """Return each word's token id. Suffix tokens also carry a hash of the full word above the low 32 bits."""
        indices = words.places_in(self._words)
        tokens = self._token_of[
            np.where(
                indices >= 0, indices, len(self._words) + _hash_suffixes(words.distinct)
            )
        ]
        return (tokens + np.where(indices >= 0, 0, _hash_words(words.distinct) << 32))[
            words.codes
        ]


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary, a network and the network's weights.

    ``rare_words`` has every ``word`` without its own token, with its ``log_count``. Tasks receive the model without it.
    """

    plan: TrainingConfig
    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray
    rare_words: DataFrame | None = None

    def examples(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's context window, padded at text boundaries, and its target token."""
        window = self.plan.window
        encoded = self.vocabulary.encode(words)
        positions = np.arange(len(encoded)) + window * np.repeat(
            np.arange(1, len(words.bounds)), words.counts
        )
        padded = np.full(
            len(encoded) + window * len(words.bounds),
            len(self.vocabulary.frequencies),
            np.int64,
        )
        padded[positions] = encoded
        contexts = np.column_stack(
            [
                padded[positions + offset]
                for offset in range(-window, window + 1)
                if offset
            ]
        )
        return contexts, encoded.astype(np.int32)

    def score(self, texts: pa.Array, at_hand: pa.Array, log_counts: np.ndarray) -> list:
        """Return each text's word count, sum of conditional log-probabilities, and pending words.

        Pending words are rare words missing from the ``at_hand`` lookup. The caller must add their log counts.
        """
        words = plain_words(texts)
        contexts, tokens = self.examples(words)
        is_rare = self.vocabulary.is_ending[tokens]
        indices = _find_word_indices(words, at_hand)[words.codes]
        scores = (
            _LOG_UNIT * np.append(log_counts, 0)[indices]
            - is_rare * np.log(self.vocabulary.frequencies)[tokens]
        )
        for start in range(0, len(tokens), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            scores[batch] += self.network.log_probabilities(
                self.parameters, contexts[batch], tokens[batch]
            )
        is_pending = is_rare & (indices < 0)
        pending_words = words.distinct.take(words.codes[is_pending]).cast(pa.binary())
        pending_per_text = pa.ListArray.from_arrays(
            lengths_to_offsets(is_pending)[words.bounds], pending_words
        )
        return [words.counts, sum_segments(scores, words.bounds), pending_per_text]

    def learn(
        self, batches: Iterator[pa.RecordBatch], round_number: int
    ) -> Iterator[pa.RecordBatch]:
        """Run AdaGrad over one partition. Yield the step count and each parameter block's delta weighted by it."""
        rng = np.random.default_rng(
            [self.plan.seed, round_number, TaskContext.get().partitionId()]
        )
        optimizer = AdaGrad(
            self.network,
            self.parameters,
            self.plan.learning_rate / np.sqrt(1 + round_number),
        )
        n_steps = 0
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch.column(0))
        ):
            contexts, tokens = self.examples(plain_words(texts))
            permutation = rng.permutation(len(tokens))
            contexts = contexts.take(permutation, axis=0)
            tokens = tokens.take(permutation)
            for start in range(0, len(permutation), self.plan.batch_size):
                batch = slice(start, start + self.plan.batch_size)
                self.network.log_probabilities(
                    optimizer.parameters, contexts[batch], tokens[batch], optimizer
                )
                n_steps += 1
        if n_steps:
            delta = np.round(
                (optimizer.parameters - self.parameters) / _UPDATE_UNIT
            ).astype(np.int64)
            offsets = np.arange(0, len(delta), _UPDATE_BLOCK)
            blocks = pa.ListArray.from_arrays(
                np.append(offsets, len(delta)), delta * n_steps
            )
            yield pa.record_batch(
                {
                    "start": offsets,
                    "n_steps": np.full(len(offsets), n_steps),
                    "change": blocks,
                }
            )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word to a suffix bucket."""
    data, offsets = to_bytes_and_offsets(words)
    penultimate_bytes = data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int32)
    return (31 * penultimate_bytes + data[offsets[1:] - 1]) % _SUFFIX_BUCKETS


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a nonzero hash of all bytes of each word."""
    data, offsets = to_bytes_and_offsets(words)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    mixed = (positions << 8 | data).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return np.maximum(sum_segments(mixed, offsets) >> (64 - HASH_BITS), 1).astype(
        np.int64
    )


def _find_word_indices(words: Words, lookup: pa.Array) -> np.ndarray:
    """Return each distinct word's index in ``lookup`` (unique words), or -1, without building a hash table on it."""
    codes = pc.index_in(lookup, value_set=words.distinct).fill_null(-1).to_numpy()
    indices = np.full(len(words.distinct), -1)
    matches = np.flatnonzero(codes >= 0)
    indices[codes[matches]] = matches
    return indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per batch. Pre-aggregating the slices here is much cheaper than sending all their rows to Spark."""
    for batch in batches:
        partials = [
            (words.distinct, np.bincount(words.codes))
            for words in map(plain_words, iter_slices(batch.column(0)))
        ]
        if partials:
            slice_words, counts = zip(*partials)
            merged = pa.concat_arrays(slice_words).dictionary_encode()
            totals = np.bincount(
                merged.indices.to_numpy(), np.concatenate(counts)
            ).astype(np.int64)
            words = merged.dictionary
            yield pa.record_batch(
                {
                    "word": words.cast(pa.binary()),
                    "ending": _hash_suffixes(words),
                    "count": totals,
                }
            )


def train_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), text: str = "text"
) -> MaskedLanguageModel:
    """Train on the full text of every document. Null and empty texts are ignored, and duplicate rows count each time.

    Only the tokens and one weight vector per round are collected to the driver; rare words stay in a scratch table.
    An input with no words produces a model with a uniform distribution over suffix buckets.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    vocabulary, rare_words = _build_vocabulary(texts, config.vocabulary_size)
    network = WindowNetwork(
        vocabulary.frequencies,
        2 * config.window,
        config.embedding_size,
        config.width,
        config.n_classes,
    )
    model = MaskedLanguageModel(
        config, vocabulary, network, network.initial_parameters(config.seed)
    )
    for round_number in range(config.epochs * config.rounds):
        shard = texts.filter(
            pmod(xxhash64("text"), lit(config.rounds)) == round_number % config.rounds
        )
        model = _train_round(model, shard, round_number)
    return replace(model, rare_words=rare_words)


def _train_round(
    model: MaskedLanguageModel, texts: DataFrame, round_number: int
) -> MaskedLanguageModel:
    broadcast_model = share(texts.sparkSession, model)
    schema = "start bigint, n_steps bigint, change array<bigint>"
    avg_deltas = (
        texts.mapInArrow(
            lambda batches: broadcast_model.value.learn(batches, round_number), schema
        )
        .repartition("start")
        .mapInArrow(_average_blocks, "start bigint, change array<double>")
        .toArrow()
    )
    broadcast_model.unpersist()
    parameters = model.parameters.copy()
    for start, delta in zip(
        avg_deltas["start"].to_numpy(), avg_deltas["change"].to_numpy()
    ):
        parameters[start : start + _UPDATE_BLOCK] += _UPDATE_UNIT * delta
    return replace(model, parameters=parameters)


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps, sums = {}, {}
    for batch in batches:
        for start, n_steps, delta in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            steps[start], sums[start] = (
                steps.get(start, 0) + n_steps,
                sums.get(start, 0) + delta,
            )
    if sums:
        yield pa.record_batch(
            {
                "start": list(sums),
                "change": [sums[start] / steps[start] for start in sums],
            }
        )


def _build_vocabulary(texts: DataFrame, size: int) -> tuple[Vocabulary, DataFrame]:
    """Build a vocabulary from the ``size`` most frequent words, and a table of the remaining rare words."""
    ship_package(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        _count_words, "word binary, ending int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    frequent_words = materialize(counts.orderBy(desc("count"), "word").limit(size))
    rare_words = materialize(
        counts.join(frequent_words.select("word"), "word", "left_anti")
    )
    suffix_counts = np.zeros(_SUFFIX_BUCKETS, np.int64)
    for suffix_bucket, total in (
        rare_words.groupBy("ending").agg(F.sum("count")).collect()
    ):
        suffix_counts[suffix_bucket] = total
    tokens = frequent_words.toArrow().sort_by("word")
    words = tokens["word"].combine_chunks().cast(pa.large_binary())
    vocabulary = Vocabulary(
        words, np.concatenate([tokens["count"].to_numpy(), suffix_counts])
    )
    return vocabulary, rare_words.select(
        "word", rint(log("count") / _LOG_UNIT).cast("bigint").alias("log_count")
    )


def score_documents(
    docs: DataFrame, model: MaskedLanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (the sum over all words) and ``pseudo_perplexity`` (lower is more fluent).

    Words are compared in lowercase without ASCII punctuation, and unseen words are scored with a count of 1. A null,
    empty or wordless text has a log-likelihood of 0 and a null perplexity. All rows are kept, including duplicates,
    and existing columns with these names are overwritten. Identical texts get identical scores.
    """
    wrapped = wrap_original_columns(
        docs, text=sanitize_text(text), digest=unhex(md5(sanitize_text(text)))
    )
    text_scores = _score_texts(wrapped.select("digest", "text"), model)
    output_columns = {
        "n_words": col("n_words"),
        "log_likelihood": col("log_likelihood"),
        "pseudo_perplexity": expr("exp(try_divide(-log_likelihood, n_words))"),
    }
    return unwrap_original_columns(
        skew_join(wrapped.drop("text"), text_scores, ["digest"], "left"), output_columns
    )


def _score_texts(texts: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Compute ``n_words`` and ``log_likelihood`` for each distinct ``digest``."""
    broadcast_counts = (
        model.rare_words.orderBy(desc("log_count"), "word")
        .limit(BROADCAST_COUNTS)
        .toArrow()
    )
    score_fn = partial(
        replace(model, rare_words=None).score,
        at_hand=broadcast_counts["word"].combine_chunks().cast(pa.large_binary()),
        log_counts=broadcast_counts["log_count"].to_numpy(),
    )
    scored = with_computed_columns(
        texts,
        col("text"),
        score_fn,
        "n_words bigint, subtotal double, pending array<binary>",
    )
    scored = materialize(
        scored.groupBy("digest", "n_words", "pending").agg(
            expr("max(subtotal) AS subtotal")
        )
    )
    pending_totals = (
        skew_join(
            scored.selectExpr("digest", "explode(pending) AS word"),
            model.rare_words,
            ["word"],
        )
        .groupBy("digest")
        .agg((F.sum("log_count") * _LOG_UNIT).alias("rest"))
    )
    return scored.join(pending_totals, "digest", "left").selectExpr(
        "digest", "n_words", "subtotal + coalesce(rest, 0) AS log_likelihood"
    )
