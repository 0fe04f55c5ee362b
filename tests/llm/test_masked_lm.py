import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from setwright.llm import batches, masked_lm
from setwright.llm.masked_lm import TrainingConfig, score_documents, train_model
from setwright.llm.words import plain_words
from setwright.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

PHRASES = [generate_text(seed, 5) for seed in range(20)]


def fluent(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=40))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(fluent, range(600)), *EDGE_CASE_TEXTS]).repartition(2)
    return train_model(
        with_conflicting_columns(docs, "word", "count"),
        TrainingConfig(vocabulary_size=100, batch_size=128),
    )


def test_unseen_fluent_text_has_lower_perplexity_than_shuffled_text(spark, model):
    texts = [fluent(seed) for seed in range(1000, 1020)]
    shuffled = [" ".join(random.Random(0).sample(text.split(), 200)) for text in texts]
    scored = collect_by_id(score_documents(documents(spark, texts + shuffled), model))
    perplexities = [scored[doc_id].pseudo_perplexity for doc_id in range(40)]
    assert max(perplexities[:20]) < 10
    assert min(perplexities[20:]) > 50


def test_context_is_bidirectional_and_excludes_target_word(model):
    contexts, tokens = model.examples(
        plain_words(pa.array(["before", PHRASES[0], "", "after"]))
    )
    pad_id = len(model.vocabulary.frequencies)
    assert contexts[3].tolist() == tokens[[1, 2, 4, 5]].tolist()
    assert contexts[1].tolist() == [pad_id, pad_id, *tokens[2:4]]

    def predict_distribution(context):
        all_tokens = np.arange(pad_id)
        return np.exp(
            model.network.log_probabilities(
                model.parameters, np.tile(context, (pad_id, 1)), all_tokens
            )
        )

    assert predict_distribution(contexts[3]).sum() == pytest.approx(1, abs=1e-4)
    for position in (1, 2):
        perturbed = np.where(np.arange(4) == position, tokens[3], contexts[3])
        assert (
            predict_distribution(contexts[3])[tokens[3]]
            > predict_distribution(perturbed)[tokens[3]]
        )


def test_trains_on_each_position_once(model):
    texts = pa.array([fluent(1), "", generate_text(2, 300), "one"])
    with (
        mock.patch.object(masked_lm, "TaskContext") as task_context,
        mock.patch.object(model.network, "log_probabilities") as mock_predict,
    ):
        task_context.get().partitionId.return_value = 0
        list(model.learn([pa.record_batch({"text": texts})], 0))
    seen = [
        row
        for call in mock_predict.call_args_list
        for row in np.column_stack(call.args[1:3]).tolist()
    ]
    assert sorted(seen) == sorted(
        np.column_stack(model.examples(plain_words(texts))).tolist()
    )


def test_gradient_matches_finite_difference(model):
    examples = model.examples(plain_words(pa.array([generate_text(5, 10), fluent(1)])))
    gradient = np.zeros_like(model.parameters)
    before = model.network.log_probabilities(
        model.parameters, *examples, gradient
    ).sum()
    delta = 2e-3 * gradient / np.linalg.norm(gradient)
    after = model.network.log_probabilities(model.parameters + delta, *examples).sum()
    assert after - before == pytest.approx(gradient @ delta, rel=0.02)


def test_update_matches_adagrad_and_skips_unused_embeddings():
    known_words = plain_words(pa.array([generate_text("known", 3000)])).distinct
    vocabulary = masked_lm.Vocabulary(
        known_words, np.arange(len(known_words) + 64, 0, -1)
    )
    network = masked_lm.WindowNetwork(vocabulary.frequencies, 4, 16, 8, 32)
    initial_params = (
        np.random.default_rng(0)
        .normal(0, 0.3, len(network.initial_parameters(0)))
        .astype(np.float32)
    )
    untrained = masked_lm.MaskedLanguageModel(
        TrainingConfig(), vocabulary, network, initial_params
    )
    texts = pa.array([generate_text("known", 10), generate_text("unknown", 10)] * 3)
    gradient = np.zeros_like(initial_params)
    network.log_probabilities(
        initial_params, *untrained.examples(plain_words(texts)), gradient
    )
    with (
        mock.patch.object(masked_lm, "TaskContext") as task_context,
        mock.patch.object(np, "sqrt", wraps=np.sqrt) as sqrt_spy,
    ):
        task_context.get().partitionId.return_value = 0
        (update,) = untrained.learn([pa.record_batch({"text": texts})], 0)
    delta = update["change"].flatten().to_numpy() * 2.0**-16
    assert np.abs(delta - 0.1 * gradient / np.sqrt(1 + gradient**2)).max() < 2e-5
    assert sum(np.size(call.args[0]) for call in sqrt_spy.call_args_list) < 16 * len(
        known_words
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, largest_dir):
    docs = read_table(spark, largest_dir, "documents")

    def compute_log_likelihood_per_word(config):
        scored = score_documents(
            docs.filter("doc_id % 5 = 0"),
            train_model(docs.filter("doc_id % 5 > 0"), config),
        )
        return scored.selectExpr("sum(log_likelihood) / sum(n_words)").first()[0]

    trained = compute_log_likelihood_per_word(TrainingConfig())
    baseline = compute_log_likelihood_per_word(TrainingConfig(epochs=0))
    assert trained > baseline + 0.3


@pytest.mark.parametrize("n_broadcast", [0, 2, 100])
def test_rare_word_probability_is_proportional_to_count(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(masked_lm, "BROADCAST_COUNTS", n_broadcast, raising=False)
    counts = {"walking": 40, "singing": 9, "reading": 3, "sailing": 2, "rowing": 1}
    corpus = documents(
        spark, [f"the {word} " * count for word, count in counts.items()]
    )
    unigram_model = train_model(corpus, TrainingConfig(vocabulary_size=1, epochs=0))
    texts = [*counts, "skiing", *["reading walking reading sailing"] * 2]
    scored = collect_by_id(score_documents(documents(spark, texts), unigram_model))
    total = unigram_model.vocabulary.frequencies.sum()
    expected = [
        sum(np.log(counts.get(word, 1) / total) for word in text.split())
        for text in texts
    ]
    assert [
        scored[doc_id].log_likelihood for doc_id in range(len(texts))
    ] == pytest.approx(expected, rel=1e-5)


def test_word_counts_are_aggregated_across_batch_slices(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    texts = pa.array(["One two, two", "", "!" * 30, "three TWO one"] * 5)
    count_batches = masked_lm._count_words(
        pa.record_batch({"text": part}) for part in (texts, texts[:0], texts[1:3])
    )
    rows = [
        (row["word"], row["count"])
        for batch in count_batches
        for row in batch.to_pylist()
    ]
    assert rows == [(b"one", 10), (b"two", 15), (b"three", 5)]


def test_scoring_does_not_build_lookup_table_of_broadcast_words_per_slice(model):
    broadcast_words = pa.array([f"word{i}" for i in range(1000)], pa.large_binary())
    with mock.patch.object(pc, "index_in", wraps=pc.index_in) as index_in_spy:
        _, _, unresolved_words = model.score(
            pa.array(["word7 elsewhere word999"]),
            broadcast_words,
            np.zeros(1000, np.int64),
        )
    assert unresolved_words.to_pylist() == [[b"elsewhere"]]
    assert (
        max(len(call.kwargs["value_set"]) for call in index_in_spy.call_args_list)
        <= model.plan.vocabulary_size
    )


def test_rare_context_words_with_same_suffix_predict_different_words(spark):
    corpus = documents(
        spark, ["walking home", "singing loud", "home", "loud"] * 500
    ).coalesce(1)
    trained = train_model(
        corpus, TrainingConfig(vocabulary_size=2, rounds=1, batch_size=16)
    )
    texts = ["walking home", "singing loud", "walking loud", "singing home"]
    scored = collect_by_id(score_documents(documents(spark, texts), trained))
    likelihoods = [scored[doc_id].log_likelihood for doc_id in range(4)]
    assert min(likelihoods[:2]) > max(likelihoods[2:]) + 1


def test_scores_edge_case_duplicate_and_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS), generate_long_text()]
    scored = collect_by_id(
        score_documents(
            with_conflicting_columns(
                documents(spark, texts), "n_words", "log_likelihood"
            ),
            model,
        )
    )
    assert [
        (
            scored[doc_id].n_words,
            scored[doc_id].log_likelihood,
            scored[doc_id].pseudo_perplexity,
        )
        for doc_id in range(4)
    ] == [(0, 0, None)] * 4
    likelihoods = [scored[doc_id].log_likelihood for doc_id in range(len(texts) - 1)]
    assert likelihoods == pytest.approx(likelihoods[::-1], rel=1e-5)
    assert scored[len(texts) - 1].n_words == 400_000
    assert -np.inf < scored[len(texts) - 1].log_likelihood < -400_000


def test_empty_input_produces_uniform_model(spark):
    uniform_model = train_model(documents(spark, []))
    assert score_documents(documents(spark, []), uniform_model).collect() == []
    assert score_documents(
        documents(spark, ["any words"]), uniform_model
    ).first().pseudo_perplexity == pytest.approx(64)
