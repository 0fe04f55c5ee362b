import numpy as np
import pyarrow as pa
import pytest

from setwright.literals import create_local_dataframe
from setwright.llm import jobs, toxicity
from setwright.sources.tables import read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults used as test data.
INSULTS = ["blockhead", "nincompoop", "scoundrel"]


@pytest.fixture(scope="module")
def classifier(spark):
    toxic_texts = [
        f"{generate_text(seed, 20)} {INSULTS[seed % 3]} {generate_text(-seed, 20)}"
        for seed in range(1, 61)
    ]
    docs = documents(
        spark,
        [*toxic_texts, *(generate_text(seed, 40) for seed in range(100, 300)), None],
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(261)] + [
        (0, 1),
        (None, 1),
        (70, None),
        (71, 5),
        (999, 1),
    ]
    return toxicity.train_classifier(
        with_conflicting_columns(docs, "toxic", "label"),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )


def scores(spark, classifier, texts):
    scored = collect_by_id(
        toxicity.score_toxicity(
            with_conflicting_columns(documents(spark, texts), "toxicity"), classifier
        )
    )
    return [scored[doc_id].toxicity for doc_id in range(len(texts))]


def test_subword_features_detect_unseen_misspelled_insults(spark, classifier):
    texts = [
        f"{generate_text(1000, 30)} {word}"
        for word in ("BLOCKHEAD!", "blockheaad", "nincompooop", "skoundrels")
    ]
    assert min(scores(spark, classifier, texts)) >= 0.7


def test_detects_single_insult_at_end_of_long_text(spark, classifier):
    clean_score, toxic_score = scores(
        spark, classifier, [generate_long_text(), f"{generate_long_text()} scoundrel"]
    )
    assert clean_score < 0.7 <= toxic_score


def test_edge_case_texts_are_non_toxic_and_duplicates_score_equally(spark, classifier):
    actual = scores(spark, classifier, EDGE_CASE_TEXTS * 2)
    assert all(0 <= score < 0.3 for score in actual)
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert actual[0] == actual[1] == actual[2]


def test_empty_training_set_produces_neutral_scores(spark):
    untrained = toxicity.train_classifier(
        create_local_dataframe(spark, [], DOCUMENT_SCHEMA),
        create_local_dataframe(spark, [], LABEL_SCHEMA),
    )
    assert scores(spark, untrained, ["blockhead", None]) == [0.5, 0.5]
    assert scores(spark, untrained, []) == []


def test_backward_pass_matches_finite_difference():
    features = toxicity._SubwordFeatures(
        pa.array([generate_text(1, 30), "", generate_text(2, 3)]),
        toxicity.TrainingConfig(bucket_bits=6),
    )
    values, delta = np.random.default_rng(0).normal(size=(2, 64))
    weights = np.array([1.0, 2.0, -3.0])
    before, max_mask = features.highest_means(1e4 * values)
    after, _ = features.highest_means(1e4 * values + delta)
    assert features.backward(weights, max_mask) @ delta == pytest.approx(
        weights @ (after - before), abs=1e-3
    )


def test_held_out_accuracy(spark, largest_dir):
    scored = jobs.toxicity_scores(spark, largest_dir).where("held_out")
    rows = scored.join(read_table(spark, largest_dir, "labels"), "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.7
    assert rows.predicted[rows.toxic == 0].mean() < 0.01
