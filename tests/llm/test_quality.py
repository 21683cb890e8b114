"""Tests for the quality classifier: gradients, attention weights and held-out accuracy."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm import queries
from adtally.llm.attention import AttentionNetwork
from adtally.llm.passages import PASSAGE_WORDS, extract_passage_features
from adtally.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support.compare import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic spam text, exactly one passage long.
SPAM_PASSAGE = " ".join(["BUY!!!", "NOW$$$"] * (PASSAGE_WORDS // 2))


def generate_document(seed, spam_index=None, num_passages=6):
    return " ".join(
        SPAM_PASSAGE if i == spam_index else generate_text(f"{seed} {i}", PASSAGE_WORDS)
        for i in range(num_passages)
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark, [generate_document(n, n % 6 if n % 2 else None) for n in range(80)]
    )
    return docs, spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(80)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training, steps=300)


def test_gradients_match_finite_differences():
    bags = extract_passage_features(
        pa.array([generate_document(1, 2, 3), "", generate_document(2, None, 2)])
    )
    labels = np.array([0, 1, 1])
    network = AttentionNetwork()

    def compute_loss():
        scores = network.read(bags).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in network.gradients(bags, labels).items():
        perturbation = np.random.default_rng(1).normal(0, 1e-6, gradient.shape)
        base_loss = compute_loss()
        network.layers[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3, abs=1e-14
        )
        network.layers[name] -= perturbation


def test_attention_locates_spam_passage_from_document_level_labels(spark, model):
    docs = documents(
        spark, [generate_document("good", None, 20), generate_document("bad", 19, 20)]
    )
    predictions = collect_by_id(
        score_quality(docs, model), "predicted", "passage_weights"
    )
    assert [predictions[0][0], predictions[1][0]] == [1, 0]
    assert np.argmax(predictions[1][1]) == 19
    assert sum(predictions[1][1]) == pytest.approx(1)
    assert collect_sorted_rows(filter_by_quality(docs, model), "doc_id") == [(0,)]


def test_edge_cases_get_valid_scores_and_duplicates_score_equally(spark, model):
    long_text = generate_text(0, 640_000)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (None, "😀"),
        (4, generate_document(4)),
        (5, generate_document(4)),
        (6, long_text),
    ]
    predictions = collect_by_id(
        score_quality(documents(spark, rows), model), "score", "passage_weights"
    )
    assert all(0 <= score <= 1 for score, _ in predictions.values())
    assert predictions[0] == predictions[1] and predictions[4][0] == predictions[5][0]
    assert len(predictions[6][1]) == 640_000 // PASSAGE_WORDS


def test_training_is_invariant_to_nulls_duplicates_and_partitioning(
    spark, training, model
):
    docs, labels = training
    invalid_labels = spark.createDataFrame(
        [(None, 1), (3, None), (999, 0)], LABELS_SCHEMA
    )
    retrained = fit_quality_model(
        docs.union(docs).repartition(5), labels.union(invalid_labels), steps=300
    )
    assert all(
        np.array_equal(retrained.layers[name], layer)
        for name, layer in model.layers.items()
    )


def test_training_sample_respects_size_limits(training, monkeypatch):
    monkeypatch.setattr(
        AttentionNetwork, "fit", lambda _, bags, labels, steps: bags.sizes.tolist()
    )
    assert fit_quality_model(*training, max_documents=5) == [6] * 5
    assert fit_quality_model(*training, max_passages=20) == [6] * 3


def test_model_fitted_without_labels_keeps_every_document(spark):
    docs = documents(spark, [SPAM_PASSAGE, None])
    untrained_model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_by_id(score_quality(docs, untrained_model), "score") == {0: 1, 1: 1}


def test_preserves_other_columns_and_handles_empty_input(spark, model):
    docs = documents(spark, ["a", SPAM_PASSAGE])
    transform = partial(score_quality, model=model)
    assert_keeps_other_columns(transform, docs, "score")
    assert_handles_empty_input(transform, docs)


def test_held_out_accuracy_for_both_labels(spark, warehouse):
    labels = queries.read_corpus_table(spark, warehouse, "labels")
    held_out = (
        queries.quality_scores(spark, warehouse)
        .where("held_out")
        .join(labels, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    accuracy = dict(held_out.groupBy("quality").agg(F.avg(is_correct)).collect())
    assert accuracy[0] >= 0.9 and accuracy[1] >= 0.98
