"""Test the quality classifier on held-out labels and its components against known results."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from chatpulse.llm import jobs, quality_classifier
from chatpulse.llm.network import fit_network, fit_temperature
from chatpulse.llm.quality_classifier import score_quality, train_quality_model
from chatpulse.llm.tables import DOCUMENTS, LABELS
from chatpulse.llm.word_vectors import learn_context_vectors, pool_word_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset


def test_held_out_recall_is_high_for_both_classes(spark, larger_sample_dir):
    scores_df = jobs.quality_scores(spark, larger_sample_dir)
    rows = scores_df.join(
        LABELS.read(spark, larger_sample_dir), "doc_id", "left"
    ).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path
):
    labels = [
        (doc_id, quality if zlib.crc32(str(doc_id).encode()) % 5 else 1 - quality)
        for doc_id, quality, _ in LABELS.read(spark, sample_dir).collect()
    ]
    docs = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    rescored_df = jobs.quality_scores(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    )
    baseline = (
        jobs.quality_scores(spark, sample_dir).select("doc_id", "score").collect()
    )
    assert dict(rescored_df.select("doc_id", "score").collect()) == pytest.approx(
        dict(baseline)
    )


def test_words_in_same_context_get_similar_vectors(spark):
    rng = random.Random(1)
    templates = [
        ("the", ["cat", "dog"], "sleeps"),
        ("we", ["compile", "deploy"], "code"),
    ]
    texts = [
        f"{a} {rng.choice(words)} {b}" for a, words, b in templates for _ in range(20)
    ]
    context_vectors = learn_context_vectors(documents(spark, texts), slot_bits=12)
    cat, dog, deploy = pool_word_vectors(
        pa.array(["cat", "dog", "deploy"]), context_vectors
    )
    assert cat == pytest.approx(dog) and cat != pytest.approx(deploy, abs=0.01)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(2_500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2_000], labels[:2_000])
    assert (
        np.mean(network.probabilities(points[2_000:]).round() == labels[2_000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_scores_edge_case_rows_and_respects_max_training_rows(spark, monkeypatch):
    training_labels = []

    def fit_network_spy(features, labels, seed):
        training_labels.append(labels.tolist())
        return fit_network(features, labels, seed)

    monkeypatch.setattr(quality_classifier, "fit_network", fit_network_spy)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(400_000, 1)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "features", "label")
    labels = [
        (doc_id, label) for doc_id in (None, *range(50)) for label in (0, 1, None, 7)
    ]
    model = train_quality_model(
        docs_df, table(spark, labels, LABELS.schema), max_training_rows=6
    )
    scores = row_multiset(
        score_quality(docs_df, model).select("doc_id", "label", "score")
    )

    assert training_labels == [[0.5] * 6]
    assert scores.total() == len(rows) and len(scores) == len(EDGE_CASE_TEXTS) + 1
    assert all(label == "mine" and 0 <= score <= 1 for _, label, score in scores)


def test_returns_neutral_score_without_labels(spark):
    docs_df = documents(spark, [None, "some text"])
    model = train_quality_model(docs_df, table(spark, [], LABELS.schema), slot_bits=8)
    assert row_multiset(score_quality(docs_df, model).select("score")) == {(0.5,): 2}
