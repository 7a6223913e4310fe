"""Train a text quality classifier on labelled documents and score a corpus with it."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, min_by, xxhash64

from chatpulse.llm.arrays import build_list_array, iter_text_slices
from chatpulse.llm.network import MLPClassifier, fit_network
from chatpulse.llm.word_vectors import (
    NUM_FEATURES,
    SLOT_BITS,
    learn_context_vectors,
    pool_word_vectors,
)
from chatpulse.sources.workspace import materialize_lookup_table

MAX_TRAINING_ROWS = 50_000


class QualityModel(NamedTuple):
    """Word vectors and the classifier trained on them. Holds only arrays, so it is picklable."""

    contexts: np.ndarray
    network: MLPClassifier


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    slot_bits: int = SLOT_BITS,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all texts, and a classifier on documents with `labels` by `doc_id`.

    The classifier uses at most `max_training_rows` labelled documents, sampled by a seeded hash of
    the id. Null ids and labels other than 0 and 1 are ignored. Multiple labels for an id are
    averaged, and documents are deduplicated by id. Without labels, all scores are 0.5.
    """
    context_vectors = learn_context_vectors(docs, slot_bits)
    extract_features = _make_feature_extractor(
        docs.sparkSession.sparkContext.broadcast(context_vectors)
    )

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return build_list_array(
            np.arange(len(texts) + 1) * NUM_FEATURES, extract_features(texts).ravel()
        )

    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(materialize_lookup_table(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(min_by(features_udf("text"), xxhash64("text")).alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(
        context_vectors, fit_network(feature_matrix, examples["label"].to_numpy(), seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the predicted probability of label 1.

    The score depends only on the full `text`; null text is treated as empty.
    """
    extract_features = _make_feature_extractor(
        docs.sparkSession.sparkContext.broadcast(model.contexts)
    )
    network = model.network

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        # Floating-point error in matrix products varies by batch size; round so that identical
        # texts get identical scores.
        return pa.array(network.probabilities(extract_features(texts)).round(9))

    return docs.withColumn("score", score_udf("text"))


def _make_feature_extractor(
    context_vectors: Broadcast,
) -> Callable[[pa.Array], np.ndarray]:
    def extract_features(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                pool_word_vectors(texts[rows], context_vectors.value)
                for rows in iter_text_slices(texts)
            ]
        )

    return extract_features
