"""Test quality counts against SQL, sketches against exact quantiles, and filters against labels."""

import numpy as np
import pytest

from chatpulse.llm import jobs, jobs_sql, quality_rules, quantiles
from chatpulse.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality_rules,
    compute_text_counts,
)
from chatpulse.llm.tables import LABELS
from tests.llm.corpus import (
    documents,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset


def test_counts_match_reference_sql(spark, corpus_dir):
    rows = jobs.quality_verdicts(spark, corpus_dir).collect()
    assert row_multiset(row[:7] for row in rows) == row_multiset(
        run_sql(jobs_sql.QUALITY_COUNTS, corpus_dir)
    )
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in rows)


def test_overlapping_repeated_ngrams_count_each_word_once(spark):
    expected = {
        "a a a": 0,
        "a a a a": 4,
        "a b c x a b c": 6,
        "a b c d x a b c d y b c d": 11,
    }
    counts_df = documents(spark, expected).select(
        "text", compute_text_counts("text")["n_repeat_words"]
    )
    assert dict(counts_df.collect()) == expected


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 3_000)
    rows = [(i % 7, value) for i, value in enumerate([*values, None])]
    values_df = table(spark, rows, "part int, value double")
    merged_df = quantiles.merge(quantiles.sketch(values_df, ["part"], "value"), [])
    count, *estimates = quantiles.estimate_quantiles(
        merged_df, [], {"low": 0.01, "mid": 0.5, "top": 1.0}
    ).first()
    exact = np.quantile(values, [0.01, 0.5, 1.0], method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, larger_sample_dir):
    evaluated_df = jobs.quality_verdicts(spark, larger_sample_dir).filter(
        "n_words >= 50"
    )
    rows = evaluated_df.join(LABELS.read(spark, larger_sample_dir), "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.05


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    news_rows = [(n, generate_text(80, n), "en", "news") for n in range(60)]
    uppercase_rows = [
        (100 + n, generate_text(80, n).upper(), "en", "telegrams") for n in range(12)
    ]
    outlier_keys = [(200, "en", "news"), (201, "en", None), (202, None, None)]
    outlier_rows = [
        (doc_id, generate_text(80, doc_id).upper(), *group)
        for doc_id, *group in outlier_keys
    ]
    evaluated_df = evaluate_quality_rules(
        table(spark, news_rows + uppercase_rows + outlier_rows), min_group_size=10
    )
    rejected_df = evaluated_df.filter("NOT kept").select("doc_id", "outliers")
    assert row_multiset(rejected_df) == row_multiset(
        (doc_id, ["capitals"]) for doc_id, *_ in outlier_keys
    )


def test_drop_low_quality_filters_per_row_and_preserves_columns(spark):
    valid_rows = [
        (1, generate_text(80, 1)),
        (1, generate_text(80, 1)),
        (None, generate_text(80, 2)),
    ]
    invalid_rows = [(1, "short"), (None, None), (3, "")]
    conflicting_cols = ("kept", "text_hash", "n_words")
    filtered_df = drop_low_quality(
        with_conflicting_columns(
            table(spark, valid_rows + invalid_rows), *conflicting_cols
        )
    )
    assert row_multiset(filtered_df) == row_multiset(
        with_conflicting_columns(table(spark, valid_rows), *conflicting_cols)
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "_START_BITS", 62)
    unique_words = " ".join(f"w{i}" for i in range(200))
    texts = [unique_words, f"a b c {unique_words} a b c", "ab c d a bc d", "x x x x"]
    repeat_count = compute_text_counts("text")["n_repeat_words"]
    assert row_multiset(
        documents(spark, texts).select("doc_id", repeat_count)
    ) == row_multiset(enumerate([0, 6, 0, 4]))
