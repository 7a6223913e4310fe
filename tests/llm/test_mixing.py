"""Test source mixing against target sizes and a reference that samples documents in hash order."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from chatpulse.llm import jobs, jobs_sql
from chatpulse.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from tests.support import row_multiset


def weights(spark, *rows):
    return table(spark, rows, "source string, weight double")


@pytest.fixture(scope="module")
def skewed(spark):
    """Create large, medium and tiny sources. The large one triggers boundary bucket refinement."""
    source_expr = (
        "CASE WHEN id % 500 = 0 THEN 'tiny' WHEN id % 5 > 0 THEN 'hot' END AS source"
    )
    text_expr = "repeat('w ', pmod(hash(id), 9)) AS text"
    return spark.range(12_000).selectExpr("id AS doc_id", text_expr, source_expr)


def test_job_meets_reference_sql_targets(spark, corpus_dir):
    rows = sorted(jobs.source_mix(spark, corpus_dir).collect())
    expected = sorted(run_sql(jobs_sql.MIX_TARGETS, corpus_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row.target for row in rows] == pytest.approx([row[3] for row in expected])

    rows_by_source = defaultdict(list)
    for row in rows:
        assert row.taken == row.copies * row.size <= 3 * row.size
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 0.5


def test_threshold_sampling_matches_sorting_by_hash(spark, skewed):
    plan_df = plan_mix(
        skewed, weights(spark, ("hot", 1), (None, 1), ("tiny", 1)), seed=5
    )
    sample_hash = shiftrightunsigned(xxhash64(lit(5), "doc_id", "text"), 1).alias(
        "draw"
    )
    rows = (
        plan_df.join(skewed.select("doc_id", sample_hash), "doc_id")
        .orderBy("draw")
        .collect()
    )

    targets = {row.source: row.target for row in rows}
    assert targets["tiny"] == 3 * sum(row.size for row in rows if row.source == "tiny")
    assert targets["hot"] == targets[None]
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source and row.size]
        epochs, remainder = divmod(int(target + 0.5), source_rows[0].source_size)
        end_offsets = accumulate(row.size for row in source_rows)
        expected = [
            epochs + (end - row.size / 2 <= remainder)
            for row, end in zip(source_rows, end_offsets)
        ]
        assert [row.copies for row in source_rows] == expected


def test_smaller_mix_is_subset_of_larger_mix(spark, skewed):
    weights_df = weights(spark, ("hot", 2), (None, 1))
    small_mix = row_multiset(mix_sources(skewed, weights_df, budget_share=0.3))
    large_mix = row_multiset(
        mix_sources(skewed.repartition(5), weights_df, budget_share=0.9)
    )
    assert small_mix < large_mix
    assert {source for *_, source in large_mix} == {"hot", None}


def test_mix_upsamples_rows_and_preserves_columns(spark):
    rows = [(1, "a b", None, "x")] * 2 + [(None, None, None, "x"), (2, "c", None, "y")]
    docs_df = with_conflicting_columns(
        table(spark, rows), "size", "draw", "threshold", "weight"
    )
    weights_df = weights(spark, ("x", 1), ("x", 1), ("y", None), ("absent", 5))
    mixed_df = mix_sources(docs_df, weights_df, budget_share=100)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, None: 3}
