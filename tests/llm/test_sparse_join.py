"""Test the broadcast, Bloom filter and shuffle sparse join strategies against a regular join."""

import pytest
from pyspark.sql.functions import col

from chatpulse.llm import sparse_join
from chatpulse.llm.columns import join_lookup
from chatpulse.llm.sparse_join import join_sparse_lookup
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import row_multiset


@pytest.mark.parametrize(
    "max_bytes", [0, 480, 10**6], ids=["shuffled", "sifted", "broadcast"]
)
def test_each_strategy_matches_regular_join(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(sparse_join, "MAX_BROADCAST_BYTES", max_bytes)
    keys = [(n, [None, "", "web"][n % 3]) for n in range(-300, 300)] + [
        (None, None),
        (None, "a"),
    ]
    left_df = with_conflicting_columns(
        table(spark, keys * 2, "id int, origin string"), "word", "note", "key"
    )
    lookup_rows = [
        (*key, f"note {n}")
        for n, key in enumerate(keys[::5] + keys[:2] + [(999, "web")])
    ]
    lookup_df = table(spark, lookup_rows, "key bigint, source string, note string")
    join_keys = {"key": "id", "source": col("origin")}
    for how, right_df in {
        "left": lookup_df,
        "inner": lookup_df,
        "left_anti": lookup_df.drop("note"),
    }.items():
        actual_df = join_sparse_lookup(left_df, right_df, join_keys, how)
        expected_df = join_lookup(left_df, right_df, join_keys, how)
        assert actual_df.dtypes == expected_df.dtypes and row_multiset(
            actual_df
        ) == row_multiset(expected_df)


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    left_df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 20)
    candidates_df, unmatched_df = sparse_join._split_by_bloom_filter(
        left_df, lookup_df, {"id": "id"}, words=1_000
    )
    assert 5_000 <= candidates_df.count() < 7_500
    assert unmatched_df.filter("id % 20 = 0").isEmpty()
