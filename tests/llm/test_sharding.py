"""Test that shards are balanced, contiguous, deterministic and stratified by source."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from chatpulse.llm import jobs, sharding
from chatpulse.llm.sharding import assign_shards, write_shards
from chatpulse.llm.tables import DOCUMENTS
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import row_multiset


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END AS source"
    return spark.range(4_003).selectExpr("id AS doc_id", source_expr)


def validate_and_group_shards(rows, num_shards):
    """Assert balanced shards and contiguous slots, then return each shard's rows in slot order."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < num_shards
        shards[row.shard].append(row)
    sizes = [len(shards[shard_id]) for shard_id in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    return shards.values()


def test_job_assigns_each_document_exactly_once(spark, corpus_dir):
    rows = jobs.shard_assignments(spark, corpus_dir).collect()
    validate_and_group_shards(rows, 8)
    docs = DOCUMENTS.read(spark, corpus_dir).collect()
    contents = [(row.doc_id, (row.text or "").encode()) for row in docs]
    assert row_multiset((*row[:4], row.grown_shard) for row in rows) == row_multiset(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    )


def test_each_shard_and_its_prefix_match_source_distribution(skewed):
    rows = assign_shards(skewed, 7).collect()
    totals = Counter(row.source for row in rows)
    for shard in validate_and_group_shards(rows, 7):
        for prefix in (shard, shard[:50]):
            counts = Counter(row.source for row in prefix)
            assert all(
                abs(counts[s] - n * len(prefix) / len(rows)) < 3
                for s, n in totals.items()
            )
        hot_doc_ids = [row.doc_id for row in shard if row.source == "hot"]
        assert hot_doc_ids != sorted(hot_doc_ids)


def test_order_depends_on_seed_but_not_partitioning(skewed):
    baseline = row_multiset(assign_shards(skewed, 4))
    assert (
        row_multiset(assign_shards(skewed.repartition(5), 4))
        == baseline
        != row_multiset(assign_shards(skewed, 4, 1))
    )


def test_duplicate_and_null_rows_each_get_a_slot(spark):
    input_df = table(
        spark, [(1, "a", "en")] * 3 + [(1, "a", None, "en"), (None,), (None,)]
    )
    docs_df = with_conflicting_columns(input_df, "key", "rank", "shard").selectExpr(
        "*", "map('k', doc_id) AS tags"
    )
    sharded_df = assign_shards(docs_df, 8).drop("tags")
    validate_and_group_shards(sharded_df.collect(), 8)
    assert row_multiset(sharded_df.drop("shard", "slot")) == row_multiset(
        docs_df.drop("shard", "tags")
    )


def test_splitting_duplicates_across_tasks_preserves_assignments(skewed, monkeypatch):
    duplicates_df = skewed.select("source")
    expected = row_multiset(assign_shards(duplicates_df, 4))
    monkeypatch.setattr(sharding, "_COPIES_PER_TASK", 300)
    assert (
        row_multiset(assign_shards(duplicates_df, 4)) == expected
        and expected.total() == 4_003
    )


def test_full_rows_are_shuffled_only_once(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assign_shards(DOCUMENTS.read(session, sample_dir), 4).explain()
    plan_above_scan = capsys.readouterr().out.split("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_written_shards_are_sorted_by_slot(skewed, tmp_path):
    write_shards(assign_shards(skewed, 2), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(2_001))
