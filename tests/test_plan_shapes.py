"""Physical plan properties that determine how jobs perform on large, skewed input."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from chatpulse.definitions import MESSAGE_RATE
from chatpulse.operators import bursts, lateness, metrics, senders
from chatpulse.operators.codec import get_record_destination, classify_records
from chatpulse.operators.dedup import Deduplicator
from chatpulse.plans.catalog import JOBS
from chatpulse.sources.inputs import ARCHIVE, RAW_LOG
from tests.support import T0, row_multiset

CROWD_SIZE = 300_000


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(scope="module")
def crowd(spark):
    """Return skewed input: one sender with three messages per millisecond for 100 seconds."""
    return spark.range(CROWD_SIZE).selectExpr(
        "id AS seq",
        "'bot' AS sender",
        f"{T0} + id div 3 AS timestamp_ms",
        "array('news') AS topics",
    )


@pytest.mark.parametrize(
    ("job", "columns", "scans", "shuffles"),
    [
        ("message_rate", {"timestamp_ms"}, 1, 2),
        ("group_trends", {"timestamp_ms", "topics"}, 1, 1),
        ("active_users", {"timestamp_ms", "sender"}, 1, 3),
        ("distinct_senders", {"timestamp_ms", "sender"}, 1, 2),
        ("top_groups", {"timestamp_ms", "topics"}, 1, 3),
        ("late_replay_message_rate", {"timestamp_ms", "seq"}, 1, 2),
        ("dedup_arrival_order", {"timestamp_ms", "seq", "sender"}, 2, 4),
        ("dedup_with_expiry", {"timestamp_ms", "seq", "sender"}, 4, 11),
        ("message_rate_changelog", {"timestamp_ms", "seq"}, 2, 7),
    ],
)
def test_scans_are_pruned_and_shuffle_count_is_bounded(
    spark, sample_dir, final_plan, job, columns, scans, shuffles
):
    plan = final_plan(JOBS[job](spark, sample_dir))
    file_scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        len(file_scans) == scans
        and set(re.findall(r"(\w+)#", ",".join(file_scans))) == columns
    )
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert "GreaterThanOrEqual(timestamp_ms,0)" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_payload_is_parsed_once_regardless_of_filters(spark, sample_dir, final_plan):
    plan = final_plan(JOBS["partition_dedup_overcount"](spark, sample_dir))
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1


def test_dashboard_shuffles_by_group_only_once(spark, sample_dir, final_plan):
    plan = final_plan(JOBS["window_dashboard"](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(group_name") == 1


def test_dedup_applies_partial_window_group_limit_before_shuffle(crowd, final_plan):
    assert re.search(
        r"WindowGroupLimit .* 1, Partial",
        final_plan(Deduplicator().drop_repeats(crowd)),
    )


@pytest.fixture
def session(spark):
    """Return a session where AQE treats partitions of a few hundred kilobytes as oversized."""
    session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "64k")
    return session


def test_late_replay_splits_skewed_window_across_tasks(session, monkeypatch):
    session.conf.set("spark.sql.shuffle.partitions", 32)
    timestamp_expr = f"if(id % 100 = 50, {T0} + 1000 * id, {T0}) AS timestamp_ms"
    events_df = session.range(CROWD_SIZE).selectExpr("id AS seq", timestamp_expr)
    joined_dfs = []
    replay = partial(
        lateness.replay_counts, events_df, MESSAGE_RATE.windows, grace_ms=0
    )
    assert row_multiset(replay(max_broadcast_windows=0)) == row_multiset(replay())

    monkeypatch.setattr(
        lateness, "accepted_and_dropped", lambda df, *_: joined_dfs.append(df)
    )
    replay(max_broadcast_windows=0)
    task_stats = (
        joined_dfs[0]
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("missed"))
        .collect()
    )
    assert sum(row[1] for row in task_stats) == CROWD_SIZE
    assert max(row[1] for row in task_stats) < CROWD_SIZE / 4


def test_all_metrics_shares_one_scan_across_sliding_window_metrics(
    spark, sample_dir, final_plan
):
    plan = final_plan(metrics.compute_all_metrics(ARCHIVE.read(spark, sample_dir)))
    assert plan.count("FileScan parquet") == 2


def test_ingest_validates_each_payload_once(spark, sample_dir, final_plan):
    plan = final_plan(
        classify_records(RAW_LOG.read(spark, sample_dir)).withColumn(
            "to", get_record_destination()
        )
    )
    assert plan.count("FileScan parquet") == 1
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1


def test_dedup_with_expiry_uses_skew_join_for_hot_key(session, final_plan):
    duplicates_df = session.range(CROWD_SIZE).selectExpr(
        "id * 1000 AS seq", "'bot' AS sender", f"{T0} AS timestamp_ms"
    )
    assert "SortMergeJoin(skew=true)" in final_plan(
        Deduplicator().drop_recent_repeats(duplicates_df)
    )


def test_skewed_sender_does_not_cause_quadratic_runtime(crowd):
    assert metrics.active_users(crowd).count() == 6
    assert bursts.aggregate_sender_bursts(crowd).collect() == [
        ("bot", T0, T0 + 99_999, CROWD_SIZE, 1, None)
    ]
    distinct_senders_df = senders.distinct_senders(crowd, MESSAGE_RATE.windows)
    assert row_multiset(distinct_senders_df.select("senders")) == {(1,): 15}

    delay_ms = when(col("seq") % 3 == 2, 90_001).otherwise(0)
    partly_late_df = crowd.withColumn("timestamp_ms", crowd.timestamp_ms - delay_ms)
    classified_df = Deduplicator().with_verdicts(partly_late_df)
    assert dict(classified_df.groupBy("verdict").count().collect()) == {
        "first": 2,
        "repeat": CROWD_SIZE * 2 // 3 - 1,
        "expired": CROWD_SIZE // 3 - 1,
    }
