"""Tests for streaming table writes across micro-batch boundaries, restarts and batch redelivery."""

import itertools
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from chatpulse.definitions import MESSAGE_RATE
from chatpulse.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS
from chatpulse.operators.bursts import aggregate_sender_bursts
from chatpulse.operators.metrics import compute_additive_metrics, group_trends
from chatpulse.operators.sketches import estimate_distinct_senders
from chatpulse.plans import live_tables
from chatpulse.sources.inputs import RAW_LOG, RECORD_SCHEMA, UPDATE_SCHEMA
from chatpulse.sources.outputs import KeyedTable, read_lines
from chatpulse.streaming import aggregates, ingest
from chatpulse.streaming.replay import replay_table
from chatpulse.streaming.runtime import await_all
from chatpulse.streaming.serving import (
    AllTimeCounts,
    BurstTable,
    Leaderboard,
    MetricValues,
)
from chatpulse.streaming.surges import SurgeAlerts, SurgeRule
from tests import odd_tables
from tests.support import (
    T0,
    FileStreamFeed,
    row_multiset,
    column,
    delete_last_commit,
    make_df,
    ms_to_datetime,
    message,
    record,
    write_tables,
)

WINDOWS = MESSAGE_RATE.windows


@pytest.fixture
def keep_current(spark, tmp_path, feed, runtime):
    """Provide a function that feeds batches to a streaming aggregation and upserts the results.

    The function returns the table contents and the last query.
    """

    def run_upsert(aggregate_df, *batches):
        key_columns = aggregate_df.columns[
            : aggregate_df.columns.index("window_end_ms")
        ]
        table = KeyedTable(spark, f"{tmp_path}/table", aggregate_df.schema, key_columns)
        query = feed.run(
            lambda _: runtime.upsert_into("job", aggregate_df, table), *batches
        )
        return table.read(), query

    return run_upsert


def test_replay_preserves_per_partition_order_and_is_resumable(
    spark, tmp_path, runtime
):
    rows, batches = odd_tables.records(90, seed=1), []
    data_dir = write_tables(
        tmp_path, chat_records=random.Random(1).sample(rows, len(rows))
    )
    ordering_args = ("record_offset", ["partition_id"])
    replay = partial(
        replay_table,
        spark,
        RAW_LOG,
        data_dir,
        f"{tmp_path}/replay",
        *ordering_args,
        slices=3,
    )
    for stream_df in itertools.chain(itertools.islice(replay(), 1), replay(), replay()):
        query = runtime.for_each_batch(
            "job", stream_df, lambda batch_df, _: batches.append(batch_df.collect())
        )
        await_all(query)

    assert len(batches) == 3
    arrivals = sorted(
        (*row[:2], batch_id) for batch_id, batch in enumerate(batches) for row in batch
    )
    assert [arrival[:2] for arrival in arrivals] == sorted(row[:2] for row in rows)
    assert arrivals == sorted(arrivals, key=lambda arrival: (arrival[0], arrival[2]))


def test_ingest_writes_exactly_once_and_output_is_readable_as_stream(
    spark, tmp_path, runtime
):
    log_feed = FileStreamFeed(spark, tmp_path / "log", RECORD_SCHEMA)
    path = f"{tmp_path}/landed"
    start_query = partial(ingest.start_ingest, path=path, runtime=runtime)
    negative_time_payload = b'{"timestamp":-1}'
    log_feed.run(start_query, [record(1, message(0, "ann", 0)), record(2, b"?")])
    delete_last_commit(runtime, "ingest")
    log_feed.run(
        start_query, [record(3, negative_time_payload), record(4, message(0, "bob", 0))]
    )

    landed_df = ingest.read_landed(spark, path).orderBy("record_offset")
    assert landed_df.select("record_offset", "outcome", "payload").collect() == [
        (1, "stored", None),
        (2, "invalid", b"?"),
        (3, "negative_time", negative_time_payload),
        (4, "stored", None),
    ]
    stream_df = ingest.stream_landed_messages(spark, path)
    await_all(runtime.append_to_files("reader", stream_df, f"{tmp_path}/copy"))
    assert column(spark.read.parquet(f"{tmp_path}/copy"), "sender") == ["ann", "bob"]


def test_group_reenters_leaderboard_with_full_count(spark, tmp_path, feed, runtime):
    leaderboard = Leaderboard(spark, f"{tmp_path}/board", size=2)
    start_query = partial(leaderboard.start, runtime=runtime)
    feed.run(
        start_query, [message(1, "ann", 0, "aaabbc"), message(2, "ann", HOUR_MS, "z")]
    )
    feed.run(start_query, [message(3, "ann", 5, "c")])
    delete_last_commit(runtime, "leaderboard")
    feed.run(start_query, [message(4, "ann", 9, "cc")])
    assert row_multiset(leaderboard.read()) == row_multiset(
        [(T0, 1, "c", 4), (T0, 2, "a", 3), (T0 + HOUR_MS, 1, "z", 1)]
    )


def test_bursts_from_out_of_order_stream_match_batch_result(
    spark, tmp_path, feed, runtime
):
    rows = odd_tables.messages(400, seed=13)
    burst_table = BurstTable(spark, f"{tmp_path}/bursts")
    random.Random(2).shuffle(rows)
    feed.run(partial(burst_table.start, runtime=runtime), rows[:150], rows[150:390])
    delete_last_commit(runtime, "bursts")
    feed.run(partial(burst_table.start, runtime=runtime), rows[390:])
    expected_df = aggregate_sender_bursts(make_df(spark, rows)).drop(
        "group_count", "pause_ms"
    )
    assert row_multiset(burst_table.read()) == row_multiset(expected_df)


def test_stale_update_does_not_overwrite_newer_value(spark, tmp_path, runtime):
    def make_update(seq, value):
        return (seq, "topic", ms_to_datetime(T0 + seq), "a@0->10", value)

    feed = FileStreamFeed(spark, tmp_path / "updates", UPDATE_SCHEMA)
    metric_values = MetricValues(spark, str(tmp_path))
    feed.run(
        partial(metric_values.start, runtime=runtime),
        [make_update(5, "2"), make_update(6, None)],
    )
    delete_last_commit(runtime, "metric-values")
    feed.run(partial(metric_values.start, runtime=runtime), [make_update(4, "9")])
    assert metric_values.read().collect() == [("topic", "a@0->10", 2, 5, T0 + 5)]
    assert column(metric_values.quarantine.read(), "update_seq") == [6]


def test_all_time_counts_load_archive_once_and_include_late_messages(
    spark, tmp_path, feed, runtime
):
    rows = odd_tables.messages(200, seed=14)
    counts = AllTimeCounts(spark, f"{tmp_path}/counts")
    start_query = partial(counts.start, make_df(spark, rows[::3]), runtime=runtime)
    feed.run(start_query, rows[1::3])
    delete_last_commit(runtime, "all-time-counts")
    feed.run(start_query, rows[2::3])
    assert row_multiset(counts.read()) == row_multiset(
        compute_additive_metrics(make_df(spark, rows))
    )


def test_final_count_is_appended_when_window_closes(spark, tmp_path, feed, runtime):
    def start_query(messages_df):
        return runtime.append_to_files(
            "job", group_trends(messages_df, grace_ms=30_000), path
        )

    path = f"{tmp_path}/counts"
    no_mention_message = message(3, "ann", DAY_MS, [None])
    feed.run(
        start_query,
        [message(1, "ann", 0, "a"), message(2, "ann", 39_999, "b"), no_mention_message],
    )
    feed.run(
        start_query, [message(4, "ann", 9_999, "a"), message(5, "ann", 40_000, "b")]
    )
    assert spark.read.parquet(path).collect() == [("a", T0, T0 + 10_000, 2)]


def test_flood_alert_fires_at_threshold_then_updates(feed, keep_current):
    floods_df = aggregates.detect_floods(feed.stream, WINDOWS, threshold=3)
    rows = [message(1, "ann", 0), message(1, None, 0)]
    assert keep_current(floods_df, rows * 2)[0].collect() == []
    assert row_multiset(keep_current(floods_df, rows)[0].select("sender", "count")) == {
        ("ann", 3): 6
    }
    assert row_multiset(keep_current(floods_df, rows)[0].select("sender", "count")) == {
        ("ann", 4): 6
    }


def test_sender_sketches_merge_across_restarts(feed, keep_current):
    first_batch, second_batch = (
        [message(1, sender, 0) for sender in senders]
        for senders in (["a", ""], ["a", "b"])
    )
    estimates_df, _ = keep_current(
        estimate_distinct_senders(feed.stream, WINDOWS), first_batch, second_batch
    )
    assert column(estimates_df, "senders") == [3] * 6


def test_replay_json_files_is_idempotent(spark, tmp_path, odd_dir):
    first_result = row_multiset(
        live_tables.replay_json_files(spark, odd_dir, str(tmp_path))
    )
    assert (
        row_multiset(live_tables.replay_json_files(spark, odd_dir, str(tmp_path)))
        == first_result
    )
    assert len(read_lines(spark, f"{tmp_path}/export").inputFiles()) > 1


def test_surge_uses_group_baseline_and_is_rescored_on_late_data(
    tmp_path, feed, runtime
):
    baseline_rows = [
        message(n, "ann", n * 10_000, ["quiet"] + ["busy"] * (27 + n % 7))
        for n in range(60)
    ]
    surge_message = message(60, "ann", 600_000, ["quiet", "busy", "brand-new"] * 15)
    alerts = SurgeAlerts(feed.stream, str(tmp_path))

    feed.run(
        lambda _: alerts.start(runtime), baseline_rows, [surge_message, surge_message]
    )
    assert alerts.read().collect() == [
        ("quiet", T0 + 600_000, T0 + 610_000, 30, 1.0, 29.0)
    ]

    delete_last_commit(runtime, "alerts")
    feed.run(lambda _: alerts.start(runtime), [message(61, "ann", 0, ["quiet"] * 100)])
    assert alerts.read().collect() == []


@pytest.mark.parametrize(("batches", "grace_ms"), [(2, None), (6, None), (3, 20_000)])
def test_surge_scores_match_brute_force(tmp_path, feed, runtime, batches, grace_ms):
    rule = SurgeRule(
        10_000, 3 * MINUTE_MS, MINUTE_MS, min_score=1.51, grace_ms=grace_ms
    )
    rows = odd_tables.messages(600, seed=15)
    stream_time = 0
    counts = Counter()
    dropped = Counter()
    for row in rows:
        for group in row.topics or []:
            if group is not None and row.timestamp_ms >= 0:
                stream_time, window = (
                    max(stream_time, row.timestamp_ms),
                    row.timestamp_ms // 10_000,
                )
                is_open = (
                    grace_ms is None or (window + 1) * 10_000 + grace_ms > stream_time
                )
                (counts if is_open else dropped)[group, window] += 1
    expected = {}
    for (group, window), count in counts.items():
        history = np.trim_zeros(
            [counts[group, window - lag] for lag in range(18, 0, -1)], "f"
        )
        if len(history) >= 6:
            score = (count - np.mean(history)) / max(
                np.var(history), np.mean(history), 1
            ) ** 0.5
            expected |= (
                {(group, window * 10_000): score} if score >= rule.min_score else {}
            )

    alerts = SurgeAlerts(feed.stream, str(tmp_path), rule)
    feed.run(
        lambda _: alerts.start(runtime), *itertools.batched(rows, len(rows) // batches)
    )
    assert expected
    assert {row[:2]: row.score for row in alerts.read().collect()} == pytest.approx(
        expected
    )
    reported_drops = alerts.dropped().collect()
    assert {
        (row[0], row[1] // 10_000): row.dropped for row in reported_drops
    } == dropped
