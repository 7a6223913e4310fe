"""Tests for streaming metrics across micro-batch boundaries, restarts, failures and late data."""

import logging
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from chatpulse.definitions import (
    ACTIVE_USERS,
    GROUP_TRENDS,
    MESSAGE_RATE,
    METRICS,
    DEDUPLICATED_MESSAGE_RATE,
)
from chatpulse.functions.epoch import DAY_MS
from chatpulse.operators.dedup import Deduplicator
from chatpulse.operators.metrics import (
    from_records,
    group_trends,
    message_rate,
    union_metrics,
    to_records,
)
from chatpulse.plans import lateness_sql, live_metrics
from chatpulse.sources import outputs
from chatpulse.sources.inputs import MESSAGE_SCHEMA, RECORD_SCHEMA
from chatpulse.sources.logs import FileSink
from chatpulse.sources.outputs import Table, load, read_lines
from chatpulse.streaming.changelog import every_update
from chatpulse.streaming.dedup import start_dedup
from chatpulse.streaming.metrics import PER_PARTITION_DEDUP, LiveMetrics, text_tap
from chatpulse.streaming.runtime import await_all, state_report
from tests import brute_force, odd_tables
from tests.support import (
    T0,
    FileStreamFeed,
    row_multiset,
    column,
    connect,
    counts_by_second,
    delete_last_commit,
    make_df,
    message,
    record,
    write_tables,
)


@pytest.fixture
def live(tmp_path, runtime):
    """Return streaming metric jobs for decoded messages in `seq` order, with no lateness limit."""
    return LiveMetrics(
        FileSink(f"{tmp_path}/logs"), runtime, graces_ms={}, dedup=Deduplicator()
    )


def published(spark, live, metric):
    return from_records(live.sink.last_values(spark, metric.topic))


def values_by_key(records_df) -> dict:
    values = defaultdict(list)
    for row in records_df.orderBy("log_position").collect():
        values[row.record_key].append(int(row.record_value))
    return values


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.topic)
def test_counts_are_unaffected_by_restarts_and_batch_redelivery(
    spark, feed, live, metric, monkeypatch
):
    monkeypatch.setattr(outputs, "COMPACT_AFTER_WRITES", 1)
    rows = odd_tables.messages(300, seed=9)
    start_query = partial(live.start, metric)
    feed.run(start_query, rows[:100], rows[100:104])
    delete_last_commit(live.runtime, metric.topic)
    feed.run(start_query, rows[104:])

    counted_rows = (
        brute_force.survivors(rows, retention=60_000)
        if metric is ACTIVE_USERS
        else rows
    )
    compute_metric = group_trends if metric is GROUP_TRENDS else message_rate
    expected_df = compute_metric(make_df(spark, counted_rows)).replace(
        "message", metric.series or "message", "series"
    )
    assert row_multiset(published(spark, live, metric)) == row_multiset(expected_df)


@pytest.mark.parametrize(
    ("metric", "spelled_out"),
    [(MESSAGE_RATE, False), (MESSAGE_RATE, True), (ACTIVE_USERS, False)],
)
def test_late_messages_are_dropped_only_from_closed_windows(
    spark, feed, live, metric, spelled_out
):
    live = replace(live, graces_ms={metric.topic: 0}, every_update=spelled_out)
    late_messages = [message(2, None, 65_000), message(3, None, 5_000)]
    feed.run(partial(live.start, metric), [message(1, None, 100_000)], late_messages)
    expected = {50: 2, 60: 2, 70: 1, 80: 1, 90: 1, 100: 1}
    assert counts_by_second(published(spark, live, metric)) == expected


def test_closed_windows_are_evicted_from_state(spark, feed, live, monkeypatch):
    monkeypatch.setattr(outputs, "COMPACT_AFTER_WRITES", 1)
    live = replace(live, graces_ms={MESSAGE_RATE.topic: 0, ACTIVE_USERS.topic: 0})
    for rows in (
        [message(1, "ann", -T0), message(2, "ann", DAY_MS)],
        [message(3, "ann", 0)],
    ):
        feed.add(rows)
        queries = [
            live.start(metric, feed.stream) for metric in (MESSAGE_RATE, ACTIVE_USERS)
        ]
        await_all(*queries)

    assert state_report(queries[0]) == {"held": 6, "freed": 0, "refused_as_late": 6}
    assert load(spark, live.runtime.folder(ACTIVE_USERS.topic, "counts")).count() == 6
    assert published(spark, live, MESSAGE_RATE).count() == 1 + 6


def test_dedup_state_and_stream_time_are_tracked_per_log_partition(
    spark, tmp_path, live
):
    live = replace(live, dedup=PER_PARTITION_DEDUP)
    log_feed = FileStreamFeed(spark, tmp_path / "log", RECORD_SCHEMA)
    ann_message = message(0, "ann", 0)
    future_message = message(0, None, 500_000)
    first_batch = [
        record(1, ann_message),
        record(1, ann_message, partition=1),
        record(2, future_message),
        record(3, b"?"),
    ]
    for records in (
        first_batch,
        [record(4, ann_message), record(4, ann_message, partition=1)],
    ):
        log_feed.add(records)
        await_all(
            *live.start_on_log(
                log_feed.stream, f"{tmp_path}/quarantine", [ACTIVE_USERS]
            )
        )

    assert counts_by_second(published(spark, live, ACTIVE_USERS))[0] == 3
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").drop(
        "broker_time", "record_key"
    )
    assert quarantined_df.collect() == [(0, 3, b"?", "malformed")]


def test_failed_query_does_not_stop_others_and_recovers_on_restart(spark, feed, live):
    class FailingSink(FileSink):
        def publish(self, topic, records):
            if topic == MESSAGE_RATE.topic:
                raise OSError("made-up outage")
            super().publish(topic, records)

    feed.add([message(1, "ann", 0)])
    failing_live = replace(live, sink=FailingSink(live.sink.path))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_all(*(failing_live.start(metric, feed.stream) for metric in METRICS))
    assert [live.sink.read(spark, metric.topic).count() for metric in METRICS] == [
        0,
        1,
        6,
    ]

    await_all(*(live.start(metric, feed.stream) for metric in METRICS))
    assert [live.sink.read(spark, metric.topic).count() for metric in METRICS] == [
        6,
        1,
        6,
    ]


def test_running_query_writes_only_changed_counts_to_sink_and_tap(
    spark, tmp_path, feed, live
):
    runtime = replace(live.runtime, trigger_interval="100 milliseconds")
    live = replace(live, runtime=runtime, tap=text_tap(spark, f"{tmp_path}/tap"))
    feed.add([message(1, "ann", 0, ["a", "b"])])
    query = live.start(GROUP_TRENDS, feed.stream)
    try:
        query.processAllAvailable()
        feed.add([message(2, "ann", 1, ["a"])])
        query.processAllAvailable()
    finally:
        query.stop()

    key_a, key_b = (f"{name}@{T0}->{T0 + 10_000}" for name in "ab")
    assert values_by_key(live.sink.read(spark, GROUP_TRENDS.topic)) == {
        key_a: [1, 2],
        key_b: [1],
    }
    tap_df = read_lines(spark, f"{tmp_path}/tap")
    assert column(tap_df, "value") == [f"{key_a}->1", f"{key_a}->2", f"{key_b}->1"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("retention_ms", [None, 60_000])
def test_dedup_emits_each_first_occurrence_once(
    spark, tmp_path, feed, runtime, retention_ms
):
    rows = odd_tables.messages(300, seed=10)
    table = Table(spark, f"{tmp_path}/out", MESSAGE_SCHEMA)
    start_query = partial(
        start_dedup,
        "job",
        runtime=runtime,
        forward=table.append,
        retention_ms=retention_ms,
    )
    feed.run(start_query, rows[:150], rows[150:155])
    delete_last_commit(runtime, "job")
    feed.run(start_query, rows[155:])
    assert row_multiset(table.read()) == row_multiset(
        brute_force.survivors(rows, retention=retention_ms)
    )

    state_rows = load(spark, runtime.folder("job", "memory/sightings")).collect()
    cutoff_ms = (
        max(row.timestamp_ms for row in rows) - retention_ms if retention_ms else 0
    )
    assert all(
        row.identity is not None and row.timestamp_ms >= cutoff_ms for row in state_rows
    )


@pytest.mark.parametrize("grace_ms", [None, 0])
def test_resent_messages_are_deduplicated_across_restarts(spark, feed, live, grace_ms):
    live = replace(live, graces_ms={DEDUPLICATED_MESSAGE_RATE.topic: grace_ms})
    variants = [
        (None, None),
        (None, ""),
        ([], None),
        ([None], None),
        ("ab", None),
        ("ba", None),
    ]
    rows = [message(seq, "ann", -T0, *variant) for seq, variant in enumerate(variants)]
    duplicates = [row._replace(seq=row.seq + 10) for row in rows]
    feed.run(live.start_rate_without_resends, rows[:2], rows[2:4] + duplicates[:3])
    delete_last_commit(live.runtime, DEDUPLICATED_MESSAGE_RATE.topic)
    feed.run(live.start_rate_without_resends, rows[4:] + duplicates)
    assert column(published(spark, live, DEDUPLICATED_MESSAGE_RATE), "count") == [6]


def test_running_queries_can_share_landing_table(spark, tmp_path, live):
    runtime = replace(live.runtime, trigger_interval="100 milliseconds")
    log_feed = FileStreamFeed(spark, tmp_path / "log", RECORD_SCHEMA)
    queries = replace(live, runtime=runtime).start_on_landed_log(
        log_feed.stream, f"{tmp_path}/landed", [GROUP_TRENDS]
    )
    try:
        log_feed.add([record(1, message(0, "ann", 0)), record(2, b"?")])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert published(spark, live, GROUP_TRENDS).collect() == [
        ("news", T0, T0 + 10_000, 1)
    ]


def test_changelogs_contain_every_intermediate_count(spark, tmp_path):
    rows = [
        row
        for row in odd_tables.messages(60, seed=12)
        if abs(row.timestamp_ms - T0) < 10**6
    ]
    late_message = message(0, "old", -2 * DAY_MS)
    records = [record(offset, row) for offset, row in enumerate([*rows, late_message])]
    data_dir = write_tables(tmp_path, chat_records=records)
    sink = FileSink(f"{tmp_path}/logs")
    result_df = live_metrics.stream_broker_changelogs(spark, data_dir, sink=sink)
    updates_df = union_metrics(
        {metric: sink.read(spark, metric.topic) for metric in METRICS}
    )
    assert row_multiset(result_df) == row_multiset(updates_df.drop("log_position"))

    users_df = message_rate(
        make_df(spark, brute_force.survivors(rows, retention=60_000))
    )
    totals_df = message_rate(make_df(spark, rows)).union(
        group_trends(make_df(spark, rows))
    )
    assert values_by_key(updates_df) == {
        f"{series}@{start}->{end}": list(range(1, count + 1))
        for series, start, end, count in totals_df.union(
            users_df.replace("message", "user")
        ).collect()
    }


def test_large_count_increment_is_published_in_order(spark, tmp_path):
    window_fields = "window_start_ms bigint, window_end_ms bigint"
    total = 650_000
    schema = f"series string, {window_fields}, count bigint, added bigint"
    sink = FileSink(str(tmp_path))
    for count, added in ((7, 7), (total, total - 7)):
        changes_df = make_df(spark, [("a", 0, 1, count, added)], schema)
        sink.publish("topic", to_records(every_update(changes_df)))

    changelog = sink.read(spark, "topic").toArrow().sort_by("log_position")
    assert changelog["record_value"].to_pylist() == [
        str(value) for value in range(1, total + 1)
    ]
    assert len(changelog["log_position"].unique()) == total


@pytest.mark.parametrize("batch_size", [120, 40])
def test_windows_close_per_record_regardless_of_batch_boundaries(
    spark, tmp_path, live, batch_size
):
    rows = odd_tables.messages(240, seed=16)
    grace_ms = 20_000
    stream_times = Counter()
    accepted = Counter()
    dropped = 0
    for offset, row in enumerate(rows):
        stream_times[offset % 2] = max(stream_times[offset % 2], row.timestamp_ms)
        for start in brute_force.window_starts(row.timestamp_ms):
            is_open = start + 60_000 + grace_ms > stream_times[offset % 2]
            accepted[f"message@{start}->{start + 60_000}"] += is_open
            dropped += not is_open

    grace_ms_by_topic = {MESSAGE_RATE.topic: grace_ms}
    live = replace(
        live, graces_ms=grace_ms_by_topic, every_update=True, dedup=PER_PARTITION_DEDUP
    )
    records = [
        record(offset, row, partition=offset % 2) for offset, row in enumerate(rows)
    ]
    FileStreamFeed(spark, tmp_path / "log", RECORD_SCHEMA).run(
        lambda log_df: live.start_on_log(log_df, None, [MESSAGE_RATE])[0],
        *batched(records, batch_size),
    )
    expected = {
        key: list(range(1, count + 1)) for key, count in accepted.items() if count
    }
    assert values_by_key(live.sink.read(spark, MESSAGE_RATE.topic)) == expected
    dropped_df = load(spark, live.runtime.folder(MESSAGE_RATE.topic, "counts/dropped"))
    assert 0 < dropped == sum(column(dropped_df, "dropped"))


def test_rate_with_grace_counts_on_time_messages_and_logs_dropped_count(
    spark, odd_dir, caplog
):
    with caplog.at_level(logging.INFO, "chatpulse"):
        result_df = live_metrics.stream_message_rate_with_grace(spark, odd_dir)
    counts = {row.window_start_ms: row["count"] for row in result_df.collect()}
    dropped = 0
    reference_rows = (
        connect(odd_dir).sql(lateness_sql.LATE_REPLAY_MESSAGE_RATE).fetchall()
    )
    for start, _, on_time, late in reference_rows:
        count = counts.pop(start, 0)
        assert on_time <= count <= on_time + late
        dropped += on_time + late - count
    assert counts == {}
    assert dropped > 0 and f"dropped {dropped} of" in caplog.text
