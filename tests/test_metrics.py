"""Tests for the three metrics and their windows, using a small chat with hand-computed results."""

import datetime
import logging
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number, unix_millis

from chatpulse.definitions import GROUP_TRENDS, MESSAGE_RATE, METRICS
from chatpulse.functions.epoch import END_OF_YEAR_9999_MS, LONG_MAX, LONG_MIN
from chatpulse.functions.windows import Windows
from chatpulse.operators import metrics
from chatpulse.operators.changelog import build_count_changelog
from chatpulse.operators.groups import count_mentions_by_window
from chatpulse.operators.messages import mentions
from chatpulse.operators.senders import distinct_senders
from chatpulse.operators.traffic import compute_dashboard_metrics
from chatpulse.operators.windowed import windowed_count
from chatpulse.plans import metrics as jobs
from chatpulse.sources.logs import FileSink
from chatpulse.sources.outputs import load, read_lines
from tests import brute_force, odd_tables
from tests.support import (
    T0,
    row_multiset,
    counts_by_second,
    make_df,
    message,
    write_tables,
)

CHAT = [
    message(0, "alice", 0, ["sports", "news"]),
    message(1, "bob", 5_000, ["sports"]),
    message(2, None, 9_999, ["news", "news"]),
    message(3, "carol", 10_000, ["news"]),
    message(4, "alice", 20_000, ["sports", None]),
    message(5, None, 20_000, []),
    message(6, "bob", 36_000, ["Sports"]),
    message(7, "alice", 50_000, [""]),
    message(8, "alice", 80_001, ["sports"]),
]
STARTS = range(-50, 90, 10)


@pytest.fixture(scope="module")
def chat(spark):
    return make_df(spark, CHAT)


def make_messages_at(*timestamps):
    return [message(seq, "ann", ts - T0) for seq, ts in enumerate(timestamps)]


def test_message_rate(chat):
    expected = [3, 4, 6, 7, 7, 8, 5, 4, 3, 2, 2, 1, 1, 1]
    assert counts_by_second(metrics.message_rate(chat)) == dict(zip(STARTS, expected))


def test_active_users_counts_burst_starts(chat):
    expected = [3, 4, 5, 6, 6, 6, 3, 2, 2, 1, 1, 1, 1, 1]
    assert counts_by_second(metrics.active_users(chat)) == dict(zip(STARTS, expected))


def test_distinct_senders_differs_from_active_users(chat):
    expected = [2, 3, 3, 3, 3, 3, 3, 2, 2, 1, 1, 1, 1, 1]
    senders_df = distinct_senders(chat, MESSAGE_RATE.windows)
    assert counts_by_second(senders_df, "senders") == dict(zip(STARTS, expected))


def test_group_trends_preserves_duplicate_mentions_case_and_empty_names(chat):
    expected = [
        ("sports", 0, 2),
        ("news", 0, 3),
        ("news", 10_000, 1),
        ("sports", 20_000, 1),
        ("Sports", 30_000, 1),
        ("", 50_000, 1),
        ("sports", 80_000, 1),
    ]
    rows = [
        (name, T0 + start, T0 + start + 10_000, count)
        for name, start, count in expected
    ]
    assert row_multiset(metrics.group_trends(chat)) == row_multiset(rows)


def test_records_match_published_format_and_round_trip(chat):
    counts_df = metrics.compute_all_metrics(chat)
    records_df = metrics.to_records(counts_df, "metric_topic")
    assert set(row_multiset(records_df)) >= {
        ("messages-per-60s", "message@1704067200000->1704067260000", "8"),
        ("groups-messages-per-10s", "news@1704067200000->1704067210000", "3"),
        ("active-users-10s", "user@1704067200000->1704067260000", "6"),
    }
    assert row_multiset(
        metrics.from_records(records_df, "metric_topic")
    ) == row_multiset(counts_df)


@pytest.mark.parametrize(
    ("size", "slide"), [(60, 10), (10, 10), (50, 20), (7, 3), (5, 12)]
)
def test_windowed_count_matches_brute_force_near_epoch(spark, size, slide):
    timestamps = range(-3, 130)
    windows = Windows(size, slide)
    events_df = make_df(spark, make_messages_at(*timestamps))
    counts_df = windowed_count(events_df, "topic", windows)
    expected = brute_force.window_counts(timestamps, size, slide)
    assert row_multiset(counts_df) == row_multiset(
        ("lobby", start, start + size, n) for start, n in expected.items()
    )

    windows_per_event_df = events_df.select(
        "timestamp_ms", windows.count_holding("timestamp_ms")
    )
    assert row_multiset(windows_per_event_df) == row_multiset(
        (ts, len(brute_force.window_starts(ts, size, slide))) for ts in timestamps
    )


def test_extreme_timestamps_do_not_overflow(spark):
    counts = metrics.compute_all_metrics(
        make_df(spark, make_messages_at(LONG_MIN, LONG_MAX))
    ).collect()
    assert len(counts) == 6 + 1 + 6
    assert {row.window_end_ms for row in counts} == {LONG_MAX}


@pytest.mark.parametrize(
    ("size", "slide"), [(60, 10), (25, 10), (11, 10), (4, 10), (90, 1)]
)
def test_mention_counts_match_brute_force_on_edge_cases(spark, size, slide):
    # Synthetic rows, each delivered twice, with null, empty and duplicate group names.
    timestamps = [LONG_MIN, *range(-2, 200), LONG_MAX - size, LONG_MAX]
    edge_case_rows = odd_tables.messages(2 * len(timestamps), seed=size)
    rows = 2 * [
        row._replace(timestamp_ms=ts) for row, ts in zip(edge_case_rows, 2 * timestamps)
    ]
    expected = Counter(
        (name, start, min(start + size, LONG_MAX))
        for row in rows
        for name in row.topics or []
        for start in brute_force.window_starts(row.timestamp_ms, size, slide)
        if name is not None
    )
    counts_df = count_mentions_by_window(make_df(spark, rows), Windows(size, slide))
    assert row_multiset(counts_df) == row_multiset(
        (*key, count) for key, count in expected.items()
    )


def test_dashboard_handles_extreme_timestamps_and_windows_without_mentions(spark):
    rows = [
        message(1, "ann", LONG_MIN - T0),
        message(2, None, -T0, [None]),
        message(3, "ann", LONG_MAX - T0, ["b", "a", None, "b", "a", ""]),
    ]
    last_windows = [
        (start, LONG_MAX, 1, 1, 5, "a", 2)
        for start in brute_force.window_starts(LONG_MAX)
    ]
    assert row_multiset(
        compute_dashboard_metrics(make_df(spark, rows))
    ) == row_multiset([(0, 60_000, 1, 1, 0, None, 0), *last_windows])


def test_invalid_window_arguments_are_rejected(chat):
    with pytest.raises(ValueError, match="at least 1 ms"):
        Windows(60_000, 0)
    with pytest.raises(ValueError, match="no late rows"):
        metrics.message_rate(chat, grace_ms=0)


def test_changelog_increments_in_arrival_order(chat):
    updates = build_count_changelog(chat, MESSAGE_RATE.windows).orderBy("seq").collect()
    assert len(updates) == 54
    assert [row["count"] for row in updates if row.window_start_ms == T0] == list(
        range(1, 9)
    )


def test_blockwise_changelog_matches_row_number_per_window(spark):
    events_df = mentions(make_df(spark, odd_tables.messages(400, seed=3)))
    changelog_df = build_count_changelog(
        events_df, GROUP_TRENDS.windows, ["group_name"], ["seq", "position"]
    )
    window_spec = Window.partitionBy("group_name", "window_start_ms").orderBy(
        "seq", "position"
    )
    assert row_multiset(changelog_df) == row_multiset(
        changelog_df.withColumn("count", row_number().over(window_spec))
    )
    assert changelog_df.count() == events_df.count()


def test_assign_event_time_skips_and_logs_out_of_range_timestamps(
    spark, tmp_path, caplog
):
    rows = make_messages_at(-1, 0, T0 - 1, END_OF_YEAR_9999_MS, END_OF_YEAR_9999_MS + 1)
    with caplog.at_level(logging.INFO, "chatpulse"):
        result_df = jobs.assign_event_time(
            spark, write_tables(tmp_path, chat_messages=rows)
        )
    assert "skipped 2 messages" in caplog.text
    assert sorted(
        result_df.select(unix_millis("event_time"), "event_date").collect()
    ) == [
        (0, datetime.date(1970, 1, 1)),
        (T0 - 1, datetime.date(2023, 12, 31)),
        (END_OF_YEAR_9999_MS, datetime.date(9999, 12, 31)),
    ]


def test_backfill_rerun_overwrites_table_and_logs(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    jobs.backfill_all_metrics(
        spark, write_tables(tmp_path / "a", chat_messages=CHAT), output_dir
    )
    jobs.backfill_all_metrics(
        spark, write_tables(tmp_path / "b", chat_messages=CHAT[:1]), output_dir
    )

    assert load(spark, f"{output_dir}/metrics").count() == 6 + 2 + 6
    sink = FileSink(f"{output_dir}/logs")
    assert [sink.read(spark, metric.topic).count() for metric in METRICS] == [6, 2, 6]


def test_group_changelog_writes_one_tap_line_per_record(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, chat_messages=[message(1, "ann", 0, ["a\nb", None, "a\nb"])]
    )
    records_df = jobs.group_trends_changelog(spark, data_dir, f"{tmp_path}/out")

    key = f"a\nb@{T0}->{T0 + 10_000}"
    assert row_multiset(records_df) == row_multiset(
        [(1, 0, key, "1"), (1, 2, key, "2")]
    )
    tap_df = read_lines(spark, f"{tmp_path}/out/tap")
    assert row_multiset(tap_df) == row_multiset(
        (rf"a\nb@{T0}->{T0 + 10_000}->{count}",) for count in (1, 2)
    )
