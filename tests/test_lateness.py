"""Tests for late-data analysis that replays messages in arrival order."""

from collections import Counter

import pytest

from chatpulse.definitions import MESSAGE_RATE
from chatpulse.functions.windows import Windows
from chatpulse.operators import lateness
from tests import brute_force, odd_tables
from tests.support import row_multiset, counts_by_second, make_df, message


def make_arrivals_df(spark, *event_times):
    return make_df(
        spark, [message(seq, "ann", time) for seq, time in enumerate(event_times)]
    )


def test_late_message_is_counted_only_in_open_windows(spark):
    messages_df = make_arrivals_df(spark, 100_000, 65_000, 5_000)
    counts_df = lateness.replay_counts(messages_df, MESSAGE_RATE.windows, grace_ms=0)
    accepted = counts_by_second(counts_df.filter("count > 0"))
    assert accepted == {50: 2, 60: 2, 70: 1, 80: 1, 90: 1, 100: 1}

    late_df = lateness.find_late_messages(messages_df, MESSAGE_RATE.windows, grace_ms=0)
    missed_windows_df = late_df.select("seq", "lag_ms", "windows_missed")
    assert row_multiset(missed_windows_df) == row_multiset(
        [(1, 35_000, 4), (2, 95_000, 6)]
    )


@pytest.mark.parametrize(
    ("size", "slide", "grace", "max_broadcast_windows"),
    [
        (60_000, 10_000, 0, 0),
        (60_000, 10_000, 12_345, 10**6),
        (50_000, 20_000, 1, 0),
        (700, 900, 0, 10**6),
    ],
)
def test_replay_counts_match_brute_force(
    spark, size, slide, grace, max_broadcast_windows
):
    rows, stream_time, accepted, total = (
        odd_tables.messages(500, seed=6),
        0,
        Counter(),
        Counter(),
    )
    for row in rows:
        stream_time = max(stream_time, row.timestamp_ms)
        window_starts = brute_force.window_starts(row.timestamp_ms, size, slide)
        total.update(window_starts)
        accepted.update(
            start for start in window_starts if start + size > stream_time - grace
        )

    counts_df = lateness.replay_counts(
        make_df(spark, rows),
        Windows(size, slide),
        grace,
        max_broadcast_windows=max_broadcast_windows,
    )
    assert row_multiset(counts_df) == row_multiset(
        (s, s + size, accepted[s], n - accepted[s]) for s, n in total.items()
    )


def test_stream_time_jump_counts_messages_until_next_advance(spark):
    messages_df = make_arrivals_df(
        spark, 0, 60_000, 120_001, 5, 120_001, 120_002, 900_000
    )
    jumps_df = lateness.find_stream_time_jumps(messages_df, 60_000).select(
        "seq", "jump_ms", "held_for"
    )
    assert row_multiset(jumps_df) == row_multiset([(2, 60_001, 2), (6, 779_998, 0)])
