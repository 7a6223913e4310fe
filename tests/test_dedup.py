"""Test time-bounded deduplication on worked examples and against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import concat

from chatpulse.operators.bursts import burst_starts
from chatpulse.operators.dedup import Deduplicator
from tests import brute_force
from tests.support import T0, row_multiset, column, make_df, message


def make_single_sender_df(spark, *elapsed_times_ms):
    return make_df(
        spark,
        [
            message(seq, "ann", elapsed_ms)
            for seq, elapsed_ms in enumerate(elapsed_times_ms)
        ],
    )


def generate_out_of_order_messages(seed, scale_ms, count=1_500):
    """Generate messages skewed toward one of many senders, often late by up to `2 * scale_ms`."""
    rng = random.Random(seed)
    elapsed_ms = -T0 - 2
    rows = []
    for seq in range(count):
        elapsed_ms += (
            rng.randint(0, scale_ms // 40 + 1) if rng.random() < 0.98 else scale_ms
        )
        sender = rng.choice(
            ["bot", "bot", None, f"s{rng.randrange(3)}", f"s{seq % 40}"]
        )
        delay_ms = rng.choice([0, rng.randint(0, 2 * scale_ms)])
        rows.append(
            message(
                seq * 2**17, sender, elapsed_ms - delay_ms, content=rng.choice("ab")
            )
        )
    return rows


def test_arrival_order_dedup_checks_both_directions_and_tracks_dropped_duplicates(
    spark,
):
    messages_df = make_single_sender_df(
        spark, 100_000, 80_000, 50_000, 19_999, 110_000, 10_000
    )
    assert column(Deduplicator().drop_repeats(messages_df), "seq") == [0, 3]
    assert column(Deduplicator().drop_repeats_in_time_order(messages_df), "seq") == [
        2,
        5,
    ]


def test_default_dedup_boundary_is_inclusive_at_30000_ms(spark):
    messages_df = make_single_sender_df(spark, 0, 30_000, 60_000, 90_001)
    assert column(Deduplicator().drop_repeats(messages_df), "seq") == [0, 3]
    assert column(Deduplicator().drop_repeats_in_time_order(messages_df), "seq") == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    ("horizon_ms", "times", "kept"),
    [(1, [10, 10, 11], [0, 2]), (5, [10, 13], [0, 1]), (5, [13, 10], [0])],
)
def test_odd_length_horizon_has_longer_lookahead_than_lookback(
    spark, horizon_ms, times, kept
):
    deduplicator = Deduplicator(horizon_ms=horizon_ms)
    assert (
        column(deduplicator.drop_repeats(make_single_sender_df(spark, *times)), "seq")
        == kept
    )


def test_rejects_horizon_below_one_millisecond():
    with pytest.raises(ValueError, match="at least 1 ms"):
        Deduplicator(horizon_ms=0)


def test_dedup_state_expires_just_after_retention_period(spark):
    rows = [
        message(0, "ann", 0),
        message(1, None, 60_000),
        message(2, "ann", -10_000),
        message(3, None, 60_001),
        message(4, "ann", 10_000),
    ]
    verdict_rows = (
        Deduplicator().with_verdicts(make_df(spark, rows)).orderBy("seq").collect()
    )
    assert [row.verdict for row in verdict_rows] == [
        "first",
        "first",
        "repeat",
        "first",
        "expired",
    ]


@pytest.mark.parametrize(
    ("horizon_ms", "retention_ms"),
    [(1, 1), (5, 5), (101, 30), (5_001, 0), (60_000, 60_000)],
)
def test_verdicts_match_brute_force(spark, horizon_ms, retention_ms):
    rows = generate_out_of_order_messages(horizon_ms, horizon_ms)
    deduplicator = Deduplicator(horizon_ms=horizon_ms)
    messages_df = make_df(spark, rows)
    expected = brute_force.dedup_verdicts(rows, horizon_ms, retention_ms)
    assert set(expected.values()) == {"first", "repeat", "expired"}

    verdicts_df = deduplicator.with_verdicts(messages_df, retention_ms)
    assert dict(verdicts_df.select("seq", "verdict").collect()) == expected
    duplicate_flags = dict(
        deduplicator.mark_repeats(messages_df).select("seq", "is_repeat").collect()
    )
    assert duplicate_flags == {
        seq: verdict != "first" for seq, verdict in expected.items()
    }
    deduped_df = deduplicator.drop_recent_repeats(messages_df, retention_ms)
    assert row_multiset(deduped_df) == row_multiset(
        brute_force.survivors(rows, horizon=horizon_ms, retention=retention_ms)
    )


@pytest.mark.parametrize("horizon_ms", [1, 2, 7, 60_000])
def test_event_time_dedup_matches_arrival_order_dedup_of_sorted_input(
    spark, horizon_ms
):
    rows = generate_out_of_order_messages(7, horizon_ms)
    deduplicator = Deduplicator(horizon_ms=horizon_ms)
    sorted_rows = sorted(rows, key=lambda row: (row.timestamp_ms, row.seq))
    renumbered_rows = [row._replace(seq=index) for index, row in enumerate(sorted_rows)]
    expected = [
        sorted_rows[row.seq]
        for row in brute_force.survivors(renumbered_rows, horizon=horizon_ms)
    ]

    deduped_df = deduplicator.drop_repeats_in_time_order(make_df(spark, rows))
    assert (
        row_multiset(deduped_df)
        == row_multiset(expected)
        == row_multiset(deduplicator.drop_repeats_in_time_order(deduped_df))
    )
    actual_starts = burst_starts(make_df(spark, rows), deduplicator.back_ms).collect()
    expected_starts = row_multiset((row.sender, row.timestamp_ms) for row in expected)
    assert {row[:2]: row.starts for row in actual_starts} == expected_starts


def test_accepts_column_expression_as_dedup_key(spark):
    rows = generate_out_of_order_messages(11, 60_000, count=300)
    deduped_df = Deduplicator(concat("sender", "content")).drop_repeats(
        make_df(spark, rows)
    )
    expected = brute_force.survivors(rows, identity=lambda row: row.sender and row[1:3])
    assert row_multiset(deduped_df) == row_multiset(expected)
