"""Generators for small random tables with many edge cases. All data is synthetic."""

import random
from pathlib import Path

from chatpulse.definitions import METRICS
from chatpulse.functions.epoch import DAY_MS, HOUR_MS
from tests.support import (
    T0,
    Message,
    ms_to_datetime,
    encode_payload,
    record,
    write_tables,
)

SENDERS = ["bot"] * 5 + [
    None,
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "null",
    "\u00e9",
    "e\u0301",
]
GROUPS = [
    None,
    "",
    "news",
    "News",
    "a@1->2",
    "x\ny",
    "message",
    "user",
    "\uff5e",
    "\U0001f642",
]
TEXTS = [
    None,
    "",
    "hi",
    "hi",
    'a "quote" \\ /',
    "\x00\x1f\x7f\b\t\r\n\u2028",
    "\U0001f680",
]

# Deliberately malformed or unusual payloads.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b'{"sender":"ann","timestamp":17',
    b'{"sender":"\xff"}',
    b'{"timestamp":5} trailing',
    b'{"timestamp":5,"extra":1}',
    b'{"timestamp":5,"topics":"news"}',
    b'{"timestamp":"25000","sender":7,"topics":[true,null]}',
    b'{"timestamp":9999.9,"content":false}',
    b'{"timestamp":-4}',
    b'{"timestamp":1,"timestamp":null}',
]

_STEPS_MS = [0, 0, 1, 999, 2_500, 2_501, 5_000, 10_000, 10_000, 30_000, 30_001]
_DELAYS_MS = [
    2_500,
    2_501,
    30_000,
    30_001,
    45_000,
    60_000,
    60_001,
    89_999,
    90_001,
    DAY_MS,
]


def messages(count: int, seed: int) -> list[Message]:
    """Generate a few days of messages in arrival order; `seq` spans most of the bigint range."""
    rng, rows = random.Random(seed), []
    seq, now_ms = -(2**61), T0 - 200_000
    for _ in range(count):
        seq += rng.choices([2, 2**20, 2**43, 2**55], [60, 30, 8, 2])[0]
        now_ms += rng.choice(_STEPS_MS)
        if rng.random() < 0.012:
            now_ms += (
                rng.choice([HOUR_MS - now_ms % HOUR_MS, DAY_MS - now_ms % DAY_MS])
                - 20_000
            )
        outlier_ms = rng.choice([-1, 0, 0, 25_000, 59_999, now_ms + 61_000])
        timestamp_ms = rng.choices(
            [now_ms, now_ms - rng.choice(_DELAYS_MS), outlier_ms], [70, 25, 5]
        )[0]
        groups = GROUPS + [f"room{now_ms // HOUR_MS}"] * 5
        topics = rng.choices(groups, k=rng.choice([0, 1, 1, 3]))
        row = Message(
            seq,
            rng.choice(SENDERS),
            rng.choice(TEXTS),
            timestamp_ms,
            topics if rng.random() < 0.95 else None,
            rng.choice(GROUPS),
        )
        is_resend = rows and rng.random() < 0.05
        rows.append(rng.choice(rows[-20:])._replace(seq=seq) if is_resend else row)
    return rows


def records(count: int, seed: int) -> list[tuple]:
    """Generate raw records in log order. Partition 7 contains only valid records."""
    rng, rows = random.Random(seed), []
    for index, row in enumerate(messages(count, seed)):
        partition = rng.choice([0, 0, 1, 7])
        is_edge_case = partition != 7 and rng.random() < 0.1
        payload = (
            rng.choice(EDGE_CASE_PAYLOADS) if is_edge_case else encode_payload(row)
        )
        offset = partition * 2**32 + 3 * index
        rows.append(record(offset, payload, partition, T0 + 20_000 * index))
    return rows


def updates(count: int, seed: int) -> list[tuple]:
    """Generate published metric updates with gaps, regressions, duplicates and malformed rows."""
    rng, rows, seq = random.Random(seed), [], -(2**50)
    keys = [f"{group}@{T0}->{T0 + 10_000}" for group in GROUPS[1:]]
    keys += [
        None,
        "ping",
        "a@1",
        "a@-1->2",
        "a@1->2\n",
        "a@01->2",
        "a@1->2",
        f"a@1->{'9' * 19}",
    ]
    values = [
        "1",
        "2",
        "2",
        "3",
        "007",
        "0",
        "9" * 18,
        "9" * 19,
        "",
        None,
        "-1",
        "4\n",
        "\u0663",
    ]
    for index in range(count):
        seq += rng.choice([1, 1, 2**21, 2**43])
        topic = rng.choice(METRICS[:2]).topic
        row = (
            seq,
            topic,
            ms_to_datetime(T0 + 70 * index),
            rng.choice(keys),
            rng.choice(values),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def write_all(data_dir: Path, seed: int = 1) -> str:
    """Generate and write all input tables with their rows in random order."""
    rng = random.Random(seed)
    all_messages = messages(700, seed)
    unarchived = rng.sample(all_messages, 90)
    archived = [row for row in all_messages if row not in unarchived]
    overlapping = [row._replace(content=None) for row in rng.sample(archived, 30)]
    raw_records = records(400, seed + 1)
    jobs = [metric.topic for metric in METRICS] + ["another-job"]
    commits = [
        (index, rng.choice(jobs), row[0], row[1] + rng.choice([0, 1, 5_000]), row[2])
        for index, row in enumerate(rng.sample(raw_records, 14))
    ]
    tables = {
        "chat_messages": archived,
        "chat_backfill": unarchived + unarchived[:10] + overlapping,
        "chat_records": raw_records,
        "metric_updates": updates(400, seed),
        "offset_commits": commits,
        "audit_messages": all_messages,
        "audit_updates": updates(400, seed + 1),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return write_tables(data_dir, **shuffled)
