"""Brute-force reference implementations used to verify the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

FIELDS = ("sender", "content", "timestamp", "topics", "topic")


def window_starts(timestamp, size=60_000, slide=10_000):
    latest_start = timestamp // slide * slide
    return list(range(latest_start, max(timestamp - size, -1), -slide))


def window_counts(timestamps, size=60_000, slide=10_000) -> Counter:
    return Counter(
        start for ts in timestamps for start in window_starts(ts, size, slide)
    )


def dedup_verdicts(
    messages, horizon=60_000, retention=None, identity=lambda row: row.sender
) -> dict:
    """Return the deduplication status of each `seq`, processing messages sequentially."""
    lookback = horizon // 2
    lookahead = horizon - horizon // 2
    seen = defaultdict(list)
    stream_time = 0
    statuses = {}
    for row in sorted(messages, key=lambda row: row.seq):
        timestamp, key = row.timestamp_ms, identity(row)
        if timestamp < 0:
            continue
        stream_time = max(stream_time, timestamp)
        matches = [
            ts
            for ts in seen[key]
            if timestamp - lookback <= ts <= timestamp + lookahead
        ]
        if key is None or not matches:
            statuses[row.seq] = "first"
        elif retention is None or max(matches) >= stream_time - retention:
            statuses[row.seq] = "repeat"
        else:
            statuses[row.seq] = "expired"
        seen[key].append(timestamp)
    return statuses


def survivors(messages, **dedup_options) -> list:
    statuses = dedup_verdicts(messages, **dedup_options)
    return [row for row in messages if statuses.get(row.seq, "repeat") != "repeat"]


class _Number(str):
    """A JSON number preserved as its original text."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def decode(payload) -> tuple:
    """Decode a payload into its error code (None if valid) and the five message fields."""

    def error_result(error):
        return (error, None, None, None, None, None)

    def to_string(value):
        if isinstance(value, list | dict):
            raise TypeError
        return json.dumps(value) if isinstance(value, bool) else value and str(value)

    if not payload:
        return error_result("empty")
    try:
        fields = json.loads(
            payload.decode(),
            parse_int=_Number,
            parse_float=_Number,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return error_result("malformed")
    if not isinstance(fields, dict):
        return error_result("malformed")
    if fields.keys() - FIELDS:
        return error_result("unknown_field")

    sender, content, timestamp, topics, topic = (fields.get(name) for name in FIELDS)
    is_integer_string = isinstance(timestamp, str) and re.fullmatch(
        "-?[0-9]+", timestamp
    )
    if not (timestamp is None or isinstance(timestamp, _Number) or is_integer_string):
        return error_result("wrong_type")
    number = Decimal(timestamp or 0)
    if not -(2**63) - 1 < number < 2**63 or not isinstance(topics, list | None):
        return error_result("wrong_type")
    try:
        groups = topics and [to_string(element) for element in topics]
        return (
            None,
            to_string(sender),
            to_string(content),
            int(number),
            groups,
            to_string(topic),
        )
    except TypeError:
        return error_result("wrong_type")
