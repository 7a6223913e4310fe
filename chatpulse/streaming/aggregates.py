"""Streaming aggregations beyond the three core metrics. Each returns a stream for `Runtime` to run.

Each accepts a `grace_ms` after which late messages are dropped and state is evicted. By default
there is no lateness limit and state is kept indefinitely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
)

from chatpulse.functions.epoch import saturating_add, long_literal, ms_to_timestamp
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import filter_messages_with_sender
from chatpulse.operators.codec import MESSAGE_COLUMNS
from chatpulse.operators.messages import countable, count_message_mentions
from chatpulse.operators.windowed import WINDOW_BOUNDS, aggregate_windows, sum_windows


def volumes(
    messages: DataFrame, windows: Windows, grace_ms: int | None = None
) -> DataFrame:
    """Sum `messages`, `anonymous` messages, `mentions` and UTF-8 `content_bytes` per window."""
    measures = {
        "messages": lit(1),
        "anonymous": isnull("sender").cast("int"),
        "mentions": count_message_mentions(),
        "content_bytes": coalesce(octet_length("content"), lit(0)),
    }
    sums = {name: col(name) for name in measures}
    return sum_windows(messages.withColumns(measures), windows, sums, grace_ms=grace_ms)


def detect_floods(
    messages: DataFrame, windows: Windows, threshold: int, grace_ms: int | None = None
) -> DataFrame:
    """Return each sender and window whose message `count` is at least `threshold`.

    Nearly all state belongs to senders who never flood. To keep it small, each state row holds the
    counts for a bucket of consecutive windows, so a message updates at most two rows. When one
    window changes, the other floods in its bucket are emitted again.
    """
    offsets = range(0, windows.size_ms, windows.slide_ms)
    buckets = Windows(offsets[-1] + windows.size_ms, len(offsets) * windows.slide_ms)
    offset_in_bucket = col("timestamp_ms") - col("window_start_ms")
    in_window = [
        offset_in_bucket.between(offset, offset + windows.size_ms - 1)
        for offset in offsets
    ]
    counts = array(*map(count_if, in_window))
    start = col("window_start_ms") + col("place") * long_literal(windows.slide_ms)
    return (
        aggregate_windows(
            filter_messages_with_sender(messages),
            buckets,
            [counts.alias("counts")],
            ["sender"],
            grace_ms,
        )
        .select("*", posexplode("counts").alias("place", "count"))
        .filter(col("count") >= max(threshold, 1))
        .withColumns({"window_start_ms": start, "window_end_ms": windows.end(start)})
        .select("sender", *WINDOW_BOUNDS, "count")
    )


def deduplicate_resends(messages: DataFrame, grace_ms: int | None = None) -> DataFrame:
    """Deduplicate messages on all five fields and return the `timestamp_ms` of each distinct one.

    State is keyed by SHA-256 digest, so its size is independent of message length. This uses an
    aggregation because `dropDuplicates` would shuffle all copies of a message to one task. A digest
    is new if it has appeared only in the current batch.
    """
    message_json = to_json(struct(*MESSAGE_COLUMNS), {"ignoreNullFields": "false"})
    digests = countable(messages).select(
        unhex(sha2(message_json, 256)).alias("id"), "timestamp_ms"
    )
    if grace_ms is not None:
        # Add 1 ms because the initial watermark is the epoch and would drop a message at time 0.
        event_time = ms_to_timestamp(saturating_add("timestamp_ms", 1))
        digests = digests.withColumn("seen_by", event_time)
        digests = digests.withWatermark("seen_by", f"{grace_ms} milliseconds")
    return (
        digests.withColumn("batch_time", current_timestamp())
        .groupBy(*digests.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("timestamp_ms")
    )
