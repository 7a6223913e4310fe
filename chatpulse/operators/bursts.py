"""Sessionize each sender's messages into bursts, split at event-time gaps above a threshold.

Data can be heavily skewed by sender, so a sender's messages are never sorted. Instead, time is
split into buckets (`cell`) no wider than the threshold. A sender's messages in a bucket belong to
one burst, so only the min and max timestamps are needed, which Spark aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    when,
)

from chatpulse.definitions import BURST_GAP_MS
from chatpulse.functions.epoch import DAY_MS, floor_to, floor_div
from chatpulse.operators.messages import countable, mentions


def filter_messages_with_sender(messages: DataFrame) -> DataFrame:
    """Return the countable messages with a non-null sender."""
    return countable(messages).filter(col("sender").isNotNull())


def is_burst_start(pause_ms: Column, gap_ms: Column | int = BURST_GAP_MS) -> Column:
    """Return whether a message starts a burst, given the time since the last one (null if none)."""
    return pause_ms.isNull() | (pause_ms > gap_ms)


def aggregate_bucket_boundaries(
    messages: DataFrame, bucket_ms: int, by: Sequence[str] = ()
) -> DataFrame:
    """Find each sender's timestamps on either side of a bucket boundary in a single aggregation.

    Returns one row per `by`, `sender` and `cell`, with the bucket's first timestamp (`first_ms`),
    the previous bucket's last (`previous_ms`), both nullable, and the bucket's `messages` count.
    Anonymous messages are unrelated to each other, so each of their timestamps gets its own bucket.
    """
    timestamp = col("timestamp_ms")
    is_anonymous = col("sender").isNull()
    bucket = when(is_anonymous, timestamp).otherwise(
        floor_div(timestamp, bucket_ms) + col("_ahead")
    )
    is_current_bucket = col("_ahead") == 0
    return (
        countable(messages)
        .withColumn(
            "_ahead", explode(when(is_anonymous, lit([0])).otherwise(lit([0, 1])))
        )
        .groupBy(*by, "sender", bucket.alias("cell"))
        .agg(
            F.min(when(is_current_bucket, timestamp)).alias("first_ms"),
            F.max(when(~is_current_bucket, timestamp)).alias("previous_ms"),
            count_if(is_current_bucket).alias("messages"),
        )
    )


def burst_starts(
    messages: DataFrame, gap_ms: int = BURST_GAP_MS, by: Sequence[str] = ()
) -> DataFrame:
    """Return burst starts (`sender`, `timestamp_ms`, `starts`), computed per `by` group.

    `starts` is 1 for named senders. Each anonymous message at a timestamp counts as its own start.
    """
    pause_ms = col("first_ms") - col("previous_ms")
    return (
        aggregate_bucket_boundaries(messages, _get_bucket_size_ms(gap_ms), by)
        .filter(col("first_ms").isNotNull() & is_burst_start(pause_ms, gap_ms))
        .select(
            *by,
            "sender",
            col("first_ms").alias("timestamp_ms"),
            when(col("sender").isNull(), col("messages")).otherwise(1).alias("starts"),
        )
    )


def build_partial_bursts(messages: DataFrame, gap_ms: int = BURST_GAP_MS) -> DataFrame:
    """Return a partial burst (`start_ms`, `end_ms`, `messages`) per named `sender` and `cell`."""
    return (
        filter_messages_with_sender(messages)
        .groupBy("sender", _cell(gap_ms))
        .agg(*_build_burst_aggregates())
    )


def assign_burst_starts(
    partial_bursts: DataFrame, gap_ms: int = BURST_GAP_MS
) -> DataFrame:
    """Add `burst_start_ms` and the preceding `pause_ms` to partial bursts, which may overlap.

    This sorts each sender's partial bursts. Their number is bounded by the time range rather than
    message volume: at most 2,880 per day for the default gap.
    """
    sender_window = Window.partitionBy("sender").orderBy("start_ms", "end_ms")
    previous_end = F.max("end_ms").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_burst_start = when(is_burst_start(col("pause_ms"), gap_ms), col("start_ms"))
    return partial_bursts.withColumn(
        "pause_ms", col("start_ms") - previous_end
    ).withColumn("burst_start_ms", F.max(new_burst_start).over(sender_window))


def aggregate_sender_bursts(
    messages: DataFrame, gap_ms: int = BURST_GAP_MS
) -> DataFrame:
    """Summarize named senders' bursts: time range, size, distinct group count and preceding gap."""
    burst_window = Window.partitionBy("sender", "burst_start_ms")
    preceding_pause = when(col("start_ms") == col("burst_start_ms"), col("pause_ms"))
    bucket_bursts = assign_burst_starts(
        build_partial_bursts(messages, gap_ms), gap_ms
    ).select(
        "cell",
        "sender",
        col("burst_start_ms").alias("start_ms"),
        F.max("end_ms").over(burst_window).alias("end_ms"),
        F.sum("messages").over(burst_window).alias("messages"),
        F.max(preceding_pause).over(burst_window).alias("pause_ms"),
    )
    bucket_groups = mentions(filter_messages_with_sender(messages)).select(
        _cell(gap_ms), "sender", "group_name"
    )
    return (
        bucket_bursts.join(
            bucket_groups.distinct().hint("merge"), ["cell", "sender"], "left"
        )
        .groupBy("sender", "start_ms", "end_ms", "messages", "pause_ms")
        .agg(count_distinct("group_name").alias("group_count"))
        .select("sender", "start_ms", "end_ms", "messages", "group_count", "pause_ms")
    )


def sweep_dedup_horizons(messages: DataFrame, horizons_ms: Sequence[int]) -> DataFrame:
    """Count burst starts (`kept`) and other messages (`dropped`) per dedup horizon and UTC day.

    The gap before each bucket is computed once, using buckets sized for the shortest horizon, and
    then compared with each horizon's gap threshold.
    """
    gap_ms = floor_div("horizon_ms", 2)
    kept_count = (
        when(col("sender").isNull(), col("messages"))
        .when(is_burst_start(col("pause_ms"), gap_ms), 1)
        .otherwise(0)
    )
    return (
        _compute_bucket_gaps(messages, min(horizons_ms) // 2, max(horizons_ms) // 2)
        .withColumn(
            "horizon_ms", explode(lit(sorted(set(horizons_ms))).cast("array<bigint>"))
        )
        .groupBy("horizon_ms", "day_start_ms")
        .agg(
            F.sum(kept_count).alias("kept"),
            F.sum(col("messages") - kept_count).alias("dropped"),
        )
    )


def _compute_bucket_gaps(
    messages: DataFrame, min_gap_ms: int, max_gap_ms: int
) -> DataFrame:
    """Compute the preceding gap per sender, day and bucket; null only if it exceeds `max_gap_ms`.

    Buckets are sorted within time partitions several gaps wide. Rows near the end of a partition
    are replicated into the next one.
    """
    day = floor_to("timestamp_ms", DAY_MS).alias("day_start_ms")
    buckets = countable(messages).groupBy("sender", day, _cell(min_gap_ms))
    overlap_ms = max_gap_ms + _get_bucket_size_ms(min_gap_ms)
    partition_ms = 16 * overlap_ms
    in_overlap = pmod("start_ms", partition_ms) >= partition_ms - overlap_ms
    window = Window.partitionBy(
        "sender", floor_div("start_ms", partition_ms) + col("_ahead")
    )
    return (
        buckets.agg(*_build_burst_aggregates())
        .withColumn(
            "_ahead", explode(when(in_overlap, lit([0, 1])).otherwise(lit([0])))
        )
        .withColumn(
            "pause_ms", col("start_ms") - lag("end_ms").over(window.orderBy("start_ms"))
        )
        .filter(col("_ahead") == 0)
    )


def _get_bucket_size_ms(gap_ms: int) -> int:
    if gap_ms < 0:
        raise ValueError(f"the gap must not be negative, got {gap_ms} ms")
    return max(gap_ms, 1)


def _cell(gap_ms: int) -> Column:
    return floor_div("timestamp_ms", _get_bucket_size_ms(gap_ms)).alias("cell")


def _build_burst_aggregates() -> list[Column]:
    return [
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        count("*").alias("messages"),
    ]
