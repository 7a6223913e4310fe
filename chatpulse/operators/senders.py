"""Sender reports: distinct counts, peak concurrency, retention and activity profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from chatpulse.definitions import BURST_GAP_MS
from chatpulse.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    floor_to,
    saturating_add,
    floor_div,
)
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import (
    aggregate_bucket_boundaries,
    filter_messages_with_sender,
    is_burst_start,
)
from chatpulse.operators.messages import mentions


def distinct_senders(messages: DataFrame, windows: Windows) -> DataFrame:
    """Compute exact counts of distinct `senders` and of `anonymous` messages per window.

    Time buckets are as long as a window, so each window contains exactly one bucket boundary. A
    sender is in the window if their nearest message on either side of that boundary is. Senders
    are therefore shuffled once per boundary instead of once per window.
    """
    size_ms = windows.size_ms
    start = col("window_start_ms")
    is_anonymous = isnull("sender")
    boundary_ms = coalesce(
        floor_to("first_ms", size_ms),
        saturating_add(floor_to("previous_ms", size_ms), size_ms),
    )
    anchor_ms = when(is_anonymous, col("first_ms")).otherwise(boundary_ms)
    return (
        aggregate_bucket_boundaries(messages, size_ms)
        .withColumn("window_start_ms", explode(windows.starts(anchor_ms)))
        .filter((col("previous_ms") >= start) | (col("first_ms") - start < size_ms))
        .groupBy(start, windows.end(start).alias("window_end_ms"))
        .agg(
            count("sender").alias("senders"),
            F.sum(when(is_anonymous, col("messages")).otherwise(0)).alias("anonymous"),
        )
    )


def compute_hourly_peak_concurrency(messages: DataFrame, presence_ms: int) -> DataFrame:
    """Compute `peak` concurrent senders per UTC hour and when it was first reached (`peak_at_ms`).

    A sender is present for `presence_ms` after each message. Within a bucket of that length, they
    are present until their last message from the previous bucket expires, and again from their
    first message onward. Each bucket can thus be scanned independently, with no global running sum.
    """
    if presence_ms < 1 or HOUR_MS % presence_ms:
        raise ValueError(f"the presence time must divide an hour, got {presence_ms} ms")

    def build_delta(condition: Column, at_ms: Column, change: int) -> Column:
        return struct(
            when(condition, at_ms).alias("at_ms"), lit(change).alias("change")
        )

    expiry_ms = saturating_add("previous_ms", presence_ms)
    has_gap = coalesce(expiry_ms < col("first_ms"), lit(True))
    has_previous = col("previous_ms").isNotNull()
    deltas = array(
        build_delta(has_previous, floor_to(expiry_ms, presence_ms), +1),
        build_delta(has_previous & has_gap, expiry_ms, -1),
        build_delta(has_gap, col("first_ms"), +1),
    )
    bucket_window = Window.partitionBy(floor_to("at_ms", presence_ms)).orderBy("at_ms")
    return (
        aggregate_bucket_boundaries(filter_messages_with_sender(messages), presence_ms)
        .select(inline(deltas))
        .filter(col("at_ms").isNotNull())
        .groupBy("at_ms")
        .agg(F.sum("change").alias("change"))
        .withColumn("present", F.sum("change").over(bucket_window))
        .filter(col("present") > 0)
        .groupBy(floor_to("at_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(
            F.max("present").alias("peak"),
            min_by("at_ms", struct(-col("present"), "at_ms")).alias("peak_at_ms"),
        )
    )


def retention(messages: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of senders first seen on the same UTC day."""
    day = floor_to("timestamp_ms", DAY_MS)
    days_since = floor_div(col("day_ms") - col("cohort_day_ms"), DAY_MS)
    return (
        filter_messages_with_sender(messages)
        .select("sender", day.alias("day_ms"))
        .distinct()
        .withColumn("cohort_day_ms", F.min("day_ms").over(Window.partitionBy("sender")))
        .groupBy("cohort_day_ms", days_since.alias("days_since"))
        .agg(count("*").alias("senders"))
        .withColumn(
            "cohort_size", F.max("senders").over(Window.partitionBy("cohort_day_ms"))
        )
        .withColumn("retention", col("senders") / col("cohort_size"))
    )


def build_activity_profiles(messages: DataFrame) -> DataFrame:
    """Count `messages`, `bursts`, `active_days` (UTC) and distinct groups per non-null sender."""
    activity = (
        aggregate_bucket_boundaries(filter_messages_with_sender(messages), BURST_GAP_MS)
        .filter(col("first_ms").isNotNull())
        .groupBy("sender")
        .agg(
            F.sum("messages").alias("messages"),
            count_if(is_burst_start(col("first_ms") - col("previous_ms"))).alias(
                "bursts"
            ),
            count_distinct(floor_to("first_ms", DAY_MS)).alias("active_days"),
        )
    )
    mentions_by_sender = mentions(filter_messages_with_sender(messages)).groupBy(
        "sender"
    )
    group_counts = mentions_by_sender.agg(
        count_distinct("group_name").alias("group_count")
    )
    return activity.join(group_counts, "sender", "left").fillna(0, "group_count")
