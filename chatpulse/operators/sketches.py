"""Approximate aggregates using bounded-size sketches, which Spark builds per task and merges."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    sequence,
    unix_millis,
    when,
    xxhash64,
)

from chatpulse.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    floor_to,
    saturating_add,
    long_literal,
)
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import filter_messages_with_sender
from chatpulse.operators.messages import countable, mentions
from chatpulse.operators.windowed import aggregate_windows

# 2**13 registers: at most 8 KiB per sketch, and a standard error of about 1.15%.
_HLL_LOG_REGISTERS = 13
# The error of a frequent-items count is below 3.5 / 4096 (under 0.1%) of the total item count.
_MAX_TRACKED_ITEMS = 4096
# The rank error of a KLL sketch of this size is about 0.04%.
_KLL_SIZE = 8192


def estimate_distinct_senders(
    messages: DataFrame, windows: Windows, grace_ms: int | None = None
) -> DataFrame:
    """Estimate distinct `senders` per window. Supports batch and streaming input."""
    senders = hll_sketch_estimate(_build_sender_sketch()).alias("senders")
    return aggregate_windows(
        filter_messages_with_sender(messages), windows, [senders], grace_ms=grace_ms
    )


def build_daily_sender_sketches(messages: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of the senders who mention each `group_name`, per UTC day."""
    day = floor_to("timestamp_ms", DAY_MS).alias("day_start_ms")
    grouped_mentions = mentions(filter_messages_with_sender(messages)).groupBy(
        "group_name", day
    )
    return grouped_mentions.agg(_build_sender_sketch().alias("sketch"))


def estimate_daily_and_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct senders per group using only daily sketches."""
    week_days = sequence(
        "day_start_ms", saturating_add("day_start_ms", 6 * DAY_MS), long_literal(DAY_MS)
    )
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.select(
            "group_name", "sketch", posexplode(week_days).alias("age", "day_start_ms")
        )
        .groupBy("group_name", "day_start_ms")
        .agg(
            F.max(daily_estimate).alias("day_senders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_senders"),
        )
        .filter(col("day_senders").isNotNull())
        .withColumn("week_senders", greatest("day_senders", "week_senders"))
    )


def find_heavy_hitter_groups(messages: DataFrame, min_share: float) -> DataFrame:
    """Find groups whose estimated `mentions` reach `min_share` of `day_mentions`, per UTC day."""
    if not 4 / _MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(
            f"a share of {min_share} is outside what the summary can tell apart"
        )
    top_k = lit(int(2 / min_share))
    top_groups = call_function(
        "approx_top_k", "group_name", top_k, lit(_MAX_TRACKED_ITEMS)
    )
    return (
        mentions(messages)
        .groupBy(floor_to("timestamp_ms", DAY_MS).alias("day_start_ms"))
        .agg(top_groups.alias("groups"), count("*").alias("day_mentions"))
        .select(
            "day_start_ms",
            inline("groups").alias("group_name", "mentions"),
            "day_mentions",
        )
        .filter(col("mentions") >= min_share * col("day_mentions"))
    )


def estimate_hourly_delay_percentiles(
    messages: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate percentiles of the event-to-broker delay per UTC hour of `broker_time`.

    `quantiles` maps output column names to quantiles between 0 and 1. Each reported value is an
    observed delay, not an interpolation.
    """
    broker_ms = unix_millis("broker_time")
    delay_ms = broker_ms - col("timestamp_ms")
    percentiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        countable(messages)
        .groupBy(floor_to(broker_ms, HOUR_MS).alias("hour_start_ms"))
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint(delay_ms, _KLL_SIZE).alias("sketch"),
            F.max(delay_ms).alias("max_ms"),
        )
        .select("hour_start_ms", "records", *percentiles, "max_ms")
    )


def _build_sender_sketch() -> Column:
    # Hash first because the sketch ignores the empty string, which is a valid sender name.
    return hll_sketch_agg(xxhash64("sender"), _HLL_LOG_REGISTERS)
