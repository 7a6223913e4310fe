"""Traffic reports: dashboard metrics, long-term rollups, gap-filled rates and spike detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    lag,
    lit,
    sequence,
    sqrt,
    struct,
)

from chatpulse.definitions import MESSAGE_RATE
from chatpulse.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    saturating_add,
    long_literal,
)
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import burst_starts
from chatpulse.operators.groups import count_mentions_by_window
from chatpulse.operators.messages import countable, count_message_mentions
from chatpulse.operators.metrics import active_users
from chatpulse.operators.windowed import WINDOW_BOUNDS, aggregate_windows, sum_windows
from chatpulse.sources.workspace import materialize

GRAINS_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


def compute_dashboard_metrics(
    messages: DataFrame, windows: Windows = MESSAGE_RATE.windows
) -> DataFrame:
    """Compute `messages`, `active_users`, `mentions` and the most mentioned group per window."""
    message_counts = sum_windows(messages, windows, {"messages": lit(1)})
    user_counts = active_users(messages, windows).select(
        "window_start_ms", col("count").alias("active_users")
    )
    mentions_by_window = count_mentions_by_window(messages, windows).groupBy(
        "window_start_ms"
    )
    mention_stats = mentions_by_window.agg(
        F.sum("count").alias("mentions"),
        F.min(struct(-col("count"), "group_name"))["group_name"].alias("top_group"),
        F.max("count").alias("top_mentions"),
    )
    return (
        message_counts.join(user_counts, "window_start_ms", "left")
        .join(mention_stats, "window_start_ms", "left")
        .fillna(0, ["active_users", "mentions", "top_mentions"])
    )


def compute_rollups(messages: DataFrame) -> DataFrame:
    """Count messages, burst starts, distinct senders and mentions per UTC minute, hour and day."""
    period_key = ["grain", "period_start_ms"]
    periods = inline(
        array(*(_build_period_struct(grain, ms) for grain, ms in GRAINS_MS.items()))
    )
    volumes = (
        countable(messages)
        .withColumn("mentions", count_message_mentions())
        .select("sender", "mentions", periods)
        .groupBy(*period_key)
        .agg(
            F.count("*").alias("messages"),
            count_distinct("sender").alias("senders"),
            F.sum("mentions").alias("mentions"),
        )
    )
    starts = burst_starts(messages).select("starts", periods).groupBy(*period_key)
    return (
        volumes.join(
            starts.agg(F.sum("starts").alias("burst_starts")), period_key, "left"
        )
        .fillna(0, "burst_starts")
        .select(*period_key, "messages", "burst_starts", "senders", "mentions")
    )


def _build_period_struct(grain: str, length_ms: int) -> Column:
    start = floor_to("timestamp_ms", length_ms)
    return struct(lit(grain).alias("grain"), start.alias("period_start_ms"))


def compute_gap_filled_rate(
    messages: DataFrame, windows: Windows = MESSAGE_RATE.windows
) -> DataFrame:
    """Return the `count` of every window starting on a UTC day with messages, filling gaps with 0.

    `idle_ms` is the time since the most recent message, measured at the end of the window.
    """
    if DAY_MS % windows.slide_ms or windows.slide_ms > windows.size_ms:
        raise ValueError(
            f"windows must leave no gaps and fit evenly into a day, got {windows}"
        )
    panes = materialize(
        countable(messages)
        .groupBy(windows.pane("timestamp_ms").alias("pane"))
        .agg(F.count("*").alias("count"), F.max("timestamp_ms").alias("timestamp_ms"))
    )
    non_empty_windows = aggregate_windows(
        panes,
        windows,
        [F.sum("count").alias("count"), F.max("timestamp_ms").alias("last_ms")],
    )
    panes_by_day = panes.groupBy(floor_to("timestamp_ms", DAY_MS).alias("day_ms"))
    starts = sequence(
        "day_ms", saturating_add("day_ms", DAY_MS - 1), long_literal(windows.slide_ms)
    )
    # The only unpartitioned window sorts just one row per calendar day.
    time_spine = (
        panes_by_day.agg(F.max("timestamp_ms").alias("last_ms"))
        .select(
            "day_ms",
            lag("last_ms").over(Window.orderBy("day_ms")).alias("before_day_ms"),
        )
        .withColumn("window_start_ms", explode(starts))
    )
    day_window = Window.partitionBy("day_ms").orderBy("window_start_ms")
    last_seen_ms = coalesce(F.max("last_ms").over(day_window), "before_day_ms")
    return (
        time_spine.join(non_empty_windows, "window_start_ms", "left")
        .withColumn("window_end_ms", windows.end("window_start_ms"))
        .fillna(0, "count")
        .select(
            *WINDOW_BOUNDS,
            "count",
            (col("window_end_ms") - last_seen_ms).alias("idle_ms"),
        )
    )


def detect_spikes(
    messages: DataFrame, baseline_minutes: int, z_threshold: int
) -> DataFrame:
    """Find minutes whose count is over `z_threshold` standard deviations above the baseline mean.

    The baseline is the preceding `baseline_minutes`, with empty minutes counted as 0. The
    comparison uses exact integer arithmetic. Minutes are partitioned by day, and the end of each
    day is replicated into the next day's partition to complete its baseline.
    """
    lookback_ms = baseline_minutes * MINUTE_MS
    n = baseline_minutes
    if not 0 < lookback_ms <= DAY_MS:
        raise ValueError(
            f"the baseline must be between a minute and a day, got {n} minutes"
        )
    minute = col("minute_start_ms")
    count = col("count").cast("decimal(14, 0)")
    days = array(
        floor_to(minute, DAY_MS), floor_to(saturating_add(minute, lookback_ms), DAY_MS)
    )
    baseline = (
        Window.partitionBy("day_ms").orderBy(minute).rangeBetween(-lookback_ms, -1)
    )

    # Both are scaled to avoid division: the deviation by n, the variance by n squared.
    deviation = n * count - col("total")
    variance = n * col("squares") - col("total") * col("total")
    return (
        countable(messages)
        .groupBy(floor_to("timestamp_ms", MINUTE_MS).alias("minute_start_ms"))
        .count()
        .withColumn("day_ms", explode(array_distinct(days)))
        .withColumns(
            {
                "total": F.sum(count).over(baseline),
                "squares": F.sum(count * count).over(baseline),
            }
        )
        .filter(minute >= col("day_ms"))
        .filter((deviation > 0) & (deviation * deviation > z_threshold**2 * variance))
        .select(
            minute,
            "count",
            (col("total").cast("double") / n).alias("baseline_mean"),
            (sqrt(variance) / n).alias("baseline_stddev"),
        )
    )
