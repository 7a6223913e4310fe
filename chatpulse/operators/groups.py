"""Chat group reports: top groups, trending groups, top senders and active users.

Ranking ties are broken by name, in ascending code point order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    posexplode,
)

from chatpulse.definitions import ACTIVE_USERS, BURST_GAP_MS, GROUP_TRENDS
from chatpulse.functions.epoch import DAY_MS, MINUTE_MS, floor_to, saturating_add
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import burst_starts
from chatpulse.operators.messages import mentions, get_distinct_groups
from chatpulse.operators.ranking import get_top_n_per_group
from chatpulse.operators.windowed import WINDOW_BOUNDS, count_sparse_keys, sum_windows


def count_mentions_by_window(
    messages: DataFrame, windows: Windows, grace_ms: int | None = None
) -> DataFrame:
    """Return the mention `count` per `group_name` and window."""
    return count_sparse_keys(mentions(messages), windows, ["group_name"], grace_ms)


def top_groups(
    messages: DataFrame, limit: int, windows: Windows = GROUP_TRENDS.windows
) -> DataFrame:
    """Return the most mentioned groups per window, along with the window's total mentions."""
    counts = count_mentions_by_window(messages, windows)
    totals = counts.groupBy("window_start_ms").agg(
        F.sum("count").alias("window_mentions")
    )
    return (
        get_top_n_per_group(
            counts, limit, ["window_start_ms"], [desc("count"), "group_name"]
        )
        .join(totals, "window_start_ms")
        .select(*WINDOW_BOUNDS, "rank", "group_name", "count", "window_mentions")
    )


def find_trending_groups(messages: DataFrame, limit: int) -> DataFrame:
    """Return each minute's groups with the largest gain in mentions over the previous minute."""
    minute = floor_to("timestamp_ms", MINUTE_MS)
    is_current = col("_ahead") == 0
    minutes = posexplode(array(minute, saturating_add(minute, MINUTE_MS)))
    gains = (
        mentions(messages)
        .select("group_name", minutes.alias("_ahead", "minute_start_ms"))
        .groupBy("minute_start_ms", "group_name")
        .agg(
            count_if(is_current).alias("count"),
            count_if(~is_current).alias("previous_count"),
        )
        .withColumn("gain", col("count") - col("previous_count"))
        .filter(col("gain") > 0)
    )
    ranked = get_top_n_per_group(
        gains, limit, ["minute_start_ms"], [desc("gain"), "group_name"]
    )
    return ranked.select(
        "minute_start_ms", "rank", "group_name", "count", "previous_count", "gain"
    )


def find_top_senders(messages: DataFrame, limit: int) -> DataFrame:
    """Return the top senders by mentions per group and UTC day, with their share of the total."""
    group_day_keys = ["group_name", "day_start_ms"]
    counts = (
        mentions(messages)
        .groupBy(
            "group_name",
            floor_to("timestamp_ms", DAY_MS).alias("day_start_ms"),
            "sender",
        )
        .agg(count("*").alias("mentions"))
    )
    totals = counts.groupBy(*group_day_keys).agg(F.sum("mentions").alias("total"))
    # Rank null senders last and filter them afterwards, so both join sides reuse one aggregation.
    ranked = get_top_n_per_group(
        counts, limit, group_day_keys, [isnull("sender"), desc("mentions"), "sender"]
    )
    share = col("mentions") / col("total")
    return (
        ranked.filter(col("sender").isNotNull())
        .join(totals, group_day_keys)
        .select(*group_day_keys, "rank", "sender", "mentions", share.alias("share"))
    )


def count_active_users_by_group(
    messages: DataFrame,
    windows: Windows = ACTIVE_USERS.windows,
    gap_ms: int = BURST_GAP_MS,
) -> DataFrame:
    """Count active users as one metric series per group, detecting bursts within each group."""
    posts = messages.withColumn("series", explode(get_distinct_groups()))
    starts = burst_starts(posts, gap_ms, by=["series"])
    return sum_windows(starts, windows, {"count": col("starts")}, by=["series"])
