"""The three chat metrics, as metric DataFrames and as serialized records for publishing."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
)

from chatpulse.definitions import (
    ACTIVE_USERS,
    BURST_GAP_MS,
    GROUP_TRENDS,
    MESSAGE_RATE,
    Metric,
)
from chatpulse.functions.metric_keys import (
    format_key,
    parse_key_end_ms,
    parse_key_series,
    parse_key_start_ms,
    format_log_line,
)
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import burst_starts
from chatpulse.operators.messages import countable, mentions
from chatpulse.operators.windowed import WINDOW_BOUNDS, sum_windows, windowed_count

METRIC_KEY = ("metric_topic", "series", *WINDOW_BOUNDS)
METRIC_SCHEMA = "metric_topic string, series string, window_start_ms bigint, window_end_ms bigint, count bigint"


def message_rate(
    messages: DataFrame,
    windows: Windows = MESSAGE_RATE.windows,
    grace_ms: int | None = None,
) -> DataFrame:
    """Count all messages per window. Supports batch and streaming input."""
    return windowed_count(messages, lit(MESSAGE_RATE.series), windows, grace_ms)


def group_trends(
    messages: DataFrame,
    windows: Windows = GROUP_TRENDS.windows,
    grace_ms: int | None = None,
) -> DataFrame:
    """Count each group's mentions per window. Supports batch and streaming input."""
    return windowed_count(mentions(messages), "group_name", windows, grace_ms)


def active_users(
    messages: DataFrame,
    windows: Windows = ACTIVE_USERS.windows,
    gap_ms: int = BURST_GAP_MS,
) -> DataFrame:
    """Count sender burst starts per window.

    This is not a distinct count: a sender who pauses for more than `gap_ms` counts again, one who
    never pauses counts only once, and every anonymous message counts.
    """
    starts = burst_starts(messages, gap_ms).withColumn(
        "series", lit(ACTIVE_USERS.series)
    )
    return sum_windows(starts, windows, {"count": col("starts")}, by=["series"])


def union_metrics(counts_by_metric: dict[Metric, DataFrame]) -> DataFrame:
    """Union several metric DataFrames, labelling each with its `metric_topic`."""
    labelled_dfs = [
        df.select(lit(metric.topic).alias("metric_topic"), "*")
        for metric, df in counts_by_metric.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def compute_additive_metrics(messages: DataFrame) -> DataFrame:
    """Compute message rate and group trends, whose counts are additive across message sets."""
    return union_metrics(
        {MESSAGE_RATE: message_rate(messages), GROUP_TRENDS: group_trends(messages)}
    )


def compute_all_metrics(messages: DataFrame) -> DataFrame:
    """Compute all three metrics for a batch of messages.

    The active users metric counts every anonymous message, so it equals the message rate when all
    senders are set to null. This lets both metrics share a single scan.
    """

    def build_metric_input(
        metric: Metric, sender: Column, timestamp_ms: Column
    ) -> Column:
        labels = lit(metric.topic).alias("metric_topic"), lit(metric.series).alias(
            "series"
        )
        return struct(
            *labels, sender.alias("sender"), timestamp_ms.alias("timestamp_ms")
        )

    windows = ACTIVE_USERS.windows
    label_cols = ["metric_topic", "series"]
    metric_inputs = array(
        build_metric_input(ACTIVE_USERS, col("sender"), col("timestamp_ms")),
        build_metric_input(MESSAGE_RATE, lit(None), windows.pane("timestamp_ms")),
    )
    starts = burst_starts(
        countable(messages).select(inline(metric_inputs)), by=label_cols
    )
    sliding_counts = sum_windows(starts, windows, {"count": col("starts")}, label_cols)
    return sliding_counts.unionByName(
        union_metrics({GROUP_TRENDS: group_trends(messages)})
    )


def build_additive_updates(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per `compute_additive_metrics` count that it increments.

    Each row includes the `METRIC_KEY` columns. Use this for input that is expensive to scan twice,
    and for streams, which allow only one aggregation.
    """

    def build_update(metric: Metric, series: Column, start: Column) -> Column:
        values = (lit(metric.topic), series, start, metric.windows.end(start))
        return struct(*(value.alias(name) for value, name in zip(values, METRIC_KEY)))

    rate_updates = transform(
        MESSAGE_RATE.windows.starts("timestamp_ms"),
        lambda start: build_update(MESSAGE_RATE, lit(MESSAGE_RATE.series), start),
    )
    group_updates = transform(
        coalesce("topics", array()),
        lambda group: build_update(
            GROUP_TRENDS, group, GROUP_TRENDS.windows.pane("timestamp_ms")
        ),
    )
    updates = countable(messages).select(
        "*", inline(concat(rate_updates, group_updates))
    )
    return updates.filter(col("series").isNotNull())


def to_records(counts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize metrics to `record_key` and `record_value` strings, after `passthrough_cols`."""
    return counts.select(
        *passthrough_cols,
        format_key("series", *WINDOW_BOUNDS).alias("record_key"),
        col("count").cast("string").alias("record_value"),
    )


def from_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse well-formed records into a metric DataFrame. Inverse of `to_records`."""
    return records.select(
        *passthrough_cols,
        parse_key_series("record_key").alias("series"),
        parse_key_start_ms("record_key").alias("window_start_ms"),
        parse_key_end_ms("record_key").alias("window_end_ms"),
        col("record_value").cast("bigint").alias("count"),
    )


def to_log_lines(records: DataFrame) -> DataFrame:
    """Format records as `key->value` log lines."""
    return records.select(format_log_line("record_key", "record_value").alias("line"))
