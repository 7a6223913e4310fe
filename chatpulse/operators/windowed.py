"""Aggregates over tumbling and sliding event-time windows, for batch and streaming input.

Events require a `timestamp_ms` column. Results contain the grouping columns, `window_start_ms`,
`window_end_ms` and the aggregates. Empty windows produce no rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, pmod, struct

from chatpulse.functions.epoch import (
    as_column,
    floor_to,
    saturating_add,
    ms_to_timestamp,
)
from chatpulse.functions.windows import Windows
from chatpulse.operators.messages import countable

WINDOW_BOUNDS = ("window_start_ms", "window_end_ms")

# Spark skips whole-stage code generation for very wide aggregations.
_MAX_WINDOWS_PER_ROW = 24


def explode_windows(events: DataFrame, windows: Windows) -> DataFrame:
    """Explode each event into one row per window containing it, adding the window bounds."""
    if windows.size_ms == windows.slide_ms:
        start = floor_to("timestamp_ms", windows.size_ms)
    else:
        start = explode(windows.starts("timestamp_ms"))
    df = countable(events).withColumn("window_start_ms", start)
    return df.withColumn("window_end_ms", windows.end("window_start_ms"))


def aggregate_windows(
    events: DataFrame,
    windows: Windows,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    grace_ms: int | None = None,
) -> DataFrame:
    """Compute `aggregates`, grouped by window and the `by` columns.

    For streaming input, `grace_ms` sets a watermark that closes a window and evicts its state once
    event time is that far past the window end. Without it, late events are never dropped.
    """
    df = explode_windows(events, windows)
    group_cols = [*by, *WINDOW_BOUNDS]
    if grace_ms is not None:
        if not events.isStreaming:
            raise ValueError(
                "a table has no late rows; replay its arrival order to apply a grace"
            )
        # The latest event's last window ends up to `size_ms` after it, so add that to the delay.
        delay = f"{windows.size_ms + grace_ms} milliseconds"
        df = df.withColumn("_end", ms_to_timestamp("window_end_ms")).withWatermark(
            "_end", delay
        )
        group_cols.append("_end")
    return df.groupBy(*group_cols).agg(*aggregates).drop("_end")


def sum_windows(
    events: DataFrame,
    windows: Windows,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    grace_ms: int | None = None,
) -> DataFrame:
    """Sum each measure, grouped by window and the `by` columns.

    Batch input is pre-aggregated per pane, so only partial sums are exploded into overlapping
    windows. Streams in update mode allow only one aggregation, so events are exploded directly.
    """
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    if windows.overlap and not events.isStreaming:
        pane = windows.pane("timestamp_ms").alias("timestamp_ms")
        events = countable(events).groupBy(*by, pane).agg(*sums)
        sums = [F.sum(name).alias(name) for name in measures]
    return aggregate_windows(events, windows, sums, by, grace_ms)


def count_sparse_keys(
    events: DataFrame, windows: Windows, by: Sequence[str], grace_ms: int | None = None
) -> DataFrame:
    """Count events by window and the `by` columns, optimized for keys with few events each.

    With sparse keys, pre-aggregating per pane barely reduces the row count, and `sum_windows`
    reshuffles each partial sum once per overlapping window. This instead splits time into buckets
    about one window long, and each shuffled row has one column per window starting in its bucket.
    """
    starts = range(0, windows.size_ms, windows.slide_ms)
    if events.isStreaming or not 1 < len(starts) <= _MAX_WINDOWS_PER_ROW:
        return sum_windows(events, windows, {"count": lit(1)}, by, grace_ms)

    # An event's windows start in either its own bucket or the previous one.
    bucket_ms = len(starts) * windows.slide_ms
    event_ms = col("timestamp_ms")
    shift = col("_back")
    replicated_events = (
        countable(events)
        .withColumn("_back", explode(lit([0, bucket_ms])))
        .withColumns(
            {
                "timestamp_ms": event_ms - shift,
                "_offset": pmod(event_ms, bucket_ms) + shift,
            }
        )
        .filter(col("_offset") < starts[-1] + windows.size_ms)
    )
    in_window = {
        f"_from_{start}": col("_offset")
        .between(start, start + windows.size_ms - 1)
        .cast("int")
        for start in starts
    }
    buckets = sum_windows(
        replicated_events, Windows.tumbling(bucket_ms), in_window, by, grace_ms
    )

    counts = [
        struct(
            saturating_add("window_start_ms", start).alias("start"),
            col(name).alias("count"),
        )
        for start, name in zip(starts, in_window)
    ]
    return (
        buckets.select(*by, inline(array(*counts)).alias("window_start_ms", "count"))
        .filter(col("count") > 0)
        .withColumn("window_end_ms", windows.end("window_start_ms"))
        .select(*by, *WINDOW_BOUNDS, "count")
    )


def windowed_count(
    events: DataFrame,
    series: Column | str,
    windows: Windows,
    grace_ms: int | None = None,
) -> DataFrame:
    """Count events per window and `series`, excluding events with a null series.

    Returns a metric DataFrame: `series`, `window_start_ms`, `window_end_ms` and `count`.
    """
    keyed = events.withColumn("series", as_column(series)).filter(
        col("series").isNotNull()
    )
    return sum_windows(keyed, windows, {"count": lit(1)}, ["series"], grace_ms)


def count_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return `old_count` and `new_count` for windows whose total `count` differs between inputs."""
    combined_df = old_df.select(
        *WINDOW_BOUNDS, col("count").alias("old"), lit(0).alias("new")
    ).union(new_df.select(*WINDOW_BOUNDS, lit(0), "count"))
    return (
        combined_df.groupBy(*WINDOW_BOUNDS)
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
        .filter(col("old_count") != col("new_count"))
    )
