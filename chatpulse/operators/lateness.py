"""Measure the effect of late data on windowed counts, using stored messages.

*Stream time* is the maximum event time seen so far. A streaming count closes a window once stream
time has passed the window's end by the grace period, and drops events that arrive for it later.
The rule applies per window, so a message can be counted in some windows and dropped from others.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from chatpulse.functions.epoch import floor_to, long_literal
from chatpulse.functions.windows import Windows
from chatpulse.operators.messages import countable
from chatpulse.operators.ordered import (
    LEVELS_FOR_ANY_BIGINT,
    choose_level_count,
    with_preceding_aggregate,
)
from chatpulse.operators.windowed import WINDOW_BOUNDS
from chatpulse.sources.workspace import (
    MAX_BROADCAST_ROWS,
    materialize,
    materialize_with_count,
)

_MAX_CLOSER_BYTES = 256 * 2**20
_SALTS = 16


def with_stream_time(
    events: DataFrame,
    order_by: str = "seq",
    within: Sequence[str] = (),
    levels: int = LEVELS_FOR_ANY_BIGINT,
) -> DataFrame:
    """Add `stream_time_ms` at each event's arrival and `advance_ms`, the increase it caused.

    `advance_ms` is null for the first event. Stream time is tracked separately per `within` group.
    """
    event_ms = col("timestamp_ms")
    stream_time = greatest("_before", event_ms)
    return (
        with_preceding_aggregate(
            countable(events), "_before", "max", event_ms, [order_by], within, levels
        )
        .withColumns(
            {"stream_time_ms": stream_time, "advance_ms": stream_time - col("_before")}
        )
        .drop("_before")
    )


def replay_counts(
    events: DataFrame,
    windows: Windows,
    grace_ms: int,
    by: Sequence[str] = (),
    max_broadcast_windows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replay events in `seq` order and count those accepted (`count`) and `dropped` per window.

    Events are never sorted or replicated: each is compared with the sequence numbers that close its
    pane's windows. That lookup table grows with the time range, not with event volume. It is
    broadcast if it has at most `max_broadcast_windows` rows and fits the byte limit. Otherwise the
    join key is salted to spread skewed panes across tasks.
    """
    if grace_ms < 0:
        raise ValueError(f"the grace period must not be negative, got {grace_ms} ms")
    keyed_events = countable(events).withColumn("pane", windows.pane("timestamp_ms"))
    join_keys = ["pane"]
    last_closed = floor_to(
        col("timestamp_ms") - windows.size_ms - grace_ms, windows.slide_ms
    )
    panes, row_count = materialize_with_count(
        keyed_events.groupBy("pane", last_closed.alias("last_closed")).agg(
            F.min("seq").alias("seq")
        )
    )
    value_count = row_count * (math.ceil(windows.size_ms / windows.slide_ms) + 4)
    closing_seqs = materialize(
        _find_closing_seqs_by_pane(panes, windows, choose_level_count(value_count))
    )
    if row_count <= max_broadcast_windows and 8 * value_count <= _MAX_CLOSER_BYTES:
        closing_seqs = broadcast(closing_seqs)
    else:
        keyed_events = keyed_events.withColumn("salt", pmod(F.hash("seq"), lit(_SALTS)))
        join_keys = ["pane", "salt"]
        closing_seqs = closing_seqs.withColumn(
            "salt", explode(lit(list(range(_SALTS))))
        ).hint("merge")

    missed_count = array_size(
        F.filter("closers", lambda closing_seq: closing_seq <= col("seq"))
    )
    joined = keyed_events.join(closing_seqs, join_keys, "left").withColumn(
        "missed", coalesce(missed_count, lit(0))
    )
    return accepted_and_dropped(joined, windows, by)


def _find_closing_seqs_by_pane(
    panes: DataFrame, windows: Windows, levels: int
) -> DataFrame:
    """Return `closers` per `pane`: the `seq` that closes each of its windows, omitting open ones.

    `panes` holds the first `seq` per pane and `last_closed`, the latest window that event closes.
    """
    window_starts = concat(
        coalesce(windows.starts("pane"), array()), array("last_closed")
    )
    closing_seq = F.min(when(col("start") == col("last_closed"), col("seq"))).alias(
        "closer"
    )
    window_panes = collect_set(when(col("start") != col("last_closed"), col("pane")))
    by_window = panes.withColumn("start", explode(window_starts)).groupBy("start")
    by_window = by_window.agg(closing_seq, window_panes.alias("panes")).withColumn(
        "backwards", -col("start")
    )

    # An event that closes a window closes all earlier ones too.
    window_closings = with_preceding_aggregate(
        by_window, "later_closer", "min", col("closer"), ["backwards"], levels=levels
    )
    closing_seqs = collect_list(least("closer", "later_closer")).alias("closers")
    return (
        window_closings.withColumn("pane", explode("panes"))
        .groupBy("pane")
        .agg(closing_seqs)
    )


def accepted_and_dropped(
    events: DataFrame, windows: Windows, by: Sequence[str] = ()
) -> DataFrame:
    """Count the accepted (`count`) and `dropped` events per window.

    The `missed` column holds how many windows an event missed; those are always its earliest.
    Events are pre-aggregated per pane, so only the totals are replicated across windows.
    """
    is_missed = col("place") < col("missed")
    return (
        events.groupBy(*by, windows.pane("timestamp_ms").alias("pane"), "missed")
        .agg(count("*").alias("events"))
        .select(
            "*", posexplode(windows.starts("pane")).alias("place", "window_start_ms")
        )
        .withColumn("window_end_ms", windows.end("window_start_ms"))
        .groupBy(*by, *WINDOW_BOUNDS)
        .agg(
            F.sum(when(is_missed, 0).otherwise(col("events"))).alias("count"),
            F.sum(when(is_missed, col("events")).otherwise(0)).alias("dropped"),
        )
    )


def find_late_messages(
    messages: DataFrame, windows: Windows, grace_ms: int
) -> DataFrame:
    """Return messages that miss a window, with `lag_ms`, `windows_missed` and `windows_total`."""
    return (
        with_stream_time(messages)
        .select(
            *messages.columns,
            (col("stream_time_ms") - col("timestamp_ms")).alias("lag_ms"),
            windows_missed(windows, grace_ms).alias("windows_missed"),
            windows.count_holding("timestamp_ms").alias("windows_total"),
        )
        .filter(col("windows_missed") > 0)
    )


def sweep_grace_periods(
    messages: DataFrame, windows: Windows, graces_ms: Sequence[int]
) -> DataFrame:
    """Count lost window updates and partially or fully dropped messages for each grace period.

    Messages are pre-aggregated by their combination of missed-window counts, a low-cardinality key.
    """

    def weighted_sum(value: Column, alias: str) -> Column:
        total = F.sum(value.cast("bigint") * col("count"))
        return coalesce(total, lit(0)).alias(alias)

    def build_loss_metrics(grace_ms: int) -> Column:
        missed_count = col(f"missed_{grace_ms}")
        window_count = col("held")
        return struct(
            long_literal(grace_ms).alias("grace_ms"),
            weighted_sum(window_count, "updates"),
            weighted_sum(missed_count, "lost_updates"),
            weighted_sum(
                (missed_count > 0) & (missed_count < window_count), "partly_lost"
            ),
            weighted_sum(
                (missed_count > 0) & (missed_count == window_count), "wholly_lost"
            ),
        )

    graces_ms = sorted(set(graces_ms))
    missed_counts = [
        windows_missed(windows, grace).alias(f"missed_{grace}") for grace in graces_ms
    ]
    window_count = windows.count_holding("timestamp_ms").alias("held")
    pattern_counts = (
        with_stream_time(messages).groupBy(window_count, *missed_counts).count()
    )
    return pattern_counts.agg(
        array(*map(build_loss_metrics, graces_ms)).alias("rows")
    ).select(inline("rows"))


def find_stream_time_jumps(messages: DataFrame, min_jump_ms: int) -> DataFrame:
    """Return messages that advance stream time by more than `min_jump_ms`, with their `jump_ms`.

    `held_for` counts the subsequent messages that arrive before stream time advances again.
    """
    is_jump = col("advance_ms") > min_jump_ms
    jump_record = struct(*messages.columns, col("advance_ms").alias("jump_ms"))
    return (
        with_stream_time(messages)
        .filter(is_jump | (col("advance_ms") == 0))
        .groupBy("stream_time_ms")
        .agg(
            first(when(is_jump, jump_record), ignorenulls=True).alias("jump"),
            count_if(~is_jump).alias("held_for"),
        )
        .filter(col("jump").isNotNull())
        .select("jump.*", "held_for")
    )


def windows_missed(windows: Windows, grace_ms: int) -> Column:
    """Count an event's windows that are already closed as of its `stream_time_ms`."""
    return windows.count_holding(
        "timestamp_ms", ended_by=col("stream_time_ms") - grace_ms
    )
