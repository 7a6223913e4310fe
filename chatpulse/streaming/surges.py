"""Alerts on groups whose running count is far above their baseline.

A window's baseline is computed from the stored counts of the preceding hours. A late message
changes its own window and the history of later ones, so all of those are rescored, and alerts that
no longer apply are retracted. The alerts are therefore independent of micro-batch boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nullifzero, sqrt, when
from pyspark.sql.streaming import StreamingQuery

from chatpulse.definitions import GROUP_TRENDS
from chatpulse.functions.epoch import HOUR_MS, MINUTE_MS
from chatpulse.functions.windows import Windows
from chatpulse.operators.messages import mentions
from chatpulse.operators.windowed import WINDOW_BOUNDS
from chatpulse.sources.outputs import KeyedTable
from chatpulse.streaming.clock import StreamClock
from chatpulse.streaming.counts import ExactCounts
from chatpulse.streaming.runtime import Runtime
from chatpulse.streaming.touched import TouchedTimes, day_part

ALERT_SCHEMA = (
    "group_name string, window_start_ms bigint, window_end_ms bigint, count bigint, "
    "expected double, score double"
)

_KEY = ["group_name", *WINDOW_BOUNDS]


@dataclass(frozen=True)
class SurgeRule:
    """Parameters for classifying a window's count as a surge.

    Attributes:
        window_ms: duration of the tumbling windows.
        history_ms: lookback period for the baseline. Empty windows count as 0, starting from the
            group's first mention in that period.
        warm_up_ms: minimum time since that first mention before the baseline is used.
        min_score: z-score threshold for a surge. The variance is floored at the mean, as for
            Poisson arrivals, and at 1.
        grace_ms: how long after its end a window accepts late mentions; None for no limit.
    """

    window_ms: int = GROUP_TRENDS.windows.size_ms
    history_ms: int = 6 * HOUR_MS
    warm_up_ms: int = 5 * MINUTE_MS
    min_score: float = 5.0
    grace_ms: int | None = None


class SurgeAlerts:
    """Maintains the `alerts` table under `path` from a stream of messages in `seq` order."""

    def __init__(self, messages: DataFrame, path: str, rule: SurgeRule = SurgeRule()):
        spark = messages.sparkSession
        windows = Windows.tumbling(rule.window_ms)
        series = col("group_name").alias("series")
        self._rule = rule
        self._mentions = mentions(messages).select("seq", series, "timestamp_ms")
        clock = StreamClock(self._mentions, f"{path}/clock", "seq")
        self._counts = ExactCounts(
            spark, f"{path}/counts", windows, rule.grace_ms, clock
        )
        by_day = day_part("window_start_ms")
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", ALERT_SCHEMA, _KEY, part=by_day
        )

    def start(self, runtime: Runtime) -> StreamingQuery:
        """Count each batch of mentions and update the affected alerts."""
        return runtime.for_each_batch("alerts", self._mentions, self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Rescore only the updated groups, using their counts within `history_ms` of an update."""
        history_ms = self._rule.history_ms
        updated_counts = self._counts.add(batch, batch_id)
        time_ranges = TouchedTimes.of(updated_counts, "window_start_ms")
        counts = time_ranges.widened(history_ms, history_ms).read(
            self._counts.totals, before=batch_id + 1
        )
        counts = counts.join(
            updated_counts.select("series").distinct(), "series", "left_semi"
        )

        affected = time_ranges.widened(0, history_ms)
        scored = with_scores(
            counts.withColumnRenamed("series", "group_name"), self._rule
        )
        prior_alerts = affected.read(self._alerts, batch_id).select(
            *_KEY, lit(True).alias("was")
        )
        is_surge = coalesce(col("score") >= self._rule.min_score, lit(False))
        candidates = scored.filter(affected.meet("window_start_ms")).join(
            prior_alerts, _KEY, "left"
        )
        self._alerts.upsert(
            candidates.filter(is_surge | col("was")), batch_id, delete=~is_surge
        )
        self._alerts.compact_if_due()

    def read(self) -> DataFrame:
        """Return the current alerts as rows of `ALERT_SCHEMA`."""
        return self._alerts.read()

    def dropped(self) -> DataFrame:
        """Count the mentions `dropped` for missing the grace period, per group and window."""
        late_counts = self._counts.dropped.read().withColumnRenamed(
            "series", "group_name"
        )
        return late_counts.groupBy(*_KEY).agg(F.sum("dropped").alias("dropped"))


def with_scores(counts: DataFrame, rule: SurgeRule) -> DataFrame:
    """Add each window's `expected` count and its z-score, `score`, which is null during warm-up.

    A group has one row per window, so a task's work is bounded by the time span, not by traffic.
    Spark recomputes a sliding frame for each row, so the rolling sum is calculated as the
    difference of two cumulative sums.
    """
    start = col("window_start_ms")
    count = col("count").cast("double")
    group_window = Window.partitionBy("group_name")
    unbounded = Window.unboundedPreceding

    def rolling_sum(value: Column) -> Column:
        frames = (
            group_window.orderBy(start).rangeBetween(unbounded, -ms)
            for ms in (1, rule.history_ms + 1)
        )
        cumulative, expired = (
            coalesce(F.sum(value).over(frame), lit(0)) for frame in frames
        )
        return cumulative - expired

    descending_frame = group_window.orderBy(start.desc()).rangeBetween(
        unbounded, rule.history_ms
    )
    stats = {
        "observed_ms": start - F.min(start).over(descending_frame),
        "total": rolling_sum(count),
        "squares": rolling_sum(count * count),
    }
    num_windows = nullifzero("observed_ms") / rule.window_ms
    mean = col("total") / num_windows
    variance = greatest(col("squares") / num_windows - mean * mean, mean, lit(1.0))
    z_score = when(
        col("observed_ms") >= rule.warm_up_ms, (count - mean) / sqrt(variance)
    )
    return (
        counts.withColumns(stats)
        .withColumns({"expected": mean, "score": z_score})
        .drop(*stats)
    )
