"""Table-backed running counts for jobs that aggregate inside a batch handler.

Spark's built-in streaming aggregation cannot follow a batch handler or, in update mode, another
aggregation, and it cannot close a window mid-batch. Both classes here version their state by batch
id, which makes retries idempotent. Their `add` method takes a batch of events with a `series`
column and returns the updated windows with their new `count` and the delta in `added`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chatpulse.functions.windows import Windows
from chatpulse.operators.lateness import accepted_and_dropped, windows_missed
from chatpulse.operators.messages import countable
from chatpulse.operators.windowed import WINDOW_BOUNDS, windowed_count
from chatpulse.sources.concurrency import run_concurrently
from chatpulse.sources.outputs import KeyedTable, Table
from chatpulse.sources.workspace import cached
from chatpulse.streaming.clock import StreamClock
from chatpulse.streaming.touched import TouchedTimes, day_part

_KEY = ["series", *WINDOW_BOUNDS]
_KEY_SCHEMA = "series string, window_start_ms bigint, window_end_ms bigint"
_SCHEMA = f"{_KEY_SCHEMA}, count bigint, added bigint"

logger = logging.getLogger(__name__)


class RunningCounts:
    """Running totals for a low-cardinality metric. Every batch scans the full table.

    With `grace_ms`, a window closes once an earlier batch has updated a window starting at least
    `grace_ms` after its end. Closed windows ignore updates and are dropped during compaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows, grace_ms: int | None
    ):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEY)
        self._windows, self._grace_ms = windows, grace_ms
        self._newest_start_ms = 0

    def add(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's counts to the windows that were open at the start of the batch."""
        previous_totals = self._table.read(before=batch_id)
        is_open = lit(True)
        if self._grace_ms is not None:
            # Scan only the windows after the latest known one; there are few, if any.
            newer_windows = previous_totals.filter(
                col("window_start_ms") > self._newest_start_ms
            )
            max_start_ms = newer_windows.agg(F.max("window_start_ms")).first()[0]
            self._newest_start_ms = max_start_ms or self._newest_start_ms
            is_open = col("window_end_ms") > self._newest_start_ms - self._grace_ms

        counts = windowed_count(events, "series", self._windows)
        updated_counts = self._table.upsert(
            _increment_counts(previous_totals, counts).filter(is_open), batch_id
        )
        self._table.compact_if_due(keep=is_open)
        return updated_counts


class ExactCounts:
    """Running totals for any number of series, independent of batch boundaries.

    With `grace_ms`, an event is dropped from each window that ended that long before the stream
    time at its arrival. Totals are partitioned by day, and a batch reads and rewrites only the
    affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: Windows,
        grace_ms: int | None,
        clock: StreamClock,
    ):
        day_partition = day_part("window_start_ms")
        self.totals = KeyedTable(
            spark, f"{path}/totals", _SCHEMA, _KEY, part=day_partition
        )
        self.dropped = Table(
            spark, f"{path}/dropped", f"{_KEY_SCHEMA}, dropped bigint", day_partition
        )
        self._batch = Table(
            spark, f"{path}/batch", f"{_KEY_SCHEMA}, count bigint, dropped bigint"
        )
        self._windows = windows
        self._grace_ms = grace_ms
        self._clock = clock

    def add(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's counts. Late updates are logged and appended to the `dropped` table."""
        if self._grace_ms is None:
            counts = self._count(
                countable(events).withColumn("missed", lit(0)), batch_id
            )
        else:
            counts = self._count_timely(events, batch_id)
        previous_totals = TouchedTimes.of(counts, "window_start_ms").read(
            self.totals, before=batch_id
        )
        updated_counts = self.totals.upsert(
            _increment_counts(previous_totals, counts), batch_id
        )
        self.totals.compact_if_due()
        return updated_counts

    def _count(self, events_with_lateness: DataFrame, batch_id: int) -> DataFrame:
        counts = accepted_and_dropped(events_with_lateness, self._windows, ["series"])
        return self._batch.replace(counts, batch_id)

    def _count_timely(self, events: DataFrame, batch_id: int) -> DataFrame:
        with cached(events):
            timestamped = self._clock.stamp(events, batch_id, events.count())
            events_with_lateness = timestamped.withColumn(
                "missed", windows_missed(self._windows, self._grace_ms)
            )
            counts, _ = run_concurrently(
                events.sparkSession,
                lambda: self._count(events_with_lateness, batch_id),
                lambda: self._clock.advance(events, batch_id),
            )
        if dropped_count := counts.agg(F.sum("dropped")).first()[0]:
            logger.warning(
                "batch %d: dropped %d window updates as late", batch_id, dropped_count
            )
            self.dropped.append(counts.filter(col("dropped") > 0), batch_id)
            self.dropped.compact_if_due()
        return counts.filter(col("count") > 0)


def _increment_counts(previous_totals: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        counts.withColumnRenamed("count", "added")
        .join(previous_totals.drop("added"), _KEY, "left")
        .withColumn("count", col("added") + coalesce("count", lit(0)))
    )
