"""Stream time that advances per record and is persisted across micro-batches.

Spark's watermark advances only between batches, so which rows it drops depends on batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from chatpulse.operators.lateness import with_stream_time
from chatpulse.operators.ordered import choose_level_count
from chatpulse.sources.outputs import Table


class StreamClock:
    """Tracks the maximum event time seen per `within` group, such as a log partition.

    Batches must arrive in `order_by` order. State is versioned by batch id.
    """

    def __init__(
        self, events: DataFrame, path: str, order_by: str, within: Sequence[str] = ()
    ):
        self._order_by = order_by
        self._within = list(within)
        self._clocks = Table(events.sparkSession, path, self._readings(events).schema)

    def stamp(self, batch: DataFrame, batch_id: int, row_count: int) -> DataFrame:
        """Add `stream_time_ms` as of each event's arrival to a batch of `row_count` events."""
        timestamped = with_stream_time(
            batch, self._order_by, self._within, choose_level_count(row_count)
        )
        timestamped = self.with_reading(timestamped, before=batch_id)
        return timestamped.withColumn(
            "stream_time_ms", greatest("stream_time_ms", "clock_ms")
        )

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        """Store stream time as of the end of `batch`."""
        event_times = self._clocks.read(before=batch_id).unionByName(
            self._readings(batch)
        )
        stream_times = event_times.groupBy(*self._within).agg(
            F.max("clock_ms").alias("clock_ms")
        )
        self._clocks.replace(stream_times, batch_id)

    def with_reading(self, df: DataFrame, before: int) -> DataFrame:
        """Add `clock_ms`, the stream time prior to batch `before`, or null if there was none."""
        stream_times = self._clocks.read(before=before)
        if self._within:
            return df.join(stream_times, self._within, "left")
        return df.withColumn("clock_ms", stream_times.scalar())

    def _readings(self, events: DataFrame) -> DataFrame:
        return events.select(*self._within, col("timestamp_ms").alias("clock_ms"))
