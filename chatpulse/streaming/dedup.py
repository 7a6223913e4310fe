"""Time-bounded streaming deduplication.

Spark's keyed state would route all of a sender's messages through one task, and
`dropDuplicatesWithinWatermark` has different semantics. Instead, the batch operator, which avoids
hot keys, deduplicates each micro-batch against a state table versioned by batch id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode
from pyspark.sql.streaming import StreamingQuery

from chatpulse.definitions import SENDER_RETENTION_MS
from chatpulse.functions.epoch import as_column, floor_div
from chatpulse.operators.dedup import Deduplicator
from chatpulse.operators.messages import countable
from chatpulse.sources.concurrency import run_concurrently
from chatpulse.sources.outputs import Table
from chatpulse.sources.workspace import cached, size_bytes
from chatpulse.streaming.clock import StreamClock
from chatpulse.streaming.runtime import BatchHandler, Runtime
from chatpulse.streaming.shuffles import shuffles_sized_for
from chatpulse.streaming.touched import TouchedTimes, day_part

# Each row is shuffled to its own time bucket and the two adjacent buckets.
_SHUFFLED_COPIES = 3


def start_dedup(
    job: str,
    messages: DataFrame,
    runtime: Runtime,
    forward: BatchHandler,
    rule: Deduplicator = Deduplicator(),
    retention_ms: int | None = SENDER_RETENTION_MS,
) -> StreamingQuery:
    """Start a query that calls `forward` with each deduplicated batch and its batch id.

    Batches must follow the rule's arrival order; batch boundaries do not affect the result. State
    more than `retention_ms` behind stream time is evicted. Pass None to keep it indefinitely.
    """
    messages = countable(messages)
    path = runtime.folder(job, "memory")
    if retention_ms is None:
        state = UnboundedDedupState(messages, path, rule)
    else:
        state = ExpiringDedupState(messages, path, rule, retention_ms)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(batch):
            previous_state = state.recall(batch, batch_id)
            input_bytes = sum(
                size_bytes(df) for df in (batch, previous_state) if df is not None
            )
            with shuffles_sized_for(spark, _SHUFFLED_COPIES * input_bytes):
                deduplicated = state.first_sightings(
                    batch, batch_id, remembered=previous_state
                )
                run_concurrently(
                    spark,
                    lambda: forward(deduplicated, batch_id),
                    lambda: state.remember(batch, batch_id),
                )

    return runtime.for_each_batch(job, messages, process_batch)


class UnboundedDedupState:
    """Deduplication state that never expires, for replays with arbitrarily late messages.

    Stores only each identity's first and last timestamp per time bucket of `horizon_ms`. Their
    deduplication ranges leave no gap, so together they cover the range of any timestamp in between.
    State is partitioned by day, and a batch reads and compacts only the affected partitions.
    """

    def __init__(self, messages: DataFrame, path: str, rule: Deduplicator):
        self._rule = rule
        schema = _sightings(messages, rule).schema
        day_partition = day_part("timestamp_ms")
        self._sightings = Table(
            messages.sparkSession, f"{path}/sightings", schema, day_partition
        )

    def recall(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Return prior state within the deduplication range of `batch`, or None if none is stored."""
        if not self._sightings.exists(before=batch_id):
            return None
        rule = self._rule
        time_ranges = TouchedTimes.of(batch, "timestamp_ms").widened(
            rule.back_ms, rule.ahead_ms
        )
        return time_ranges.read(self._sightings, batch_id, "timestamp_ms")

    def first_sightings(
        self,
        batch: DataFrame,
        batch_id: int,
        _row_count: int | None = None,
        remembered: DataFrame | None = None,
    ) -> DataFrame:
        """Deduplicate `batch` against itself and all earlier batches.

        Pass the result of `recall` as `remembered` to avoid loading the state again.
        """
        if remembered is None:
            remembered = self.recall(batch, batch_id)
        return self._rule.drop_repeats(batch, remembered)

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        """Append the occurrences in `batch` to the state table for later batches."""
        rule = self._rule
        time_bucket = floor_div("timestamp_ms", rule.horizon_ms)
        grouped = _sightings(batch, rule).groupBy(*rule.within, "identity", time_bucket)
        bounds = grouped.agg(
            array(F.min("timestamp_ms"), F.max("timestamp_ms")).alias("ends")
        )
        occurrences = bounds.withColumn("timestamp_ms", explode(array_distinct("ends")))
        self._sightings.append(occurrences, batch_id)
        self._sightings.compact_if_due()


class ExpiringDedupState:
    """Deduplication state kept small by evicting rows over `retention_ms` behind stream time."""

    def __init__(
        self, messages: DataFrame, path: str, rule: Deduplicator, retention_ms: int
    ):
        if retention_ms < 0:
            raise ValueError(
                f"the retention must not be negative, got {retention_ms} ms"
            )
        self._rule = rule
        self._retention_ms = retention_ms
        spark = messages.sparkSession
        self._sightings = Table(
            spark, f"{path}/sightings", _sightings(messages, rule).schema
        )
        self._clock = StreamClock(
            messages, f"{path}/clocks", rule.order_by, rule.within
        )

    def recall(self, _batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the unexpired state as of the end of the previous batch."""
        return self._sightings.read(before=batch_id)

    def first_sightings(
        self,
        batch: DataFrame,
        batch_id: int,
        row_count: int | None = None,
        remembered: DataFrame | None = None,
    ) -> DataFrame:
        """Drop the messages in `batch` that duplicate an unexpired occurrence.

        Computing stream time needs the batch size, so this runs a count unless given `row_count`.
        """
        timestamped = self._clock.stamp(
            batch, batch_id, batch.count() if row_count is None else row_count
        )
        if remembered is None:
            remembered = self.recall(batch, batch_id)
        return self._rule.drop_recent_repeats(
            batch, self._retention_ms, remembered, timestamped
        )

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        """Advance stream time to the end of `batch` and store the unexpired occurrences."""
        self._clock.advance(batch, batch_id)
        occurrences = self._sightings.read(before=batch_id).unionByName(
            _sightings(batch, self._rule)
        )
        timestamped = self._clock.with_reading(occurrences, before=batch_id + 1)
        is_unexpired = col("timestamp_ms") >= col("clock_ms") - self._retention_ms
        self._sightings.replace(timestamped.filter(is_unexpired).distinct(), batch_id)


def _sightings(messages: DataFrame, rule: Deduplicator) -> DataFrame:
    df = messages.select(
        *rule.within, as_column(rule.identity).alias("identity"), "timestamp_ms"
    )
    return df.filter(col("identity").isNotNull())
