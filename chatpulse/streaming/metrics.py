"""Streaming jobs that compute the three chat metrics and publish count updates."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from chatpulse.definitions import (
    ACTIVE_USERS,
    GROUP_TRENDS,
    METRICS,
    DEDUPLICATED_MESSAGE_RATE,
    SENDER_RETENTION_MS,
    Metric,
)
from chatpulse.functions.epoch import as_column
from chatpulse.operators.codec import decode_valid_messages
from chatpulse.operators.dedup import Deduplicator
from chatpulse.operators.messages import mentions
from chatpulse.operators.metrics import to_records, to_log_lines
from chatpulse.operators.windowed import windowed_count
from chatpulse.sources.logs import MetricSink
from chatpulse.sources.versions import VersionedFolder
from chatpulse.sources.workspace import cached
from chatpulse.streaming.aggregates import deduplicate_resends
from chatpulse.streaming.changelog import every_update
from chatpulse.streaming.clock import StreamClock
from chatpulse.streaming.counts import ExactCounts, RunningCounts
from chatpulse.streaming.dedup import start_dedup
from chatpulse.streaming.ingest import (
    start_ingest,
    start_quarantine,
    stream_landed_messages,
)
from chatpulse.streaming.runtime import BatchHandler, Runtime, await_all

Tap = Callable[[DataFrame], object]

DEFAULT_GRACES_MS = {metric.topic: metric.default_grace_ms for metric in METRICS}

# Log partitions are not ordered relative to each other, so deduplicate senders per partition.
PER_PARTITION_DEDUP = Deduplicator(order_by="record_offset", within=("partition_id",))


def text_tap(spark: SparkSession, path: str) -> Tap:
    """Return a tap that writes records to `path` as `key->value` lines from the executors."""
    folder = VersionedFolder(spark, path)
    return lambda records: folder.write(
        to_log_lines(records).write.format("text"), snapshot=False
    )


@dataclass(frozen=True)
class LiveMetrics:
    """Starts each metric job as a separate streaming query, named after its output topic.

    Delivery is at-least-once: a retried batch publishes its values again.

    Attributes:
        sink: destination for the counts.
        runtime: determines where the jobs store checkpoints, counts and deduplication state.
        graces_ms: grace period per topic, i.e. how long after its end a window accepts late
            messages. A topic without one accepts them indefinitely, and its state is unbounded.
        every_update: use per-record semantics. Every intermediate count is published, and windows
            close based on the stream time of each record's log partition, in the arrival order
            defined by `dedup`. Otherwise both happen once per micro-batch.
        tap: callback that receives the published group trend records.
        dedup: deduplication rule that selects the messages counted towards active users.
        retention_ms: how long deduplication state is retained; None retains it indefinitely.
    """

    sink: MetricSink
    runtime: Runtime
    graces_ms: Mapping[str, int | None] = field(default_factory=DEFAULT_GRACES_MS.copy)
    every_update: bool = False
    tap: Tap | None = None
    dedup: Deduplicator = PER_PARTITION_DEDUP
    retention_ms: int | None = SENDER_RETENTION_MS

    def start_on_log(
        self,
        records: DataFrame,
        quarantine_dir: str | None,
        metrics: Sequence[Metric] = METRICS,
    ) -> list[StreamingQuery]:
        """Start `metrics` on a stream of raw records, and a job that quarantines invalid ones.

        Without a `quarantine_dir`, an invalid record fails every job that reads it.
        """
        messages = decode_valid_messages(records, fail_on_error=not quarantine_dir)
        queries = [self.start(metric, messages) for metric in metrics]
        if quarantine_dir:
            queries.append(start_quarantine(records, quarantine_dir, self.runtime))
        return queries

    def start_on_landed_log(
        self, records: DataFrame, landed_dir: str, metrics: Sequence[Metric] = METRICS
    ) -> list[StreamingQuery]:
        """Start a job that decodes raw records into a landing table, and `metrics` on that table.

        The log is read and decoded once instead of once per job, which adds one trigger of latency.
        """
        ingest_query = start_ingest(records, landed_dir, self.runtime)
        if self.runtime.trigger_interval is None:
            await_all(ingest_query)
        messages = stream_landed_messages(records.sparkSession, landed_dir)
        return [ingest_query, *(self.start(metric, messages) for metric in metrics)]

    def start(self, metric: Metric, messages: DataFrame) -> StreamingQuery:
        """Start one metric on a stream of decoded messages."""
        if metric.topic == ACTIVE_USERS.topic:
            return self._start_active_users(metric, messages)
        if self.every_update:
            handler = self._count_in_table(metric, messages)
            return self.runtime.for_each_batch(metric.topic, messages, handler)
        events = _select_metric_events(metric, messages)
        grace_ms = self.graces_ms.get(metric.topic)
        counts = windowed_count(events, "series", metric.windows, grace_ms)

        def publish_batch(updated_counts: DataFrame, _batch_id: int) -> None:
            self._publish(metric, updated_counts)

        return self.runtime.for_each_batch(metric.topic, counts, publish_batch)

    def start_rate_without_resends(self, messages: DataFrame) -> StreamingQuery:
        """Start a variant of the message rate metric that deduplicates resent messages."""
        metric = DEDUPLICATED_MESSAGE_RATE
        grace_ms = self.graces_ms.get(metric.topic)
        retention_ms = None if grace_ms is None else metric.windows.size_ms + grace_ms
        handler = self._count_in_table(metric, messages)
        deduplicated = deduplicate_resends(messages, retention_ms)
        return self.runtime.for_each_batch(metric.topic, deduplicated, handler)

    def _start_active_users(
        self, metric: Metric, messages: DataFrame
    ) -> StreamingQuery:
        dedup_key = as_column(self.dedup.identity).alias("identity")
        dedup = replace(self.dedup, identity="identity")
        senders = messages.select(
            *dedup.within, dedup.order_by, dedup_key, "timestamp_ms"
        )
        handler = self._count_in_table(metric, senders)
        return start_dedup(
            metric.topic, senders, self.runtime, handler, dedup, self.retention_ms
        )

    def _count_in_table(self, metric: Metric, messages: DataFrame) -> BatchHandler:
        spark = messages.sparkSession
        grace_ms = self.graces_ms.get(metric.topic)
        path, columns = self.runtime.folder(metric.topic, "counts"), [
            "series",
            "timestamp_ms",
        ]
        if self.every_update and metric != DEDUPLICATED_MESSAGE_RATE:
            order_by = self.dedup.order_by
            partition_cols = self.dedup.within
            clock = StreamClock(messages, f"{path}/clocks", order_by, partition_cols)
            totals = ExactCounts(spark, path, metric.windows, grace_ms, clock)
            columns += [*partition_cols, order_by]
        else:
            totals = RunningCounts(spark, path, metric.windows, grace_ms)

        def count_and_publish(batch: DataFrame, batch_id: int) -> None:
            self._publish(
                metric,
                totals.add(
                    _select_metric_events(metric, batch).select(*columns), batch_id
                ),
            )

        return count_and_publish

    def _publish(self, metric: Metric, updated_counts: DataFrame) -> None:
        records = to_records(
            every_update(updated_counts) if self.every_update else updated_counts
        )
        if self.tap is None or metric.topic != GROUP_TRENDS.topic:
            self.sink.publish(metric.topic, records)
            return
        with cached(records):
            self.sink.publish(metric.topic, records)
            self.tap(records)


def _select_metric_events(metric: Metric, messages: DataFrame) -> DataFrame:
    """Return the events a metric counts (group mentions or messages) with a `series` column."""
    if metric.series is None:
        return mentions(messages).withColumnRenamed("group_name", "series")
    return messages.withColumn("series", lit(metric.series))
