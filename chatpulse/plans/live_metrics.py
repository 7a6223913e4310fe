"""Streaming metric jobs that process all available input and then stop.

Each job stores its checkpoints and state under its output directory, so rerunning with the same
`output_dir` resumes from the last checkpoint. Because the input is bounded, no grace period applies
unless one is requested. To run the same jobs on live input, see `chatpulse.app`.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.definitions import (
    ACTIVE_USERS,
    GROUP_TRENDS,
    MESSAGE_RATE,
    METRICS,
    DEDUPLICATED_MESSAGE_RATE,
    Metric,
)
from chatpulse.operators.dedup import Deduplicator
from chatpulse.operators.messages import countable
from chatpulse.operators.metrics import from_records, union_metrics
from chatpulse.sources.inputs import ARCHIVE, RAW_LOG
from chatpulse.sources.logs import FileSink, LogSource, MetricSink
from chatpulse.sources.workspace import job_folder
from chatpulse.streaming.metrics import DEFAULT_GRACES_MS, LiveMetrics, text_tap
from chatpulse.streaming.replay import replay_table
from chatpulse.streaming.runtime import Runtime, await_all, state_report

logger = logging.getLogger(__name__)


def stream_message_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_ms: int | None = None,
    source: LogSource | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Count streamed raw log messages per 1-minute sliding window; return the latest values."""
    job_dir = job_folder(spark, "stream_message_rate", output_dir)
    pipeline = _create_live_metrics(job_dir, sink, {MESSAGE_RATE.topic: grace_ms})
    records = (
        source.stream(spark) if source else RAW_LOG.stream(spark, data_dir, spread=True)
    )
    await_all(*pipeline.start_on_log(records, f"{job_dir}/quarantine", [MESSAGE_RATE]))
    return pipeline.sink.last_values(spark, MESSAGE_RATE.topic)


def stream_group_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_ms: int | None = None,
    source: LogSource | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Count streamed raw log mentions per group and 10-second window; return the latest values.

    Every published record is also written as a text line to the `tap` directory.
    """
    job_dir = job_folder(spark, "stream_group_trends", output_dir)
    tap = text_tap(spark, f"{job_dir}/tap")
    pipeline = _create_live_metrics(
        job_dir, sink, {GROUP_TRENDS.topic: grace_ms}, tap=tap
    )
    records = (
        source.stream(spark) if source else RAW_LOG.stream(spark, data_dir, spread=True)
    )
    await_all(*pipeline.start_on_log(records, f"{job_dir}/quarantine", [GROUP_TRENDS]))
    return pipeline.sink.last_values(spark, GROUP_TRENDS.topic)


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_ms: int | None = None,
    source: LogSource | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Count active users in the log stream per 1-minute sliding window; return the latest values.

    Senders are deduplicated per log partition, with state retained for 60 seconds of event time.
    """
    job_dir = job_folder(spark, "stream_active_users", output_dir)
    pipeline = _create_live_metrics(job_dir, sink, {ACTIVE_USERS.topic: grace_ms})
    for records in _stream_ordered_log(spark, data_dir, job_dir, source):
        await_all(
            *pipeline.start_on_log(records, f"{job_dir}/quarantine", [ACTIVE_USERS])
        )
    return pipeline.sink.last_values(spark, ACTIVE_USERS.topic)


def stream_all_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: LogSource | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Run all three metrics concurrently on the raw log; return their latest published values."""
    job_dir = job_folder(spark, "stream_all_metrics", output_dir)
    pipeline = _create_live_metrics(job_dir, sink, graces_ms={})
    for records in _stream_ordered_log(spark, data_dir, job_dir, source):
        await_all(*pipeline.start_on_log(records, f"{job_dir}/quarantine"))
    return _read_latest_values(spark, pipeline.sink, METRICS)


def stream_metrics_from_landed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: LogSource | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Run all three metrics on a shared, typed landing table to decode the raw log only once."""
    job_dir = job_folder(spark, "stream_metrics_from_landed", output_dir)
    pipeline = _create_live_metrics(job_dir, sink, graces_ms={})
    for records in _stream_ordered_log(spark, data_dir, job_dir, source):
        await_all(*pipeline.start_on_landed_log(records, f"{job_dir}/landed"))
    return _read_latest_values(spark, pipeline.sink, METRICS)


def stream_broker_changelogs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: LogSource | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Run all three metrics end to end as in production, and return their full changelogs.

    Each message emits an updated running count for each of its windows, unless its partition's
    stream time has passed that window by the default grace period. Results do not depend on
    micro-batch boundaries. Pass a Kafka `source` and `sink` to use brokers instead of files.
    """
    job_dir = job_folder(spark, "stream_broker_changelogs", output_dir)
    pipeline = _create_live_metrics(job_dir, sink, DEFAULT_GRACES_MS, every_update=True)
    for records in _stream_ordered_log(spark, data_dir, job_dir, source):
        await_all(*pipeline.start_on_log(records, f"{job_dir}/quarantine"))
    changelogs = {metric: pipeline.sink.read(spark, metric.topic) for metric in METRICS}
    return union_metrics(changelogs).drop("log_position")


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three metrics over the archive with a mid-stream restart; return the latest counts.

    The queries stop after each replay chunk and restart from their saved offsets, counts and
    deduplication state. The result matches that of an uninterrupted run.
    """
    job_dir = job_folder(spark, "stream_restart_recovery", output_dir)
    pipeline = _create_live_metrics(
        job_dir, None, graces_ms={}, dedup=Deduplicator(), retention_ms=None
    )
    for messages in replay_table(spark, ARCHIVE, data_dir, f"{job_dir}/replay", "seq"):
        await_all(*(pipeline.start(metric, messages) for metric in METRICS))
    return from_records(
        _read_latest_values(spark, pipeline.sink, METRICS), "metric_topic"
    )


def stream_message_rate_with_grace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_ms: int = MESSAGE_RATE.default_grace_ms,
) -> DataFrame:
    """Compute the message rate over the archive with bounded state, and log late-data drop counts.

    Windows close between micro-batches, so a message just past the grace period may still count.
    """
    job_dir = job_folder(spark, "stream_message_rate_with_grace", output_dir)
    pipeline = _create_live_metrics(job_dir, None, {MESSAGE_RATE.topic: grace_ms})
    for messages in replay_table(spark, ARCHIVE, data_dir, f"{job_dir}/replay", "seq"):
        query = pipeline.start(MESSAGE_RATE, messages)
        await_all(query)
        logger.info("windows: %s", state_report(query))

    counts = from_records(pipeline.sink.last_values(spark, MESSAGE_RATE.topic)).drop(
        "series"
    )
    update_count_expr = F.sum(MESSAGE_RATE.windows.count_holding("timestamp_ms"))
    total_updates = (
        countable(ARCHIVE.read(spark, data_dir)).agg(update_count_expr).first()[0] or 0
    )
    dropped_updates = total_updates - (counts.agg(F.sum("count")).first()[0] or 0)
    level = logging.WARNING if dropped_updates else logging.INFO
    logger.log(
        level, "dropped %d of %d window updates as late", dropped_updates, total_updates
    )
    return counts


def stream_rate_without_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_ms: int | None = None,
) -> DataFrame:
    """Compute the message rate over the archive, excluding duplicates from producer retries."""
    job_dir = job_folder(spark, "stream_rate_without_resends", output_dir)
    pipeline = _create_live_metrics(
        job_dir, None, {DEDUPLICATED_MESSAGE_RATE.topic: grace_ms}
    )
    await_all(pipeline.start_rate_without_resends(ARCHIVE.stream(spark, data_dir)))
    return from_records(
        pipeline.sink.last_values(spark, DEDUPLICATED_MESSAGE_RATE.topic)
    ).drop("series")


def _create_live_metrics(
    folder: str,
    sink: MetricSink | None,
    graces_ms: Mapping[str, int | None],
    **settings,
) -> LiveMetrics:
    sink = sink or FileSink(f"{folder}/logs")
    return LiveMetrics(sink, Runtime(f"{folder}/state"), graces_ms, **settings)


def _stream_ordered_log(
    spark: SparkSession, data_dir: str, folder: str, source: LogSource | None
) -> Iterator[DataFrame]:
    """Stream `source` if given; otherwise replay the stored log in offset order per partition."""
    if source:
        return iter([source.stream(spark)])
    replay_dir = f"{folder}/replay"
    return replay_table(
        spark, RAW_LOG, data_dir, replay_dir, "record_offset", ["partition_id"]
    )


def _read_latest_values(
    spark: SparkSession, sink: MetricSink, metrics: Sequence[Metric]
) -> DataFrame:
    return union_metrics(
        {metric: sink.last_values(spark, metric.topic) for metric in metrics}
    )
