"""Batch jobs for the three metrics and their intermediate steps, run over the message archive."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chatpulse.definitions import GROUP_TRENDS, MESSAGE_RATE, METRICS
from chatpulse.functions.epoch import MINUTE_MS
from chatpulse.functions.metric_keys import format_key
from chatpulse.functions.windows import Windows
from chatpulse.operators import metrics
from chatpulse.operators.changelog import build_count_changelog
from chatpulse.operators.messages import (
    explode_topics,
    has_valid_timestamp,
    mentions,
    with_event_time,
)
from chatpulse.operators.windowed import WINDOW_BOUNDS, windowed_count
from chatpulse.sources.concurrency import run_concurrently
from chatpulse.sources.inputs import ARCHIVE
from chatpulse.sources.logs import FileSink, MetricSink
from chatpulse.sources.outputs import Table, overwrite_table, write_lines
from chatpulse.sources.workspace import job_folder

logger = logging.getLogger(__name__)


def message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all messages per 60-second window, sliding by 10 seconds."""
    return metrics.message_rate(ARCHIVE.read(spark, data_dir))


def group_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each group per 10-second window."""
    return metrics.group_trends(ARCHIVE.read(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sender burst (session) starts per 60-second window, sliding by 10 seconds."""
    return metrics.active_users(ARCHIVE.read(spark, data_dir))


def backfill_all_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Recompute all three metrics from the archive, store them, and publish each to its own topic.

    The counts are materialized once in the `metrics` table and published from there. A rerun
    overwrites the previous output.
    """
    job_dir = job_folder(spark, "backfill_all_metrics", output_dir)
    sink = sink or FileSink(f"{job_dir}/logs")
    partition_col = col("metric_topic")
    table = Table(
        spark, f"{job_dir}/metrics", metrics.METRIC_SCHEMA, partition_col, gather=False
    )
    counts = table.replace(metrics.compute_all_metrics(ARCHIVE.read(spark, data_dir)))

    def publish(topic: str) -> None:
        sink.replace(
            topic,
            metrics.to_records(table.read(parts=lambda partition: partition == topic)),
        )

    run_concurrently(spark, *(partial(publish, metric.topic) for metric in METRICS))
    return counts.withColumn("record_key", format_key("series", *WINDOW_BOUNDS))


def windowed_count_by_key(
    spark: SparkSession,
    data_dir: str,
    key: str = "topic",
    size_ms: int = 5 * MINUTE_MS,
    slide_ms: int = 2 * MINUTE_MS,
) -> DataFrame:
    """Count messages per key and window (default: per room, 5-minute window, 2-minute slide).

    `key` is a SQL expression over the message columns.
    """
    return windowed_count(
        ARCHIVE.read(spark, data_dir), expr(key), Windows(size_ms, slide_ms)
    )


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's event time and UTC date, and log how many lack a valid timestamp."""
    messages = ARCHIVE.read(spark, data_dir)
    invalid_count = messages.filter(~has_valid_timestamp()).count()
    level = logging.WARNING if invalid_count else logging.INFO
    logger.log(level, "skipped %d messages without a usable event time", invalid_count)
    return with_event_time(messages).select("seq", "event_time", "event_date")


def group_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message's groups into rows to build the base table for group analysis."""
    exploded = explode_topics(ARCHIVE.read(spark, data_dir))
    return exploded.select("seq", "position", "group_name", "sender", "timestamp_ms")


def message_rate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the message rate changelog, with each window's running count after every message."""
    updates = build_count_changelog(ARCHIVE.read(spark, data_dir), MESSAGE_RATE.windows)
    return updates.select("seq", *WINDOW_BOUNDS, "count")


def group_trends_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-mention changelog records, and write them as a table and as log lines."""
    job_dir = job_folder(spark, "group_trends_changelog", output_dir)
    events = mentions(ARCHIVE.read(spark, data_dir)).withColumnRenamed(
        "group_name", "series"
    )
    updates = build_count_changelog(
        events, GROUP_TRENDS.windows, ["series"], ["seq", "position"]
    )
    records = overwrite_table(
        metrics.to_records(updates, "seq", "position"), f"{job_dir}/records"
    )
    write_lines(metrics.to_log_lines(records), f"{job_dir}/tap")
    return records
