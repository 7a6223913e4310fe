"""Jobs that process consumer offsets and published metric updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatpulse.definitions import GROUP_TRENDS, MESSAGE_RATE, METRICS
from chatpulse.operators import positions, updates
from chatpulse.operators.metrics import compute_all_metrics, to_records
from chatpulse.sources.concurrency import run_concurrently
from chatpulse.sources.inputs import (
    AUDIT_MESSAGES,
    AUDIT_UPDATES,
    METRIC_UPDATES,
    OFFSET_COMMITS,
    RAW_LOG,
)
from chatpulse.sources.logs import FileSink, MetricSink
from chatpulse.sources.outputs import Table, overwrite_table
from chatpulse.sources.workspace import job_folder


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag for each metric job and input log partition."""
    metric_topics = [metric.topic for metric in METRICS]
    committed_offsets = positions.get_committed_positions(
        OFFSET_COMMITS.read(spark, data_dir), metric_topics
    )
    return positions.compute_consumer_lag(
        RAW_LOG.read(spark, data_dir), committed_offsets, metric_topics
    )


def commit_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commit latency and how often offset rewinds uncommitted records, per job and hour."""
    records = RAW_LOG.read(spark, data_dir)
    commits = OFFSET_COMMITS.read(spark, data_dir)
    return positions.compute_commit_delays(
        records, commits, [metric.topic for metric in METRICS]
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sink: MetricSink | None = None,
) -> DataFrame:
    """Resume the message and group counts from committed offsets and publish the changed counts.

    Offsets are checkpointed last, giving at-least-once delivery: retrying a failed run republishes
    its updates, while a run after a successful one only publishes updates for new records.
    """
    job_dir = job_folder(spark, "resume_from_commits", output_dir)
    sink = sink or FileSink(f"{job_dir}/logs")
    metric_topics = [MESSAGE_RATE.topic, GROUP_TRENDS.topic]
    records = RAW_LOG.read(spark, data_dir, spread=True)
    checkpoint_table = Table(spark, f"{job_dir}/positions", positions.POSITION_SCHEMA)
    committed_offsets = positions.get_committed_positions(
        OFFSET_COMMITS.read(spark, data_dir), metric_topics
    )
    start_offsets = (
        checkpoint_table.read() if checkpoint_table.exists() else committed_offsets
    )

    changed_counts = overwrite_table(
        positions.compute_pending_count_updates(records, start_offsets),
        f"{job_dir}/changed",
    )
    for topic in metric_topics:
        sink.publish(
            topic, to_records(changed_counts.filter(col("metric_topic") == topic))
        )
    checkpoint_table.replace(
        positions.merge_max_positions(
            start_offsets, positions.get_end_positions(records, metric_topics)
        )
    )
    return changed_counts


def compact_metric_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact updates into a typed table of the latest value per key; quarantine malformed ones."""
    job_dir = job_folder(spark, "compact_metric_updates", output_dir)
    published_updates = METRIC_UPDATES.read(spark, data_dir)
    compacted, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            updates.compact_updates(published_updates), f"{job_dir}/metrics"
        ),
        lambda: overwrite_table(
            updates.find_malformed_updates(published_updates).distinct(),
            f"{job_dir}/quarantine",
        ),
    )
    return compacted


def metric_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and decreasing updates, and the time to final value, per key."""
    return updates.audit_updates(METRIC_UPDATES.read(spark, data_dir))


def reconcile_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose latest published value differs from a recount of the audited messages."""
    expected_metrics = compute_all_metrics(AUDIT_MESSAGES.read(spark, data_dir))
    return updates.find_discrepancies(
        AUDIT_UPDATES.read(spark, data_dir), expected_metrics
    )
