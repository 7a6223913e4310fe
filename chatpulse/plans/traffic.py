"""Time-series traffic and audience reports computed from the message archive."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.definitions import ACTIVE_USERS, SENDER_RETENTION_MS
from chatpulse.operators import senders, traffic
from chatpulse.sources.inputs import ARCHIVE
from chatpulse.sources.outputs import overwrite_table
from chatpulse.sources.workspace import job_folder


def window_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message rate, active users and top group for each 1-minute sliding window."""
    return traffic.compute_dashboard_metrics(ARCHIVE.read(spark, data_dir))


def metric_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metric rollups by minute, hour and day, counting each message once per grain."""
    job_dir = job_folder(spark, "metric_rollups", output_dir)
    return overwrite_table(
        traffic.compute_rollups(ARCHIVE.read(spark, data_dir)), f"{job_dir}/rollups"
    )


def dense_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message rate with zero-filled gaps and idle times, for charts and alerts."""
    return traffic.compute_gap_filled_rate(ARCHIVE.read(spark, data_dir))


def message_rate_spikes(
    spark: SparkSession, data_dir: str, baseline_minutes: int = 60, deviations: int = 3
) -> DataFrame:
    """Flag per-minute counts more than `deviations` standard deviations above the trailing mean."""
    return traffic.detect_spikes(
        ARCHIVE.read(spark, data_dir), baseline_minutes, deviations
    )


def distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders per 1-minute sliding window (`active_users` counts burst starts)."""
    return senders.distinct_senders(ARCHIVE.read(spark, data_dir), ACTIVE_USERS.windows)


def peak_concurrent_senders(
    spark: SparkSession, data_dir: str, presence_ms: int = SENDER_RETENTION_MS
) -> DataFrame:
    """Compute the peak number of concurrent senders per hour, for capacity planning."""
    return senders.compute_hourly_peak_concurrency(
        ARCHIVE.read(spark, data_dir), presence_ms
    )


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of senders grouped by their first active day."""
    return senders.retention(ARCHIVE.read(spark, data_dir))
