"""Jobs that replay the archive in arrival order to simulate how streaming jobs handle late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatpulse.definitions import (
    ACTIVE_USERS,
    GROUP_TRENDS,
    MESSAGE_RATE,
    SENDER_RETENTION_MS,
)
from chatpulse.operators import lateness
from chatpulse.operators.dedup import Deduplicator
from chatpulse.operators.messages import mentions
from chatpulse.operators.metrics import active_users
from chatpulse.operators.windowed import count_differences
from chatpulse.sources.inputs import ARCHIVE
from chatpulse.sources.workspace import materialize

CANDIDATE_GRACES_MS = (
    0,
    10_000,
    30_000,
    60_000,
    600_000,
    3_600_000,
    MESSAGE_RATE.default_grace_ms,
)


def late_replay_message_rate(
    spark: SparkSession, data_dir: str, grace_ms: int = MESSAGE_RATE.default_grace_ms
) -> DataFrame:
    """Simulate the streaming message rate and count the late messages dropped per window."""
    return lateness.replay_counts(
        ARCHIVE.read(spark, data_dir), MESSAGE_RATE.windows, grace_ms
    )


def late_replay_group_trends(
    spark: SparkSession, data_dir: str, grace_ms: int = GROUP_TRENDS.default_grace_ms
) -> DataFrame:
    """Simulate the streaming group counts and count the late mentions dropped per window.

    Only messages with a mention reach the aggregation, so only they advance its stream time.
    """
    events = mentions(ARCHIVE.read(spark, data_dir)).withColumnRenamed(
        "group_name", "series"
    )
    return lateness.replay_counts(events, GROUP_TRENDS.windows, grace_ms, by=["series"])


def late_replay_active_users(
    spark: SparkSession,
    data_dir: str,
    grace_ms: int = ACTIVE_USERS.default_grace_ms,
    retention_ms: int = SENDER_RETENTION_MS,
) -> DataFrame:
    """Simulate the streaming active user counts with both the state TTL and the grace period.

    Only deduplicated messages reach the aggregation, so only they advance its stream time.
    """
    deduplicated = Deduplicator().drop_recent_repeats(
        ARCHIVE.read(spark, data_dir), retention_ms
    )
    events = materialize(deduplicated.select("seq", "timestamp_ms"))
    return lateness.replay_counts(events, ACTIVE_USERS.windows, grace_ms)


def live_active_user_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List windows whose streaming and batch active user counts differ and need republishing.

    Streaming overcounts when dedup state has expired and undercounts when windows have closed.
    """
    batch_counts = active_users(ARCHIVE.read(spark, data_dir))
    differences = count_differences(
        late_replay_active_users(spark, data_dir), batch_counts
    )
    return differences.withColumnsRenamed(
        {"old_count": "live_count", "new_count": "recount"}
    )


def late_message_audit(
    spark: SparkSession, data_dir: str, grace_ms: int = 30_000
) -> DataFrame:
    """List late messages dropped from at least one message-rate window under the grace period."""
    messages = ARCHIVE.read(spark, data_dir).select("seq", "sender", "timestamp_ms")
    return lateness.find_late_messages(messages, MESSAGE_RATE.windows, grace_ms)


def grace_period_sweep(
    spark: SparkSession, data_dir: str, graces_ms: Sequence[int] = CANDIDATE_GRACES_MS
) -> DataFrame:
    """Measure streaming message-rate data loss for each candidate grace period, to help tune it."""
    return lateness.sweep_grace_periods(
        ARCHIVE.read(spark, data_dir), MESSAGE_RATE.windows, graces_ms
    )


def stream_time_jumps(
    spark: SparkSession, data_dir: str, min_jump_ms: int = SENDER_RETENTION_MS
) -> DataFrame:
    """Find messages that advance stream time by more than `min_jump_ms`.

    These jumps are often caused by clock skew and make subsequent messages appear late.
    """
    messages = ARCHIVE.read(spark, data_dir).select("seq", "sender", "timestamp_ms")
    return lateness.find_stream_time_jumps(messages, min_jump_ms)
