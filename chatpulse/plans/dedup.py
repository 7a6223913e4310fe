"""Sender deduplication strategies and burst sessionization over the message archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chatpulse.definitions import SENDER_RETENTION_MS
from chatpulse.operators import bursts
from chatpulse.operators.dedup import Deduplicator
from chatpulse.sources.inputs import ARCHIVE

SAME_SENDER_AND_TEXT = (
    "IF(sender IS NULL OR content IS NULL, NULL, struct(sender, content))"
)
CANDIDATE_HORIZONS_MS = (2_000, 10_000, 60_000, 300_000, 3_600_000)

_SIGHTING = ("seq", "sender", "timestamp_ms")


def dedup_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate in event-time order, keeping the first message of each sender burst."""
    return Deduplicator().drop_repeats_in_time_order(ARCHIVE.read(spark, data_dir))


def dedup_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages within 30 seconds, either way, of an earlier arrival from the same sender."""
    return Deduplicator().mark_repeats(ARCHIVE.read(spark, data_dir).select(*_SIGHTING))


def dedup_with_expiry(
    spark: SparkSession, data_dir: str, retention_ms: int = SENDER_RETENTION_MS
) -> DataFrame:
    """Replay sender deduplication with a state TTL to show duplicates missed due to expiry."""
    return Deduplicator().with_verdicts(
        ARCHIVE.read(spark, data_dir).select(*_SIGHTING), retention_ms
    )


def dedup_custom_key(
    spark: SparkSession,
    data_dir: str,
    identity: str = SAME_SENDER_AND_TEXT,
    horizon_ms: int = 5_001,
) -> DataFrame:
    """Deduplicate with a custom key and horizon; the default key is sender and content.

    `identity` is the deduplication key, given as a SQL expression over the message columns.
    """
    deduplicator = Deduplicator(expr(identity), horizon_ms)
    return deduplicator.drop_repeats(ARCHIVE.read(spark, data_dir)).select(*_SIGHTING)


def dedup_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons_ms: Sequence[int] = CANDIDATE_HORIZONS_MS,
) -> DataFrame:
    """Count the messages kept per day under each candidate dedup horizon, to help tune it."""
    return bursts.sweep_dedup_horizons(ARCHIVE.read(spark, data_dir), horizons_ms)


def sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sender bursts as sessions with time range, message and group counts, and prior gap."""
    return bursts.aggregate_sender_bursts(ARCHIVE.read(spark, data_dir))
