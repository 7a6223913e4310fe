"""Data quality checks on the raw log: invalid records, suspect payloads, partition overcounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    unix_millis,
    when,
)

from chatpulse.definitions import ACTIVE_USERS
from chatpulse.functions.epoch import HOUR_MS, MINUTE_MS, floor_to, long_literal
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import burst_starts, filter_messages_with_sender
from chatpulse.operators.codec import (
    decode_records,
    find_invalid_records,
    decode_valid_messages,
)
from chatpulse.operators.windowed import sum_windows


class BadRecordError(ValueError):
    """Raised when strict ingestion encounters a record with an invalid payload."""

    def __init__(self, partition_id: int, record_offset: int, error: str):
        super().__init__(
            f"{error} payload in partition {partition_id} at offset {record_offset}"
        )
        self.partition_id = partition_id
        self.record_offset = record_offset
        self.error = error


def find_first_errors(records: DataFrame) -> DataFrame:
    """Return the first `error`, its `stop_offset` and the `invalid` count per failing partition."""
    return (
        find_invalid_records(records)
        .groupBy("partition_id")
        .agg(
            F.min("record_offset").alias("stop_offset"),
            min_by("error", "record_offset").alias("error"),
            count("*").alias("invalid"),
        )
    )


def raise_first_error(first_errors: DataFrame) -> None:
    """Raise `BadRecordError` for the lowest partition reported by `find_first_errors`, if any."""
    first_error = first_errors.orderBy("partition_id").first()
    if first_error is not None:
        raise BadRecordError(
            first_error.partition_id, first_error.stop_offset, first_error.error
        )


def get_records_before_first_error(
    records: DataFrame, first_errors: DataFrame
) -> DataFrame:
    """Return the records that precede the first invalid record in their partition."""
    is_before_error = isnull("stop_offset") | (
        col("record_offset") < col("stop_offset")
    )
    return (
        records.join(first_errors, "partition_id", "left")
        .filter(is_before_error)
        .select(*records.columns)
    )


def build_strict_ingest_report(
    records: DataFrame, first_errors: DataFrame
) -> DataFrame:
    """Report each partition's stop offset and its ingested, blocked and invalid record counts."""
    blocked_count = count_if(col("record_offset") >= col("stop_offset"))
    return (
        records.join(first_errors, "partition_id", "left")
        .groupBy("partition_id", "stop_offset")
        .agg(
            (count("*") - blocked_count).alias("ingested"),
            blocked_count.alias("blocked"),
            coalesce(F.max("invalid"), lit(0)).alias("invalid"),
        )
    )


def summarize_hourly_payload_quality(
    records: DataFrame, max_clock_lead_ms: int = MINUTE_MS
) -> DataFrame:
    """Count total, invalid and valid but suspect records per UTC hour of broker time."""
    broker_ms = unix_millis("broker_time")
    is_valid = isnull("error")
    quality_checks = {
        "invalid": ~is_valid,
        "default_time": col("time_form") == "absent",
        "quoted_time": col("time_form") == "quoted",
        "negative_time": col("timestamp_ms") < 0,
        "future_time": col("timestamp_ms") > broker_ms + max_clock_lead_ms,
        "null_sender": is_valid & isnull("sender"),
        "null_topics": is_valid & isnull("topics"),
    }
    issue_counts = [
        count_if(condition).alias(name) for name, condition in quality_checks.items()
    ]
    by_hour = decode_records(records).groupBy(
        floor_to(broker_ms, HOUR_MS).alias("hour_start_ms")
    )
    return by_hour.agg(count("*").alias("records"), *issue_counts)


def detect_clock_skew(
    records: DataFrame, max_lead_ms: int, max_delay_ms: int
) -> DataFrame:
    """Find non-null senders with an event time too far `ahead` of or `behind` its broker time.

    The `max_lead_ms` output column is the sender's maximum of event time minus broker time.
    """
    broker_ms = unix_millis("broker_time")
    event_ms = col("timestamp_ms")
    return (
        filter_messages_with_sender(decode_valid_messages(records))
        .groupBy("sender")
        .agg(
            count("*").alias("messages"),
            count_if(event_ms > broker_ms + max_lead_ms).alias("ahead"),
            count_if(event_ms < broker_ms - max_delay_ms).alias("behind"),
            F.max(event_ms - broker_ms).alias("max_lead_ms"),
        )
        .filter(col("ahead") + col("behind") > 0)
    )


def measure_partition_overcount(
    records: DataFrame, windows: Windows = ACTIVE_USERS.windows
) -> DataFrame:
    """Count active users per window, detecting bursts both per log partition and globally.

    Both scopes are evaluated in a single pass, so the log is decoded only once.
    """
    scopes = explode(array("partition_id", long_literal(None)))
    starts = burst_starts(
        decode_valid_messages(records).withColumn("scope", scopes), by=["scope"]
    )
    counts = {
        "partition_count": when(isnotnull("scope"), col("starts")).otherwise(0),
        "global_count": when(isnull("scope"), col("starts")).otherwise(0),
    }
    return sum_windows(starts, windows, counts)
