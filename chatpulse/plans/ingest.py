"""Batch jobs that convert between raw JSON and typed messages, and report on raw log quality."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.functions.epoch import DAY_MS, MINUTE_MS
from chatpulse.operators import log_quality
from chatpulse.operators.codec import (
    MESSAGE_COLUMNS,
    get_record_destination,
    encode_messages,
    classify_records,
    decode_valid_messages,
)
from chatpulse.sources.inputs import ARCHIVE, RAW_LOG
from chatpulse.sources.outputs import Table, overwrite_table, write_lines
from chatpulse.sources.workspace import job_folder, materialize_lookup_table

_POSITION = ("partition_id", "record_offset")


def ingest_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the raw log into typed messages and quarantine invalid records with their payloads.

    Each payload is validated once. A single write populates the `messages` and `quarantine`
    partitions of the `records` table, and a rerun overwrites both. Returns one row per record,
    read back from both partitions.
    """
    job_dir = job_folder(spark, "ingest_messages", output_dir)
    classified_records = classify_records(RAW_LOG.read(spark, data_dir, spread=True))
    records_table = Table(
        spark,
        f"{job_dir}/records",
        classified_records.schema,
        get_record_destination(),
        gather=False,
    )
    return records_table.replace(classified_records).select(
        *_POSITION, "error", *MESSAGE_COLUMNS
    )


def ingest_until_first_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Ingest each partition up to its first invalid record and report how many records are blocked.

    With `fail_on_error`, an invalid record raises `BadRecordError` instead, and nothing is written.
    """
    records = RAW_LOG.read(spark, data_dir, spread=True).select(*_POSITION, "payload")
    first_errors = materialize_lookup_table(log_quality.find_first_errors(records))
    if fail_on_error:
        log_quality.raise_first_error(first_errors)
    job_dir = job_folder(spark, "ingest_until_first_error", output_dir)
    overwrite_table(
        decode_valid_messages(
            log_quality.get_records_before_first_error(records, first_errors)
        ),
        f"{job_dir}/messages",
    )
    return log_quality.build_strict_ingest_report(records, first_errors)


def export_messages_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as JSON Lines in the input format, for log backfills or downstream use.

    A rerun overwrites the export. Returns each message's `seq` and `payload`.
    """
    job_dir = job_folder(spark, "export_messages_json", output_dir)
    encoded = encode_messages(ARCHIVE.read(spark, data_dir))
    write_lines(encoded.select("payload"), f"{job_dir}/export")
    return encoded


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of records that are invalid, or valid but likely to distort metrics."""
    return log_quality.summarize_hourly_payload_quality(
        RAW_LOG.read(spark, data_dir, spread=True)
    )


def sender_clock_faults(
    spark: SparkSession,
    data_dir: str,
    max_lead_ms: int = MINUTE_MS,
    max_delay_ms: int = DAY_MS,
) -> DataFrame:
    """List senders with forward clock skew or messages that arrive too late to be counted."""
    records = RAW_LOG.read(spark, data_dir, spread=True)
    return log_quality.detect_clock_skew(records, max_lead_ms, max_delay_ms)


def partition_dedup_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the active user overcount caused by keeping deduplication state per log partition."""
    return log_quality.measure_partition_overcount(
        RAW_LOG.read(spark, data_dir, spread=True)
    )
