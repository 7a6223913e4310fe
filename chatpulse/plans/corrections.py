"""Delete messages or recover quarantined records in stored tables, and correct the stored metrics.

Each job creates its tables on the first run, and later runs with the same `output_dir` update them.
A correction writes the metrics first and the messages last, both at the messages' next version. If
it fails between the writes, the next run reuses that version and replaces the failed run's metrics.
"""

import logging
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit

from chatpulse.operators.codec import (
    MESSAGES,
    QUARANTINE,
    get_record_destination,
    classify_records,
)
from chatpulse.operators.metrics import (
    METRIC_KEY,
    METRIC_SCHEMA,
    compute_additive_metrics,
    compute_all_metrics,
)
from chatpulse.sources.concurrency import run_concurrently
from chatpulse.sources.inputs import ARCHIVE, RAW_LOG
from chatpulse.sources.outputs import KeyedTable, Table
from chatpulse.sources.workspace import job_folder, materialize

SENDER_BUCKETS = 64

logger = logging.getLogger(__name__)


def erase_senders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    senders: Sequence[str] = ("relay-bot", "guest"),
) -> DataFrame:
    """Delete senders from the `messages` table and retract their messages from `metrics`.

    Every metric is additive across senders, so the decrements are computed from the erased messages
    alone; `removed` holds their running total. The archive is partitioned by sender bucket, and
    only the affected buckets are read and rewritten. Erasing a sender is idempotent.
    """
    if isinstance(senders, str):
        raise TypeError("senders must be a list of names")
    job_dir = job_folder(spark, "erase_senders", output_dir)
    bucket = coalesce(crc32(col("sender").cast("binary")) % SENDER_BUCKETS, lit(-1))
    messages = Table(spark, f"{job_dir}/messages", ARCHIVE.schema, part=bucket)
    metrics = KeyedTable(
        spark, f"{job_dir}/metrics", f"{METRIC_SCHEMA}, removed bigint", METRIC_KEY
    )
    if not (messages.exists() and metrics.exists()):
        archive_df = ARCHIVE.read(spark, data_dir)
        counts_df = compute_all_metrics(archive_df).withColumn(
            "removed", lit(0).cast("bigint")
        )
        run_concurrently(
            spark,
            lambda: messages.replace(archive_df, 0),
            lambda: metrics.replace(counts_df, 0),
        )

    version = messages.next_version()
    affected_buckets = {
        str(zlib.crc32(sender.encode()) % SENDER_BUCKETS) for sender in senders
    }
    affected_df = messages.read(parts=lambda partition: partition in affected_buckets)
    should_erase = coalesce(col("sender").isin(list(senders)), lit(False))
    decrements_df = compute_all_metrics(affected_df.filter(should_erase))
    corrected_df = _apply_count_corrections(
        metrics.read(before=version), decrements_df, "removed", sign=-1
    )
    metrics.upsert(corrected_df, version, delete=col("count") == 0)
    messages.rewrite(affected_df.filter(~should_erase), affected_buckets, version)
    metrics.compact_if_due()
    if unpurged_dirs := messages.purge():
        logger.warning(
            "delete these folders of earlier runs to complete the erasure: %s",
            unpurged_dirs,
        )
    return metrics.read()


def redrive_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover records quarantined due to producer schema drift and add them to the metrics.

    A record is recovered if it is valid after dropping unknown fields and coercing a single group
    to a list. One write moves it from the `quarantine` partition of the `records` table to the
    `messages` partition. Returns the metric rows with a positive `recovered` count.
    """
    job_dir = job_folder(spark, "redrive_quarantine", output_dir)
    raw_log_df = RAW_LOG.read(spark, data_dir, spread=True)
    classified_df = classify_records(raw_log_df)
    records = Table(
        spark,
        f"{job_dir}/records",
        classified_df.schema,
        get_record_destination(),
        gather=False,
    )
    metrics_schema = f"{METRIC_SCHEMA}, recovered bigint"
    metrics = KeyedTable(spark, f"{job_dir}/metrics", metrics_schema, METRIC_KEY)
    if not records.exists():
        records.replace(classified_df, 0)
    if not metrics.exists():
        counts_df = compute_additive_metrics(
            records.read(parts=lambda partition: partition == MESSAGES)
        )
        metrics.replace(counts_df.withColumn("recovered", lit(0).cast("bigint")), 0)

    version = records.next_version()
    quarantined_df = records.read(
        parts=lambda partition: partition == QUARANTINE
    ).select(*raw_log_df.columns)
    reprocessed_df = materialize(classify_records(quarantined_df, repair=True))
    increments_df = compute_additive_metrics(reprocessed_df.filter(isnull("error")))
    corrected_df = _apply_count_corrections(
        metrics.read(before=version), increments_df, "recovered", sign=1
    )
    metrics.upsert(corrected_df, version)
    records.rewrite(reprocessed_df, [QUARANTINE], version)
    metrics.compact_if_due()
    return metrics.read().filter(col("recovered") > 0)


def _apply_count_corrections(
    stored_df: DataFrame, counts: DataFrame, total_col: str, sign: int
) -> DataFrame:
    """Add `sign` times `counts` to the stored counts and return only the updated or new rows.

    `total_col` holds the running total of the unsigned corrections.
    """
    return (
        counts.withColumnRenamed("count", "change")
        .join(stored_df, list(METRIC_KEY), "left")
        .fillna(0, ["count", total_col])
        .withColumn("count", col("count") + sign * col("change"))
        .withColumn(total_col, col(total_col) + col("change"))
    )
