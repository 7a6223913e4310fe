"""Apply a backfill batch of messages to the stored archive and counts.

Each job initializes its table from the archive on the first run. Later runs with the same
`output_dir` only apply the backfill. Reapplying a batch is idempotent, and new batches accumulate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chatpulse.operators import backfill
from chatpulse.operators.metrics import (
    METRIC_KEY,
    METRIC_SCHEMA,
    active_users,
    compute_additive_metrics,
)
from chatpulse.operators.windowed import WINDOW_BOUNDS, count_differences
from chatpulse.sources.inputs import ARCHIVE, BACKFILL, MESSAGE_SCHEMA
from chatpulse.sources.outputs import KeyedTable, Table
from chatpulse.sources.workspace import job_folder, materialize

WINDOW_COUNT_SCHEMA = "window_start_ms bigint, window_end_ms bigint, count bigint"

_MISSED_SCHEMA = "seq bigint, sender string, timestamp_ms bigint, topics array<string>"


def merge_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append backfill messages missing from the archive to the `messages` table.

    Messages are deduplicated by `seq`, and the archived version takes precedence.
    """
    folder = job_folder(spark, "merge_backfill", output_dir)
    table = Table(spark, f"{folder}/messages", f"{MESSAGE_SCHEMA}, origin string")
    if not table.exists():
        table.replace(
            ARCHIVE.read(spark, data_dir).withColumn("origin", lit("archive"))
        )
    missed_messages = backfill.find_missed_messages(
        BACKFILL.read(spark, data_dir), table.read()
    )
    table.append(missed_messages.withColumn("origin", lit("backfill")))
    return table.read()


def merge_backfill_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a backfill to the stored message and group counts, upserting only affected windows."""
    folder = job_folder(spark, "merge_backfill_counts", output_dir)
    table = KeyedTable(
        spark, f"{folder}/metrics", f"{METRIC_SCHEMA}, added bigint", METRIC_KEY
    )
    if not table.exists():
        counts = compute_additive_metrics(ARCHIVE.read(spark, data_dir))
        table.replace(counts.withColumn("added", lit(0).cast("bigint")))
    table.upsert(
        backfill.compute_backfilled_counts(
            table.read(), _accumulate_missed_messages(spark, data_dir, folder)
        )
    )
    table.compact_if_due()
    return table.read()


def repair_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct stored active user counts for a backfill and return the windows this run changed.

    Counts can increase or decrease. Windows whose count drops to 0 are deleted from `active_users`.
    """
    folder = job_folder(spark, "repair_active_users", output_dir)
    archive = ARCHIVE.read(spark, data_dir)
    table = KeyedTable(
        spark, f"{folder}/active_users", WINDOW_COUNT_SCHEMA, WINDOW_BOUNDS
    )
    baseline_table = Table(spark, f"{folder}/archived", WINDOW_COUNT_SCHEMA)
    if not table.exists():
        table.replace(baseline_table.replace(active_users(archive)))

    corrections = backfill.compute_active_user_corrections(
        archive, _accumulate_missed_messages(spark, data_dir, folder)
    )
    corrected_counts = baseline_table.read().unionByName(corrections)
    changes = materialize(count_differences(table.read(), corrected_counts))
    table.upsert(
        changes.withColumn("count", col("new_count")), delete=col("count") == 0
    )
    table.compact_if_due()
    return changes


def _accumulate_missed_messages(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Append this backfill's new messages to the `missed` table and return the full table."""
    table = Table(spark, f"{folder}/missed", _MISSED_SCHEMA)
    existing_keys = (
        ARCHIVE.read(spark, data_dir).select("seq").union(table.read().select("seq"))
    )
    table.append(
        backfill.find_missed_messages(BACKFILL.read(spark, data_dir), existing_keys)
    )
    return table.read()
