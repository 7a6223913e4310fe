"""Compute backfill changes to an archive and its derived counts from redelivered messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from chatpulse.definitions import ACTIVE_USERS, BURST_GAP_MS
from chatpulse.functions.epoch import floor_div
from chatpulse.operators.bursts import burst_starts, filter_messages_with_sender
from chatpulse.operators.metrics import METRIC_KEY, compute_additive_metrics
from chatpulse.operators.windowed import sum_windows


def find_missed_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming messages whose `seq` is not in `existing`, deduplicated by `seq`."""
    missed = incoming.dropDuplicates(["seq"]).join(
        existing.select("seq"), "seq", "left_anti"
    )
    return missed.select(*incoming.columns)


def compute_backfilled_counts(stored_counts: DataFrame, missed: DataFrame) -> DataFrame:
    """Return corrected rows for message and group counts that lack some `missed` messages.

    A stored row's `added` column records how much of its `count` was backfilled. That part is
    replaced rather than incremented, so the update is idempotent. Up-to-date rows are omitted.
    """
    missed_counts = compute_additive_metrics(missed).withColumnRenamed(
        "count", "now_added"
    )
    corrected_count = col("count") - col("added") + col("now_added")
    return (
        missed_counts.join(stored_counts, list(METRIC_KEY), "left")
        .fillna(0, ["count", "added"])
        .filter(col("now_added") != col("added"))
        .select(
            *METRIC_KEY, corrected_count.alias("count"), col("now_added").alias("added")
        )
    )


def compute_active_user_corrections(archive: DataFrame, missed: DataFrame) -> DataFrame:
    """Return the per-window `count` delta that `missed` messages add to the archive's active users.

    A missed message can start a burst, move a burst's start or merge two bursts, so the delta can
    be negative. It only affects its sender's messages within one gap, so burst starts are computed
    on just that part of the archive, with and without it. Bursts truncated by this filter get the
    same incorrect start in both cases, so the errors cancel out.
    """
    bucket = floor_div("timestamp_ms", BURST_GAP_MS)
    nearby_buckets = explode(sequence(bucket - 1, bucket + 1)).alias("cell")
    affected_keys = filter_messages_with_sender(missed).select("sender", nearby_buckets)
    affected = filter_messages_with_sender(archive).withColumn("cell", bucket)
    affected = affected.join(affected_keys.distinct(), ["sender", "cell"], "left_semi")

    both_signs = explode(lit([-1, 1])).alias("sign")
    signed_archive = affected.select("sender", "timestamp_ms", both_signs)
    signed_missed = missed.select("sender", "timestamp_ms", lit(1).alias("sign"))
    starts = burst_starts(signed_archive.unionByName(signed_missed), by=["sign"])
    return sum_windows(
        starts, ACTIVE_USERS.windows, {"count": col("sign") * col("starts")}
    )
