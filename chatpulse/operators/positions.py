"""Consumer positions in the input log, consumer lag and commit delays.

A position consists of `metric_topic` (the job), `partition_id` and `next_offset`. A job with no
position for a partition has not consumed any of its records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from chatpulse.functions.epoch import HOUR_MS, floor_to
from chatpulse.operators.codec import decode_valid_messages
from chatpulse.operators.metrics import METRIC_KEY, build_additive_updates
from chatpulse.operators.ordered import (
    get_block_id,
    choose_level_count,
    with_previous_value,
    with_preceding_aggregate,
)
from chatpulse.sources.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_count,
)

POSITION_KEY = ("metric_topic", "partition_id")
POSITION_SCHEMA = "metric_topic string, partition_id bigint, next_offset bigint"


def get_committed_positions(commits: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Return each job's latest committed offset per partition, even if that commit was a rewind."""
    latest = max_by("next_offset", "commit_seq").alias("next_offset")
    return (
        commits.filter(col("metric_topic").isin(*jobs))
        .groupBy(*POSITION_KEY)
        .agg(latest)
    )


def get_end_positions(records: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Return the positions each job would have after consuming all of `records`."""
    end_offsets = records.groupBy("partition_id").agg(
        (F.max("record_offset") + 1).alias("next_offset")
    )
    return end_offsets.select(explode(lit(list(jobs))).alias("metric_topic"), "*")


def merge_max_positions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of positions, keeping the highest offset per job and partition."""
    grouped_positions = left.unionByName(right).groupBy(*POSITION_KEY)
    return grouped_positions.agg(F.max("next_offset").alias("next_offset"))


def compute_consumer_lag(
    records: DataFrame, positions: DataFrame, jobs: Sequence[str]
) -> DataFrame:
    """Count `unread` records and measure their broker time span (`lag_ms`) per job and partition.

    Offsets have gaps, so this counts records instead of subtracting offsets.
    """
    broker_ms = unix_millis("broker_time")
    lag_ms = F.max(broker_ms) - F.min(when(col("is_unread"), broker_ms))
    job_records = records.withColumn("metric_topic", explode(lit(list(jobs))))
    return (
        _mark_unread(job_records, positions)
        .groupBy(*POSITION_KEY, "next_offset")
        .agg(
            count_if("is_unread").alias("unread"),
            coalesce(lag_ms, lit(0)).alias("lag_ms"),
        )
    )


def compute_commit_delays(
    records: DataFrame, commits: DataFrame, jobs: Sequence[str]
) -> DataFrame:
    """Compute the delay until records were first committed, per job and hour of broker time.

    `reopenings` counts how often a commit rewound a job to or before an already committed record,
    which puts that record at risk of being double counted.

    To avoid joining records to commits, both are unioned and sorted in blocks by descending
    offset. Each record then takes the summary of the next higher committed offset.
    """
    summary = struct("next_offset", "committed_ms", "reopenings").alias("summary")
    commit_summaries = _summarize_commits(commits, jobs).select(
        *POSITION_KEY, "falling", summary
    )
    job_records = records.select(
        explode(lit(list(jobs))).alias("metric_topic"),
        "partition_id",
        bitwise_not("record_offset").alias("falling"),
        unix_millis("broker_time").alias("broker_ms"),
    )
    merged = job_records.unionByName(commit_summaries, allowMissingColumns=True)
    merged = merged.withColumn("is_commit", isnotnull("summary"))
    order_by = ["falling", "is_commit"]
    wait_ms = col("above.committed_ms") - col("broker_ms")
    return (
        with_preceding_aggregate(
            merged, "above", "min", col("summary"), order_by, POSITION_KEY
        )
        .filter(~col("is_commit"))
        .groupBy("metric_topic", floor_to("broker_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(
            count("*").alias("records"),
            count_if(wait_ms.isNull()).alias("never_committed"),
            coalesce(F.sum("above.reopenings"), lit(0)).alias("reopenings"),
            avg(wait_ms).alias("mean_wait_ms"),
            F.max(wait_ms).alias("max_wait_ms"),
        )
    )


def _summarize_commits(commits: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Compute first `committed_ms` and `reopenings` for records just below each commit offset."""
    job_commits = commits.filter(col("metric_topic").isin(*jobs))
    blocks = [[get_block_id("commit_seq")], [get_block_id("commit_seq", level=2)]]
    lagged_df = with_previous_value(
        job_commits, "previous", "next_offset", ["commit_seq"], POSITION_KEY, blocks
    )

    # In descending order, a rewind's replay range starts at the old offset and ends at the new one.
    is_rewind = coalesce(col("previous") > col("next_offset"), lit(False))
    commit = struct("commit_seq", unix_millis("committed_at").alias("ms")).alias(
        "commit"
    )
    delta = (-is_rewind.cast("int")).alias("step")
    commit_offsets = lagged_df.select(*POSITION_KEY, "next_offset", commit, delta)
    rewind_starts = lagged_df.filter(is_rewind).select(
        *POSITION_KEY, "previous", lit(None), lit(1)
    )
    offsets, row_count = materialize_with_count(
        commit_offsets.union(rewind_starts)
        .groupBy(*POSITION_KEY, "next_offset")
        .agg(F.min("commit").alias("commit"), F.sum("step").alias("step"))
        .withColumn("falling", bitwise_not("next_offset"))
    )
    window_args = {
        "order_by": ["falling"],
        "within": POSITION_KEY,
        "levels": choose_level_count(row_count),
    }
    offsets = with_preceding_aggregate(
        offsets, "first", "min", col("commit"), **window_args
    )
    offsets = with_preceding_aggregate(
        offsets, "open", "sum", col("step"), **window_args
    )
    first_ms = least("commit", "first")["ms"]
    rewind_count = col("open") + col("step")
    return materialize(
        offsets.withColumns({"committed_ms": first_ms, "reopenings": rewind_count})
    )


def compute_pending_count_updates(
    records: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the message and group counts that unread records will increment.

    `added` is the increment and `count` is the resulting total.
    """
    return (
        _mark_unread(build_additive_updates(decode_valid_messages(records)), positions)
        .groupBy(*METRIC_KEY)
        .agg(count("*").alias("count"), count_if("is_unread").alias("added"))
        .filter(col("added") > 0)
    )


def _mark_unread(df: DataFrame, positions: DataFrame) -> DataFrame:
    is_unread = isnull("next_offset") | (col("record_offset") >= col("next_offset"))
    joined = df.join(materialize_lookup_table(positions), list(POSITION_KEY), "left")
    return joined.withColumn("is_unread", is_unread)
