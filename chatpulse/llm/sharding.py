"""Shuffle a corpus into shards stratified by source.

Rows within each source are shuffled by a seeded hash, and row r of n gets the fractional rank
(r + phase) / n. Sorting by that fraction interleaves the sources evenly, so every contiguous range,
including every shard and every prefix of a shard, matches the overall source mixture.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from chatpulse.functions.epoch import floor_div
from chatpulse.llm.columns import (
    get_range_bucket_count,
    hash_row,
    null_safe_hash,
    get_unused_column_name,
)
from chatpulse.sources.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_count,
)

_COPIES_PER_TASK = 100_000


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` within that shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some shards are empty. The
    result depends only on the seed and row values, not on row order or partitioning. Null is
    treated as a separate source. Duplicate rows are preserved and shuffled independently. Existing
    `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    key_col = get_unused_column_name(df)
    keyed_df = df.withColumn(key_col, hash_row(df))
    key_counts = keyed_df.groupBy(
        col(key_col).alias("key"), null_safe_hash(source_col).alias("stratum")
    ).count()
    key_counts = materialize(key_counts)
    distinct_df = keyed_df.dropDuplicates([key_col])
    assignments = _assign_shard_slots(key_counts, num_shards, seed).withColumnRenamed(
        "key", key_col
    )
    is_overflow = col("copy") > _COPIES_PER_TASK
    sharded_df = distinct_df.join(
        assignments.filter(~is_overflow).drop("copy"), key_col
    )

    # Join heavily duplicated rows to their remaining slots through a lookup table, so a hot key
    # does not send all of its copies to one task.
    hot_keys = key_counts.filter(col("count") > _COPIES_PER_TASK).select(
        col("key").alias(key_col)
    )
    if not hot_keys.isEmpty():
        hot_rows = materialize_lookup_table(
            distinct_df.join(hot_keys, key_col, "left_semi")
        )
        sharded_df = sharded_df.union(
            hot_rows.join(assignments.filter(is_overflow).drop("copy"), key_col)
        )
    return sharded_df.drop(key_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as a new Parquet dataset partitioned by `shard`.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_shard_slots(key_counts: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a `shard` and `slot` to each `copy` of a `key`, numbered from 1 to its `count`."""
    chunk_starts = sequence(lit(1), "count", lit(_COPIES_PER_TASK))
    copy_numbers = sequence(
        "first", least("count", col("first") + _COPIES_PER_TASK - 1)
    )
    chunks = key_counts.withColumn("first", explode(chunk_starts)).repartition(
        "key", "first"
    )
    copies = chunks.withColumn("copy", explode(copy_numbers))
    randomized_df, total_rows = materialize_with_count(
        copies.select(
            "key",
            "stratum",
            "copy",
            _hash_to_uniform(seed, "key", "copy").alias("fraction"),
        )
    )
    # A per-source phase offset prevents rows of many small sources from getting the same fraction.
    fraction = (col("rank") + _hash_to_uniform(seed, "stratum")) / col("group_size")
    stratified_df = _with_group_rank(randomized_df, within=["stratum"]).select(
        "key", "copy", fraction.alias("fraction")
    )

    shard = floor_div(col("rank") * num_shards, max(total_rows, 1))
    first_rank = floor_div(shard * total_rows + num_shards - 1, num_shards)
    assignment_cols = shard.cast("int").alias("shard"), (
        col("rank") - first_rank
    ).alias("slot")
    return _with_group_rank(materialize(stratified_df), within=[]).select(
        "key", "copy", *assignment_cols
    )


def _hash_to_uniform(seed: int, *cols: str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)


def _with_group_rank(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add `group_size` and a zero-based `rank` ordered by `fraction` within each group.

    Fractions are uniformly distributed, so equal-width ranges split any group into balanced
    buckets. Each bucket is sorted independently, and only bucket counts are summed over the group.
    """
    bucket = floor(col("fraction") * get_range_bucket_count(df.sparkSession))
    bucketed_df = df.withColumn("cell", bucket)
    bucket_key = [*within, "cell"]
    group_window = Window.partitionBy(*within)
    bucket_offsets = (
        bucketed_df.groupBy(*bucket_key)
        .count()
        .select(
            *bucket_key,
            (F.sum("count").over(group_window.orderBy("cell")) - col("count")).alias(
                "rows_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("fraction", "key", "copy")
    )
    joined_df = bucketed_df.join(materialize_lookup_table(bucket_offsets), bucket_key)
    return joined_df.withColumn("rank", col("rows_before") + row_number - 1)
