"""Running aggregates and lag over groups too large for one task.

A window function sorts each partition in a single task. That does not scale to a running maximum
over a whole table, or to a skewed key with a third of all rows. These functions split the sort key
range into blocks, apply the window function per block, and repeat on one summary row per block.
A block spans 2**22 sort key values. Since those are unique, a block has at most that many rows
regardless of their distribution, and three levels cover the full bigint range.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    least,
    lit,
    shiftright,
)

from chatpulse.functions.epoch import as_column

BLOCK_BITS = 22
LEVELS_FOR_ANY_BIGINT = 3


def get_block_id(sort_key: Column | str, level: int = 1) -> Column:
    """Return the ID of the block containing `sort_key`, or of its parent block at level 2."""
    return shiftright(as_column(sort_key).cast("bigint"), level * BLOCK_BITS)


def choose_level_count(row_count: int) -> int:
    """Return the number of levels for a known row count: one if the rows fit in a single block."""
    return 1 if row_count <= 2**BLOCK_BITS else LEVELS_FOR_ANY_BIGINT


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_name: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    levels: int = LEVELS_FOR_ANY_BIGINT,
) -> DataFrame:
    """Add the `min`, `max` or `sum` of `value` over all preceding rows.

    With no preceding rows, the result is null for `min` and `max`, and 0 for `sum`.

    Rows are partitioned by the `within` columns, which must be non-null. The first `order_by`
    column must be an integer, such as an arrival sequence number; the rest break ties among the
    few rows that share it. Fewer `levels` give the same result in fewer stages.
    """
    aggregate, combine = _AGGREGATE_FUNCTIONS[agg_name]

    def aggregate_preceding(*partition_cols: str) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return aggregate(value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    if levels == 1:
        return df.withColumn(
            output_col, combine(lit(None), aggregate_preceding(*within))
        )

    block_col = f"_block{levels}"
    carry_col = f"_carry{levels}"
    blocked_df = df.withColumn(block_col, get_block_id(order_by[0]))
    block_totals = blocked_df.groupBy(block_col, *within).agg(
        aggregate(value).alias("_total")
    )
    preceding_totals = with_preceding_aggregate(
        block_totals,
        carry_col,
        agg_name,
        col("_total"),
        [block_col],
        within,
        levels - 1,
    )
    return (
        blocked_df.withColumn(output_col, aggregate_preceding(block_col, *within))
        .join(preceding_totals.drop("_total"), [block_col, *within], "left")
        .select(*df.columns, combine(col(carry_col), col(output_col)).alias(output_col))
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


_AGGREGATE_FUNCTIONS = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, _null_safe_add),
}


def with_previous_value(
    df: DataFrame,
    output_col: str,
    value: str,
    order_by: Sequence[str],
    within: Sequence[str],
    blocks: Sequence[Sequence[Column | str]],
) -> DataFrame:
    """Add the previous row's `value`, like `lag`, or null for the first row of a group.

    `value` must be non-null. `blocks` lists partition keys, from finest to coarsest, that split a
    group into blocks of consecutive rows. Each row's predecessor is resolved in the finest block
    containing both, so only the first row of each block is passed to the next level.
    """
    unresolved_df = df.withColumn("_last", col(value))
    resolved_dfs = []
    for block_cols in blocks:
        block_window = Window.partitionBy(*block_cols, *within).orderBy(*order_by)
        full_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged_df = unresolved_df.withColumns(
            {
                output_col: lag("_last").over(block_window),
                "_last": last("_last").over(full_window),
            }
        )
        resolved_dfs.append(lagged_df.filter(col(output_col).isNotNull()))
        unresolved_df = lagged_df.filter(col(output_col).isNull())
    group_window = Window.partitionBy(*within).orderBy(*order_by)
    resolved_dfs.append(
        unresolved_df.withColumn(output_col, lag("_last").over(group_window))
    )
    return reduce(DataFrame.unionByName, resolved_dfs).drop("_last")
