"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def get_top_n_per_group(
    df: DataFrame, limit: int, within: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank`.

    Spark pushes the `row_number` limit down before the shuffle, so each task shuffles at most
    `limit` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)
