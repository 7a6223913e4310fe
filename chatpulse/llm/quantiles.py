"""Mergeable quantile sketches, stored as rows of bucket counts.

Buckets grow geometrically, so a bounded number of them gives quantile estimates within a fixed
relative error (Masson et al., "DDSketch", VLDB 2019). Sketches merge by summing counts, so the
result is independent of partitioning and task completion order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count values per group and `bucket`, clamping them to at least `MIN_INDEXABLE_VALUE`."""
    bucket = ceil(
        log(greatest(value_col, lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and one quantile column per named entry in `probabilities`."""
    group_window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(group_window.orderBy("bucket")) / F.sum("count").over(
        group_window
    )
    bucket_value = F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR)
    estimates = [
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    total = F.sum("count").alias("count")
    return (
        sketches.withColumn("reached", cdf).groupBy(*group_cols).agg(total, *estimates)
    )
