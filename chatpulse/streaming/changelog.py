"""Generate a changelog with every intermediate value of a streaming count.

Counts are computed once per micro-batch. Each event increments a count by one, so the intermediate
values can be derived from the new total and the batch's delta without sorting events.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, sequence

from chatpulse.functions.epoch import long_literal
from chatpulse.operators.windowed import WINDOW_BOUNDS

_KEY = ["series", *WINDOW_BOUNDS]
_VALUES_PER_ARRAY = 65_536


def every_update(updated_counts: DataFrame) -> DataFrame:
    """Expand each updated window into one row per value from `count - added + 1` to `count`.

    A log only preserves order per writer, so one task emits all of a key's values in ascending
    order. Only totals are shuffled; values are generated as they are written, in constant memory.
    """
    first_count = col("count") - col("added") + 1
    chunk_starts = sequence(first_count, "count", long_literal(_VALUES_PER_ARRAY))
    chunk_values = sequence(
        "run_start", least("count", col("run_start") + _VALUES_PER_ARRAY - 1)
    )
    # The totals are small but expensive to expand, so AQE must not coalesce their partitions.
    repartitioned = updated_counts.repartition(
        updated_counts.sparkSession.sparkContext.defaultParallelism, *_KEY
    )
    chunks = repartitioned.withColumn("run_start", explode(chunk_starts))
    return chunks.select(*_KEY, explode(chunk_values).alias("count"))
