"""Build the changelog of a windowed count: one running count per event and window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chatpulse.functions.windows import Windows
from chatpulse.operators.ordered import with_preceding_aggregate
from chatpulse.operators.windowed import explode_windows


def build_count_changelog(
    events: DataFrame,
    windows: Windows,
    by: Sequence[str] = (),
    order_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return one row per event and window, with the window's running `count` including that event.

    `order_by` starts with the arrival sequence number; further columns break ties within a message.
    Windows are range-partitioned by sequence number, so a skewed window is spread over many tasks.
    """
    updates = explode_windows(events, windows)
    window_keys = ["window_start_ms", *by]
    numbered = with_preceding_aggregate(
        updates, "count", "sum", lit(1), order_by, window_keys
    )
    return numbered.withColumn("count", col("count") + 1)
