"""Consumer-side parsing, compaction and auditing of published metric updates.

An update has `update_seq`, `metric_topic`, `broker_time`, `record_key` and `record_value`. Rows
with the same `update_seq` are duplicates and are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    unix_millis,
    when,
)

from chatpulse.functions.metric_keys import (
    format_key,
    is_well_formed,
    parse_key_end_ms,
    parse_key_series,
    parse_key_start_ms,
)
from chatpulse.operators.ordered import get_block_id, with_previous_value
from chatpulse.operators.windowed import WINDOW_BOUNDS

UPDATE_KEY = ("metric_topic", "record_key")


def find_malformed_updates(updates: DataFrame) -> DataFrame:
    """Return the raw updates whose key or value cannot be parsed."""
    return updates.filter(~is_well_formed("record_key", "record_value"))


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse well-formed updates into their key, `count`, `update_seq` and `updated_ms`."""
    return updates.filter(is_well_formed("record_key", "record_value")).select(
        *UPDATE_KEY,
        col("record_value").try_cast("bigint").alias("count"),
        "update_seq",
        unix_millis("broker_time").alias("updated_ms"),
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest parsed, well-formed update per key, even if an earlier value was higher."""
    latest = [
        max_by(name, "update_seq").alias(name)
        for name in ("count", "update_seq", "updated_ms")
    ]
    return parse_updates(updates).groupBy(*UPDATE_KEY).agg(*latest)


def compact_updates(updates: DataFrame) -> DataFrame:
    """Return one row per key with its series, window, latest `count` and number of `updates`."""
    return (
        parse_updates(updates)
        .groupBy(*UPDATE_KEY)
        .agg(
            max_by("count", "update_seq").alias("count"),
            count_distinct("update_seq").alias("updates"),
        )
        .select(
            *UPDATE_KEY,
            parse_key_series("record_key").alias("series"),
            parse_key_start_ms("record_key").alias("window_start_ms"),
            parse_key_end_ms("record_key").alias("window_end_ms"),
            "count",
            "updates",
        )
    )


def audit_updates(updates: DataFrame) -> DataFrame:
    """Report each key's deviations from the sequence 1, 2, 3, ... and the delay of its last update.

    `skips` counts increases of more than 1 (lost updates). `repeats` and `setbacks` count unchanged
    and decreased values (job restarts). `settle_ms` is the time from window end to the last update.
    """
    lagged_df = with_previous_value(
        parse_updates(updates).distinct(),
        "previous",
        value="count",
        order_by=["update_seq"],
        within=UPDATE_KEY,
        blocks=[[get_block_id("update_seq")], [get_block_id("update_seq", level=2)]],
    )
    delta = col("count") - coalesce("previous", lit(0))
    return lagged_df.groupBy(*UPDATE_KEY).agg(
        count("*").alias("updates"),
        count_if(delta > 1).alias("skips"),
        count_if(delta == 0).alias("repeats"),
        count_if(delta < 0).alias("setbacks"),
        max_by("count", "update_seq").alias("last_count"),
        F.max("count").alias("peak_count"),
        (max_by("updated_ms", "update_seq") - parse_key_end_ms("record_key")).alias(
            "settle_ms"
        ),
    )


def find_discrepancies(updates: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Return the keys whose latest `published` value differs from the `recounted` value.

    `status` is `missing` if nothing was published, `unexpected` if nothing was counted, and
    otherwise `high` or `low`. Both sides are unioned and aggregated once, so partial aggregation
    reduces hot keys before the shuffle.
    """
    key = format_key("series", *WINDOW_BOUNDS).alias("record_key")
    expected_df = expected_counts.select(
        "metric_topic", key, col("count").alias("recounted")
    )
    published = col("published")
    recounted = col("recounted")
    status = when(published.isNull(), "missing").when(recounted == 0, "unexpected")
    return (
        parse_updates(updates)
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*UPDATE_KEY)
        .agg(
            max_by("count", "update_seq").alias("published"),
            coalesce(F.max("recounted"), lit(0)).alias("recounted"),
        )
        .filter(~published.eqNullSafe(recounted))
        .withColumn(
            "status", status.when(published > recounted, "high").otherwise("low")
        )
    )
