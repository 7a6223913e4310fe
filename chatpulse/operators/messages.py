"""Row-level message transformations for event time and group mentions.

A message has `sender`, `content`, `timestamp_ms`, `topics` (the groups it mentions) and `topic`
(the room it was posted in). Names are never trimmed, case-folded or normalised. All functions
support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    posexplode,
    timestamp_millis,
)

from chatpulse.functions.epoch import DAY_MS, END_OF_YEAR_9999_MS, floor_div


def countable(messages: DataFrame) -> DataFrame:
    """Return the messages included in metrics: those with a non-negative timestamp."""
    return messages.filter(col("timestamp_ms") >= 0)


def has_valid_timestamp() -> Column:
    """Check whether a message's timestamp falls between 1970 and the end of the year 9999."""
    return col("timestamp_ms").between(0, END_OF_YEAR_9999_MS)


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add `event_time` and UTC `event_date` from the sender's timestamp; drop invalid times."""
    return messages.filter(has_valid_timestamp()).withColumns(
        {
            "event_time": timestamp_millis("timestamp_ms"),
            "event_date": date_from_unix_date(
                floor_div("timestamp_ms", DAY_MS).cast("int")
            ),
        }
    )


def explode_topics(messages: DataFrame) -> DataFrame:
    """Explode `topics` into `position` and `group_name`, keeping null elements."""
    exploded_topics = posexplode("topics").alias("position", "group_name")
    return countable(messages).select("*", exploded_topics).drop("topics")


def mentions(messages: DataFrame) -> DataFrame:
    """Return one row per mention (a non-null element of `topics`), including duplicates."""
    return explode_topics(messages).filter(col("group_name").isNotNull())


def count_message_mentions() -> Column:
    """Count the mentions in a message."""
    return coalesce(array_size(array_compact("topics")), lit(0))


def get_distinct_groups() -> Column:
    """Return the distinct groups that a message mentions, in order of first appearance."""
    return array_except("topics", array(lit(None).cast("string")))
