"""Time-bounded deduplication on an arbitrary key.

A message is a duplicate if an earlier message with the same key (`identity`) falls within the
horizon around it. The earlier message may itself be a duplicate, so a key that keeps appearing
stays suppressed. Messages with a null key are never duplicates.

No step sorts or self-joins all messages for a key. Event time is split into buckets (`_cell`) so
narrow that only the first message in each can be kept, and it only needs checking against the two
adjacent buckets. Those are pre-aggregated to one *occurrence* per millisecond, so group size is
bounded by the horizon regardless of message volume.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from chatpulse.definitions import SENDER_HORIZON_MS, SENDER_RETENTION_MS
from chatpulse.functions.epoch import LONG_MIN, as_column, saturating_add, floor_div
from chatpulse.operators.lateness import with_stream_time
from chatpulse.operators.messages import countable
from chatpulse.operators.ranking import get_top_n_per_group

_HORIZONS_PER_BLOCK = 4


@dataclass(frozen=True, eq=False)
class Deduplicator:
    """Deduplicate messages by key within a time horizon.

    Attributes:
        identity: the deduplication key, as a column name or expression.
        horizon_ms: the width of the time range searched. Half of it, rounded down, lies before the
            message and the rest after it; both ends are inclusive.
        order_by: the integer column that defines arrival order.
        within: non-null columns, such as a log partition, whose groups are deduplicated
            independently. Together with `order_by` they uniquely identify a row.

    Methods that accept `prior_state` treat its rows (`within`, `identity`, `timestamp_ms`) as
    occurrences preceding the first message, so a stream can be deduplicated batch by batch.
    """

    identity: Column | str = "sender"
    horizon_ms: int = SENDER_HORIZON_MS
    order_by: str = "seq"
    within: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.horizon_ms < 1:
            raise ValueError(
                f"the horizon must be at least 1 ms, got {self.horizon_ms}"
            )

    @property
    def back_ms(self) -> int:
        """How far before a message's timestamp to search for duplicates."""
        return self.horizon_ms // 2

    @property
    def ahead_ms(self) -> int:
        """How far after a message's timestamp to search for duplicates."""
        return self.horizon_ms - self.back_ms

    def drop_repeats_in_time_order(self, messages: DataFrame) -> DataFrame:
        """Deduplicate in event-time order, keeping the first message of each burst."""
        keyed_messages = self._identified(messages)
        previous_bucket_max = (
            keyed_messages.filter(col("_identity").isNotNull())
            .withColumn("_cell", col("_cell") + 1)
            .groupBy(*self._cell_key)
            .agg(F.max("timestamp_ms").alias("_seen_ms"))
        )
        candidates = get_top_n_per_group(
            keyed_messages, 1, self._cell_key, ["timestamp_ms", self.order_by]
        )
        return self._uncontradicted(candidates, previous_bucket_max, lit(True)).select(
            *messages.columns
        )

    def drop_repeats(
        self, messages: DataFrame, prior_state: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate in arrival order, without state expiry."""
        bucket_offsets = when(col("_seen_at") == LONG_MIN, lit([-1, 0, 1]))
        neighbours = (
            self._sightings(messages, prior_state)
            .withColumn("_cell", explode(bucket_offsets.otherwise(lit([-1, 1]))))
            .withColumn("_cell", col("_cell") + self.cell("_seen_ms"))
        )
        candidates = get_top_n_per_group(
            self._identified(messages), 1, self._cell_key, [self.order_by]
        )
        is_earlier = col("_seen_at") < col(self.order_by)
        return self._uncontradicted(candidates, neighbours, is_earlier).select(
            *messages.columns
        )

    def mark_repeats(self, messages: DataFrame) -> DataFrame:
        """Add an `is_repeat` flag for the messages that `drop_repeats` would drop.

        Non-duplicates are identified from the aggregated occurrences alone, so the messages are
        shuffled only once. The join key is the arrival number, which a traffic spike cannot skew.
        """
        occurrence = struct("_seen_at", "_seen_ms")
        is_same_bucket = col("_step") == 0
        buckets = (
            self._sightings(messages, None)
            .withColumn("_step", explode(lit([-1, 0, 1])))
            .groupBy(self.cell("_seen_ms") + col("_step"), *self._identity_key)
            .agg(
                F.min(when(is_same_bucket, occurrence)).alias("_opener"),
                collect_list(when(~is_same_bucket, occurrence)).alias("_around"),
            )
        )

        def is_earlier_match(neighbour: Column) -> Column:
            delta_ms = neighbour["_seen_ms"] - col("_opener._seen_ms")
            is_earlier = neighbour["_seen_at"] < col("_opener._seen_at")
            return is_earlier & delta_ms.between(-self.back_ms, self.ahead_ms)

        first_arrivals = buckets.filter(
            isnotnull("_opener") & ~exists("_around", is_earlier_match)
        ).select(
            *self.within,
            col("_opener._seen_at").alias(self.order_by),
            lit(True).alias("_new"),
        )
        is_repeat = isnull("_new") & as_column(self.identity).isNotNull()
        joined = countable(messages).join(
            first_arrivals.hint("merge"), self._row_key, "left"
        )
        return joined.withColumn("is_repeat", is_repeat).drop("_new")

    def drop_recent_repeats(
        self,
        messages: DataFrame,
        retention_ms: int = SENDER_RETENTION_MS,
        prior_state: DataFrame | None = None,
        messages_with_stream_time: DataFrame | None = None,
    ) -> DataFrame:
        """Like `drop_repeats`, but expire occurrences more than `retention_ms` behind stream time.

        If stream time carries over from earlier data, pass `messages_with_stream_time`: the same
        messages with `stream_time_ms` already computed.
        """
        if messages_with_stream_time is None:
            messages_with_stream_time = with_stream_time(
                messages, self.order_by, self.within
            )
        lookups = messages_with_stream_time.withColumn(
            "_from_ms", self._oldest_in_reach(retention_ms)
        )
        occurrences = self._sightings(messages, prior_state)
        return self._unmatched(lookups, occurrences).select(*messages.columns)

    def with_verdicts(
        self, messages: DataFrame, retention_ms: int = SENDER_RETENTION_MS
    ) -> DataFrame:
        """Add each message's deduplication status as `verdict`, retaining state for `retention_ms`.

        The value is `first` if there is no earlier occurrence within the horizon, `repeat` if at
        least one is still retained, and `expired` if all of them have expired.
        """
        lower_bounds = array(
            self._oldest_in_reach(None), self._oldest_in_reach(retention_ms)
        )
        lookups = with_stream_time(messages, self.order_by, self.within).select(
            "*", posexplode(array_distinct(lower_bounds)).alias("_search", "_from_ms")
        )
        verdicts = (
            self._unmatched(lookups, self._sightings(messages, None))
            .groupBy(*self._row_key)
            .agg(
                when(F.min("_search") == 0, "first")
                .otherwise("expired")
                .alias("verdict")
            )
        )
        joined = countable(messages).join(verdicts.hint("merge"), self._row_key, "left")
        return joined.fillna("repeat", "verdict")

    def cell(self, timestamp_ms: Column | str) -> Column:
        """Return the time bucket index. Times in one bucket are within each other's horizon."""
        return floor_div(timestamp_ms, self.back_ms + 1)

    @property
    def _row_key(self) -> list[str]:
        return [*self.within, self.order_by]

    @property
    def _identity_key(self) -> list[str]:
        return [*self.within, "_identity"]

    @property
    def _cell_key(self) -> list[str]:
        return ["_cell", *self._identity_key]

    def _identified(self, messages: DataFrame) -> DataFrame:
        """Add the dedup key and time bucket. Null-key rows get a bucket each to avoid skew."""
        null_key_bucket = when(col("_identity").isNull(), col(self.order_by))
        keyed_messages = countable(messages).withColumn(
            "_identity", as_column(self.identity)
        )
        return keyed_messages.withColumn(
            "_cell", null_key_bucket.otherwise(self.cell("timestamp_ms"))
        )

    def _sightings(
        self, messages: DataFrame, prior_state: DataFrame | None
    ) -> DataFrame:
        """Return the first arrival (`_seen_at`) for each dedup key and timestamp (`_seen_ms`)."""
        occurrences = (
            self._identified(messages)
            .filter(col("_identity").isNotNull())
            .groupBy(*self._identity_key, col("timestamp_ms").alias("_seen_ms"))
            .agg(F.min(self.order_by).alias("_seen_at"))
        )
        if prior_state is None:
            return occurrences
        prior_occurrences = prior_state.select(
            *self.within, "identity", "timestamp_ms", lit(LONG_MIN)
        )
        return occurrences.union(prior_occurrences)

    def _uncontradicted(
        self, candidates: DataFrame, occurrences: DataFrame, condition: Column
    ) -> DataFrame:
        """Drop candidates whose bucket has an occurrence within the horizon meeting `condition`."""
        delta_ms = col("_seen_ms") - col("timestamp_ms")
        in_horizon = delta_ms.between(-self.back_ms, self.ahead_ms)
        return _anti_join(
            candidates, occurrences, self._cell_key, condition & in_horizon
        )

    def _oldest_in_reach(self, retention_ms: int | None) -> Column:
        lower_bounds = [col("timestamp_ms") - self.back_ms, lit(0)]
        if retention_ms is not None:
            lower_bounds.append(col("stream_time_ms") - retention_ms)
        return greatest(*lower_bounds)

    def _unmatched(self, lookups: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Return the messages with no earlier occurrence from `_from_ms` to their horizon's end.

        With expiry, any message may be a non-duplicate, so each needs a range lookup. Time is split
        into blocks (`_stretch`) of a few horizons, each with about 500 slots at the default horizon.
        A lookup resolves most slots from their min/max statistics, scans the timestamps of only the
        two boundary slots, and stops at the first match. Its cost is therefore bounded regardless
        of message volume, and adaptive query execution can split skewed lookups across tasks.
        """
        block_ms = _HORIZONS_PER_BLOCK * self.horizon_ms
        start = col("_from_ms")
        end = saturating_add("timestamp_ms", self.ahead_ms)

        # Replicate each slot to every block in which an overlapping lookup can start.
        first_block = floor_div(col("_first_ms") - self.horizon_ms, block_ms)
        block_ids = sequence(first_block, floor_div("_last_ms", block_ms))
        slots = (
            occurrences.groupBy(
                floor_div("_seen_ms", math.isqrt(block_ms)), *self._identity_key
            )
            .agg(
                F.min("_seen_ms").alias("_first_ms"),
                F.max("_seen_ms").alias("_last_ms"),
                F.min("_seen_at").alias("_seen_at"),
                collect_list(struct("_seen_ms", "_seen_at")).alias("_times"),
            )
            .withColumn("_stretch", explode(block_ids))
        )
        # A message with a null key or empty range gets its own block ID, far below all real ones.
        block_id = when(
            isnotnull("_identity") & (start <= end), floor_div(start, block_ms)
        )
        dummy_block_id = xxhash64(self.order_by).bitwiseOR(LONG_MIN)
        lookups = self._identified(lookups).withColumn(
            "_stretch", block_id.otherwise(dummy_block_id)
        )

        def is_earlier_match(occurrence: Column) -> Column:
            return occurrence["_seen_ms"].between(start, end) & (
                occurrence["_seen_at"] < col(self.order_by)
            )

        overlaps_range = (col("_last_ms") >= start) & (col("_first_ms") <= end)
        within_range = (col("_first_ms") >= start) & (col("_last_ms") <= end)
        is_earlier = col("_seen_at") < col(self.order_by)
        has_match = (
            overlaps_range
            & is_earlier
            & (within_range | exists("_times", is_earlier_match))
        )
        return _anti_join(lookups, slots, ["_stretch", *self._identity_key], has_match)


def _anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of `left` with no match in `right` on `join_keys` and `condition`.

    Both sides grow with the input, so a merge hint prevents a broadcast on a low size estimate.
    """
    key_conditions = [col(f"left.{key}") == col(f"right.{key}") for key in join_keys]
    return left.alias("left").join(
        right.alias("right").hint("merge"), [*key_conditions, condition], "left_anti"
    )
