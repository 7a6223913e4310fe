"""Serving tables updated by streaming jobs: leaderboards, bursts, metric values, all-time counts.

Each class owns one table. `start` runs the job, `apply` idempotently processes one micro-batch, and
`read` returns the table's current contents. The tables are partitioned by day, so a batch reads and
rewrites only the partitions that it affects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chatpulse.definitions import BURST_GAP_MS
from chatpulse.functions.epoch import DAY_MS, HOUR_MS
from chatpulse.functions.metric_keys import parse_key_start_ms
from chatpulse.functions.windows import Windows
from chatpulse.operators.bursts import (
    build_partial_bursts,
    assign_burst_starts,
    filter_messages_with_sender,
)
from chatpulse.operators.groups import count_mentions_by_window
from chatpulse.operators.metrics import (
    METRIC_KEY,
    METRIC_SCHEMA,
    compute_additive_metrics,
    build_additive_updates,
)
from chatpulse.operators.ranking import get_top_n_per_group
from chatpulse.operators.updates import (
    UPDATE_KEY,
    get_latest_updates,
    find_malformed_updates,
)
from chatpulse.sources.inputs import UPDATE_SCHEMA
from chatpulse.sources.outputs import KeyedTable, Table
from chatpulse.sources.workspace import cached
from chatpulse.streaming.runtime import Runtime
from chatpulse.streaming.touched import TouchedTimes, day_part


class Leaderboard:
    """The `size` most mentioned groups per UTC hour, with ties broken by ascending group name."""

    def __init__(self, spark: SparkSession, path: str, size: int):
        schema = "hour_start_ms bigint, rank int, group_name string, count bigint"
        by_day = day_part("hour_start_ms")
        self._table = KeyedTable(
            spark, path, schema, ["hour_start_ms", "rank"], part=by_day
        )
        self._size = size

    def start(
        self, messages: DataFrame, runtime: Runtime, grace_ms: int | None = None
    ) -> StreamingQuery:
        """Keep counts for all groups in the state store, and re-rank the hours that change."""
        counts = count_mentions_by_window(messages, Windows.tumbling(HOUR_MS), grace_ms)
        hourly = counts.withColumnRenamed("window_start_ms", "hour_start_ms").drop(
            "window_end_ms"
        )
        return runtime.for_each_batch("leaderboard", hourly, self.apply)

    def apply(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Re-rank the stored top groups with the updates; this suffices as counts only increase."""
        with cached(updated_counts):
            updated_hours = updated_counts.select("hour_start_ms").distinct()
            time_ranges = TouchedTimes.of(updated_counts, "hour_start_ms")
            stored = time_ranges.read(self._table, batch_id, "hour_start_ms")
            previous_rankings = stored.join(updated_hours, "hour_start_ms", "left_semi")
            candidates = (
                updated_counts.unionByName(previous_rankings.drop("rank"))
                .groupBy("hour_start_ms", "group_name")
                .agg(F.max("count").alias("count"))
            )
            order_by = [desc("count"), "group_name"]
            self._table.upsert(
                get_top_n_per_group(
                    candidates, self._size, ["hour_start_ms"], order_by
                ),
                batch_id,
            )
        self._table.compact_if_due()

    def read(self) -> DataFrame:
        """Return the leaderboards: `hour_start_ms`, `rank`, `group_name` and `count`."""
        return self._table.read()


class BurstTable:
    """Message bursts for each named sender. A late message can extend a burst or merge two."""

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = BURST_GAP_MS):
        schema = "sender string, start_ms bigint, end_ms bigint, messages bigint"
        self._key = ["sender", "start_ms", "end_ms"]
        # Rare bursts longer than a day go in a separate partition, so others can be pruned by start.
        start = when(col("end_ms") - col("start_ms") <= DAY_MS, col("start_ms"))
        self._table = KeyedTable(spark, path, schema, self._key, part=day_part(start))
        self._gap_ms = gap_ms

    def start(self, messages: DataFrame, runtime: Runtime) -> StreamingQuery:
        """Merge each batch of messages into the table. Messages may arrive out of order."""
        sender_events = filter_messages_with_sender(messages).select(
            "sender", "timestamp_ms"
        )
        return runtime.for_each_batch("bursts", sender_events, self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert new and updated bursts, and delete the stored bursts that they supersede."""
        with cached(batch):
            partials = build_partial_bursts(batch, self._gap_ms).drop("cell")
            partials = partials.withColumn("is_new", lit(True))
            if self._table.exists(before=batch_id):
                stored = self._stored_near(batch, batch_id)
                partials = partials.unionByName(stored.withColumn("is_new", lit(False)))
            self._table.upsert(
                self._changes(partials), batch_id, delete=col("messages") == 0
            )
        self._table.compact_if_due()

    def read(self) -> DataFrame:
        """Return the bursts: `sender`, `start_ms`, `end_ms` and `messages`."""
        return self._table.read()

    def _stored_near(self, batch: DataFrame, batch_id: int) -> DataFrame:
        time_ranges = TouchedTimes.of(batch, "timestamp_ms").widened(
            self._gap_ms, self._gap_ms
        )
        stored = self._table.read(batch_id, time_ranges.widened(DAY_MS, 0).days())
        stored = stored.filter(time_ranges.meet("start_ms", "end_ms"))
        return stored.join(batch.select("sender").distinct(), "sender", "left_semi")

    def _changes(self, partials: DataFrame) -> DataFrame:
        """Sum partial bursts into merged bursts; superseded keys get a count of 0 (a tombstone)."""
        burst_window = Window.partitionBy("sender", "burst_start_ms")
        contribution = struct(
            col("burst_start_ms").alias("start_ms"),
            col("burst_end_ms").alias("end_ms"),
            "messages",
        )
        tombstone = struct("start_ms", "end_ms", lit(0).alias("messages"))
        updates = when(col("is_new"), array(contribution)).otherwise(
            array(contribution, tombstone)
        )
        return (
            assign_burst_starts(partials, self._gap_ms)
            .withColumns(
                {
                    "burst_end_ms": F.max("end_ms").over(burst_window),
                    "grew": F.max("is_new").over(burst_window),
                }
            )
            .filter("grew")
            .select("sender", inline(updates))
            .groupBy(*self._key)
            .agg(F.sum("messages").alias("messages"))
        )


class MetricValues:
    """The latest value of every published key. Malformed updates are quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "metric_topic string, record_key string, count bigint, "
            "update_seq bigint, updated_ms bigint"
        )
        by_day = day_part(parse_key_start_ms("record_key"))
        self._table = KeyedTable(
            spark,
            f"{path}/values",
            schema,
            UPDATE_KEY,
            newest_by="update_seq",
            part=by_day,
        )
        by_arrival_day = day_part(unix_millis("broker_time"))
        self.quarantine = Table(
            spark, f"{path}/quarantine", UPDATE_SCHEMA, by_arrival_day
        )

    def start(self, updates: DataFrame, runtime: Runtime) -> StreamingQuery:
        """Upsert a stream of updates, which may arrive out of order."""
        return runtime.for_each_batch("metric-values", updates, self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch, comparing `update_seq` so an older update never replaces a newer one."""
        with cached(batch):
            self._table.upsert(get_latest_updates(batch), batch_id)
            self.quarantine.append(find_malformed_updates(batch), batch_id)
        self._table.compact_if_due()
        self.quarantine.compact_if_due()

    def read(self) -> DataFrame:
        """Return rows of `metric_topic`, `record_key`, `count`, `update_seq` and `updated_ms`."""
        return self._table.read()


class AllTimeCounts:
    """Message and group counts over an archive and the live messages that follow it."""

    def __init__(self, spark: SparkSession, path: str):
        by_day = day_part("window_start_ms")
        self._archived = Table(spark, f"{path}/archived", METRIC_SCHEMA, by_day)
        self._table = KeyedTable(
            spark, f"{path}/metrics", METRIC_SCHEMA, METRIC_KEY, part=by_day
        )

    def start(
        self, archive: DataFrame, messages: DataFrame, runtime: Runtime
    ) -> StreamingQuery:
        """Backfill counts from the archive if not already loaded, then add the stream's counts."""
        if not self._table.exists():
            self._table.replace(
                self._archived.replace(compute_additive_metrics(archive))
            )
        live = (
            build_additive_updates(messages)
            .groupBy(*METRIC_KEY)
            .agg(count("*").alias("live"))
        )
        return runtime.for_each_batch("all-time-counts", live, self.apply)

    def apply(self, updated_counts: DataFrame, _batch_id: int) -> None:
        """Set each updated window to its archived count plus its `live` total.

        Only archived counts in the affected time ranges are read, so very few after the cutover.
        """
        with cached(updated_counts):
            archived = TouchedTimes.of(updated_counts, "window_start_ms").read(
                self._archived
            )
            merged = updated_counts.join(archived, list(METRIC_KEY), "left")
            total = coalesce("count", lit(0)) + col("live")
            self._table.upsert(merged.withColumn("count", total))
        self._table.compact_if_due()

    def read(self) -> DataFrame:
        """Return the totals: `metric_topic`, `series`, the window bounds and `count`."""
        return self._table.read()
