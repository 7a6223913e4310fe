"""Start checkpointed streaming jobs and await their termination."""

import hashlib
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatpulse.sources.files import Folder
from chatpulse.sources.outputs import KeyedTable

BatchHandler = Callable[[DataFrame, int], None]

# Keep state on disk instead of the heap, and checkpoint only each batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local or mounted file system, Spark's default spawns several processes per checkpoint file.
LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

logger = logging.getLogger(__name__)
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Runtime:
    """Checkpoint and trigger configuration for streaming jobs.

    Attributes:
        state_dir: a folder shared by all executors. Each job has a subfolder named after it,
            and resumes from there on restart.
        trigger_interval: for example "10 seconds". If None, a job processes all available
            input and then stops.
    """

    state_dir: str
    trigger_interval: str | None = None

    def folder(self, job: str, subfolder: str) -> str:
        """Return the path of a subfolder of the job's state folder."""
        return f"{self.state_dir}/{job}/{subfolder}"

    def start(
        self, job: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start `writer` as `job`, resuming from the job's checkpoint if one exists."""
        if self.trigger_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger_interval)
        deployment_id = hashlib.sha256(self.state_dir.encode()).hexdigest()[:8]
        writer = writer.queryName(f"{job}-{deployment_id}")
        with _query_start_lock, _apply_state_defaults(spark, self.state_dir):
            return writer.option(
                "checkpointLocation", self.folder(job, "checkpoint")
            ).start()

    def for_each_batch(
        self, job: str, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch's new or updated rows and its batch ID.

        The last batch is retried after a failure, so `handler` must be idempotent.
        """
        writer = stream.writeStream.outputMode("update").foreachBatch(handler)
        return self.start(job, stream.sparkSession, writer)

    def upsert_into(
        self, job: str, stream: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregate into `table`."""

        def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
            table.upsert(updates)
            table.compact_if_due()

        return self.for_each_batch(job, stream, upsert_batch)

    def append_to_files(
        self, job: str, stream: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        """Append each row exactly once to a Parquet folder that other jobs can read or stream."""
        writer = stream.writeStream.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self.start(job, stream.sparkSession, writer)


@contextmanager
def _apply_state_defaults(spark: SparkSession, state_dir: str) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a starting query inherits them.

    Adaptive query execution does not coalesce a stateful query's partitions, so the partition count
    follows the cluster size instead of Spark's fixed default.
    """
    num_partitions = str(spark.sparkContext.defaultParallelism)
    defaults = {**STATE_STORE_DEFAULTS, "spark.sql.shuffle.partitions": num_partitions}
    if Folder(spark, state_dir).is_local:
        defaults |= LOCAL_CHECKPOINT_DEFAULTS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    A failure is logged when it happens and leaves the other queries running.
    """
    running, failures = list(queries), []
    while running:
        query = running.pop(0)
        try:
            if not query.awaitTermination(1):
                running.append(query)
        except StreamingQueryException as exc:
            logger.error("%s failed; %d other jobs go on", query.name, len(running))
            failures.append(exc)
    if failures:
        raise failures[0]


def state_report(query: StreamingQuery) -> dict[str, int]:
    """Summarize state store metrics for a query's recent batches, in state rows (e.g. windows)."""
    batches = [progress.stateOperators for progress in query.recentProgress]
    operators = [operator for batch in batches for operator in batch]
    return {
        "held": sum(
            operator.numRowsTotal for batch in batches[-1:] for operator in batch
        ),
        "freed": sum(operator.numRowsRemoved for operator in operators),
        "refused_as_late": sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ),
    }
