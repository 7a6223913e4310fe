"""The chat service's input tables, with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources.files import Folder

MESSAGE_FIELDS = "sender string, content string, timestamp_ms bigint, topics array<string>, topic string"
MESSAGE_SCHEMA = f"seq bigint, {MESSAGE_FIELDS}"
RECORD_SCHEMA = (
    "partition_id bigint, record_offset bigint, broker_time timestamp, "
    "record_key string, payload binary"
)
UPDATE_SCHEMA = (
    "update_seq bigint, metric_topic string, broker_time timestamp, "
    "record_key string, record_value string"
)
COMMIT_SCHEMA = (
    "commit_seq bigint, metric_topic string, partition_id bigint, "
    "next_offset bigint, committed_at timestamp"
)

_BATCH_BYTES_PER_CORE = 256 * 2**20
_SMALL_TABLE_BYTES_PER_CORE = 2 * 2**20


def batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, scaled by the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named `<name>.parquet` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def size_bytes(self, spark: SparkSession, data_dir: str) -> int:
        """Return the table's size on disk."""
        return Folder(spark, self.path(data_dir)).size_bytes()

    def read(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the full table as a batch DataFrame.

        Set `spread` to repartition a small table across all cores before expensive per-row work.
        """
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        return self._spread(df, data_dir) if spread else df

    def stream(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the table in place as a streaming DataFrame. Row order is not guaranteed."""
        reader = spark.readStream.schema(self.schema)
        reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        df = reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")
        return self._spread(df, data_dir) if spread else df

    def _spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        spark = df.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        is_small = (
            self.size_bytes(spark, data_dir) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        )
        return df.repartition(num_cores) if is_small else df


ARCHIVE = InputTable("chat_messages", MESSAGE_SCHEMA)
BACKFILL = InputTable("chat_backfill", MESSAGE_SCHEMA)
RAW_LOG = InputTable("chat_records", RECORD_SCHEMA)
METRIC_UPDATES = InputTable("metric_updates", UPDATE_SCHEMA)
OFFSET_COMMITS = InputTable("offset_commits", COMMIT_SCHEMA)
AUDIT_MESSAGES = InputTable("audit_messages", MESSAGE_SCHEMA)
AUDIT_UPDATES = InputTable("audit_updates", UPDATE_SCHEMA)
