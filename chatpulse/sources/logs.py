"""The input log source and metric sinks for streaming jobs, backed by Kafka topics or files.

Caller-supplied options, including credentials, are passed through to the Spark connector. Kafka
requires the `spark-sql-kafka-0-10` package on the classpath.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, shiftleft

from chatpulse.definitions import INPUT_TOPIC
from chatpulse.functions.payloads import PAYLOAD_SCHEMA
from chatpulse.sources.inputs import RECORD_SCHEMA, batch_bytes
from chatpulse.sources.outputs import Table
from chatpulse.sources.versions import written_version

KAFKA_CONNECTOR = "kafka"
METRIC_RECORD_SCHEMA = "record_key string, record_value string"

_TOPIC_OPTIONS = {"subscribe", "subscribepattern", "assign"}
_ROW_INDEX_BITS = 32


@dataclass(frozen=True)
class LogSource:
    """A raw log source. `format` is `kafka` or a file format, with files matching `RECORD_SCHEMA`.

    Files must arrive in offset order within each partition.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the records as a stream. Without a checkpoint, defaults to the earliest offset."""
        if self.format != "kafka":
            return spark.readStream.load(
                format=self.format, schema=RECORD_SCHEMA, **self.options
            )

        reader = spark.readStream.format(KAFKA_CONNECTOR).option(
            "startingOffsets", "earliest"
        )
        if not _TOPIC_OPTIONS & {name.lower() for name in self.options}:
            reader = reader.option("subscribe", INPUT_TOPIC)
        records = reader.options(**self.options).load()
        return records.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("record_offset"),
            col("timestamp").alias("broker_time"),
            col("key").cast("string").alias("record_key"),
            col("value").alias("payload"),
        )


def stream_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream a JSON Lines message export, each file once. A malformed line fails the job."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    return reader.json(path, mode="FAILFAST").withColumnRenamed(
        "timestamp", "timestamp_ms"
    )


class MetricSink(ABC):
    """A sink that stores one changelog of `record_key` and `record_value` strings per topic."""

    @abstractmethod
    def publish(self, topic: str, records: DataFrame) -> None:
        """Append records, preserving their order within each DataFrame partition."""

    @abstractmethod
    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all records in a topic, with a `log_position` column that orders them per key."""

    def replace(self, topic: str, records: DataFrame) -> None:
        """Publish a full refresh. In a changelog, a key's new value supersedes earlier ones."""
        self.publish(topic, records)

    def last_values(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return the latest published value for each key."""
        latest_value = max_by("record_value", "log_position").alias("record_value")
        return self.read(spark, topic).groupBy("record_key").agg(latest_value)


@dataclass(frozen=True)
class KafkaSink(MetricSink):
    """Kafka topics. `options` has `kafka.bootstrap.servers` and any security settings."""

    options: Mapping[str, str] = field(repr=False)

    def publish(self, topic: str, records: DataFrame) -> None:
        kafka_records = records.select("record_key", "record_value").toDF(
            "key", "value"
        )
        writer = (
            kafka_records.write.format(KAFKA_CONNECTOR)
            .mode("append")
            .options(**self.options)
        )
        writer.option("topic", topic).save()

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.read.format(KAFKA_CONNECTOR).options(**self.options)
        return reader.load(subscribe=topic).select(
            col("key").cast("string").alias("record_key"),
            col("value").cast("string").alias("record_value"),
            col("offset").alias("log_position"),
        )


class FileSink(MetricSink):
    """A sink with one Parquet table per topic under `path`. Assumes a single writer per topic."""

    def __init__(self, path: str):
        self.path = path
        self._written: dict[str, Table] = {}

    def publish(self, topic: str, records: DataFrame) -> None:
        self._writer(records.sparkSession, topic).append(records)

    def replace(self, topic: str, records: DataFrame) -> None:
        self._writer(records.sparkSession, topic).replace(records)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        position = shiftleft(written_version(), _ROW_INDEX_BITS) + col(
            "_metadata.row_index"
        )
        return self._table(spark, topic).read().withColumn("log_position", position)

    def _writer(self, spark: SparkSession, topic: str) -> Table:
        if topic not in self._written:
            self._written[topic] = self._table(spark, topic)
        return self._written[topic]

    def _table(self, spark: SparkSession, topic: str) -> Table:
        return Table(spark, f"{self.path}/{topic}", METRIC_RECORD_SCHEMA)
