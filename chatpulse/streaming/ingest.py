"""Ingest the raw log as typed messages and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.codec import (
    MESSAGE_COLUMNS,
    decode_records,
    find_invalid_records,
)
from chatpulse.operators.messages import count_message_mentions
from chatpulse.sources.inputs import MESSAGE_FIELDS, RECORD_SCHEMA
from chatpulse.streaming.runtime import Runtime

LANDED_SCHEMA = f"{RECORD_SCHEMA}, error string, {MESSAGE_FIELDS}, outcome string"


def start_quarantine(records: DataFrame, path: str, runtime: Runtime) -> StreamingQuery:
    """Append each invalid record once to `path`, with its log position, raw payload and error."""
    return runtime.append_to_files("quarantine", find_invalid_records(records), path)


def start_ingest(records: DataFrame, path: str, runtime: Runtime) -> StreamingQuery:
    """Decode every record once and append it to `path`, partitioned by `outcome`.

    The `stored` partition is the message table. `invalid` and `negative_time` hold quarantined
    records with their raw payloads. One commit covers all three, so none is lost or duplicated.
    """
    outcome = (
        when(isnotnull("error"), "invalid")
        .when(col("timestamp_ms") < 0, "negative_time")
        .otherwise("stored")
    )
    landed = (
        decode_records(records)
        .withColumn("outcome", outcome)
        .withColumn("payload", when(col("outcome") != "stored", col("payload")))
        .drop("time_form")
    )
    return runtime.append_to_files("ingest", landed, path, "outcome")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read all records committed by `start_ingest`, including quarantined ones."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def stream_landed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stream the stored messages so that metric jobs do not each have to decode the log."""
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(path)
    valid_messages = landed.filter(col("outcome") == "stored")
    return valid_messages.select("partition_id", "record_offset", *MESSAGE_COLUMNS)


def landing_summary(landed: DataFrame) -> DataFrame:
    """Return record count, offset range, max event time and mentions per partition and outcome."""
    return landed.groupBy("partition_id", "outcome").agg(
        count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.max("timestamp_ms").alias("max_timestamp_ms"),
        F.sum(when(isnull("error"), count_message_mentions())).alias("mentions"),
    )
