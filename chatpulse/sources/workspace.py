"""Shared storage for job output, checkpoints and intermediate results.

Everything that must survive executor loss is stored under `spark.checkpoint.dir`.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chatpulse.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

logger = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatpulse-"))
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Return a job's output path: `output_dir` if set, or a unique path under the shared folder.

    Reusing an `output_dir` resumes a stream or overwrites a batch job's output.
    """
    folder = output_dir or f"{shared_folder(spark)}/chatpulse/{job}-{uuid.uuid4().hex}"
    logger.info("%s writes to %s", job, folder)
    return folder.rstrip("/")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, which survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    checkpointed = materialize(rows)
    return checkpointed, checkpointed.count()


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as a temporary Parquet table in the shared folder and delete it on exit.

    Unlike a checkpoint, this lets each reader benefit from column pruning.
    """
    spark = rows.sparkSession
    name = f"scratch-{uuid.uuid4().hex}"
    folder = Folder(spark, f"{shared_folder(spark)}/chatpulse")
    try:
        rows.write.parquet(f"{folder.path}/{name}")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    finally:
        folder.remove(name)


def size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of `rows`: eight bytes per value, plus variable-length data."""
    row_bytes = _estimate_value_bytes(struct("*"), rows.schema)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            fixed_bytes,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        total_bytes = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(total_bytes, fixed_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(fixed_bytes + octet_length(value), fixed_bytes)
    return fixed_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast join hint if the estimated size of `rows` is at most `max_bytes`."""
    return broadcast(rows) if size_bytes(rows) <= max_bytes else rows


def materialize_lookup_table(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint `rows` for use in joins, with a broadcast hint if the result is small enough."""
    return broadcast_if_small(materialize(rows), max_bytes)
