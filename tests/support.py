"""Helpers for building small test inputs. All senders, groups and message texts are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chatpulse.sources.inputs import (
    ARCHIVE,
    AUDIT_MESSAGES,
    AUDIT_UPDATES,
    BACKFILL,
    METRIC_UPDATES,
    OFFSET_COMMITS,
    RAW_LOG,
)
from chatpulse.streaming.runtime import await_all

T0 = 1_704_067_200_000
INPUT_TABLES = (
    ARCHIVE,
    BACKFILL,
    RAW_LOG,
    METRIC_UPDATES,
    OFFSET_COMMITS,
    AUDIT_MESSAGES,
    AUDIT_UPDATES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class Message(NamedTuple):
    seq: int
    sender: str | None
    content: str | None
    timestamp_ms: int
    topics: list | None
    topic: str | None


def message(seq, sender, elapsed_ms, topics=("news",), content="hi"):
    """Build a message with timestamp `T0 + elapsed_ms`."""
    return Message(
        seq, sender, content, T0 + elapsed_ms, topics and list(topics), "lobby"
    )


def ms_to_datetime(epoch_ms):
    return datetime.fromtimestamp(epoch_ms / 1000, UTC)


def encode_payload(row: Message) -> bytes:
    field_names = ("sender", "content", "timestamp", "topics", "topic")
    return json.dumps(dict(zip(field_names, row[1:]))).encode()


def record(offset, payload, partition=0, broker_ms=T0):
    """Build a raw log record; `payload` may be bytes or a `Message`."""
    if isinstance(payload, Message):
        payload = encode_payload(payload)
    return (partition, offset, ms_to_datetime(broker_ms), None, payload)


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [field_ddl.split() for field_ddl in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=ARCHIVE.schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = arrow_table(rows_by_table.get(table.name, []), table.schema)
        pq.write_table(rows, table.path(str(data_dir)))
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect(config={"threads": 2})
    conn.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        conn.read_parquet(table.path(data_dir)).create_view(table.name)
    return conn


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def column(df, column_name) -> list:
    """Collect a column's values into a sorted list."""
    return sorted(row[column_name] for row in df.collect())


def counts_by_second(counts_df, column_name="count") -> dict:
    """Map each window's start, in seconds after `T0`, to its `column_name` value."""
    return {
        (row.window_start_ms - T0) // 1000: row[column_name]
        for row in counts_df.collect()
    }


def delete_last_commit(runtime, job_name):
    """Delete the last checkpoint commit to simulate a crash between a batch and its commit."""
    commits_dir = Path(runtime.folder(job_name, "checkpoint")) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class FileStreamFeed:
    """A streaming file source that tests can append batches of rows to."""

    def __init__(self, spark, folder: Path, schema=ARCHIVE.schema):
        folder.mkdir(parents=True)
        self.folder = folder
        self._schema = schema
        self._batches = 0
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def add(self, rows):
        self._batches += 1
        staging_path = self.folder / ".incomplete"
        pq.write_table(arrow_table(rows, self._schema), staging_path)
        staging_path.rename(self.folder / f"{self._batches}.parquet")

    def run(self, start_query, *batches):
        """For each batch, append it, restart the query and await it. Return the last query."""
        for rows in batches:
            self.add(rows)
            query = start_query(self.stream)
            await_all(query)
        return query
