"""A fake, file-backed data source with the Kafka connector's options and columns.

The `kafka.bootstrap.servers` option sets the storage directory. Like a secured broker, the source
rejects clients with missing or invalid credentials. The credentials are dummy test values.
"""

import json
import sys
import time
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource

CREDENTIALS = 'MadeUpLoginModule required username="test" password="not-a-real-secret";'

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def produce(broker_dir: Path, topic: str, key_value_pairs) -> None:
    (broker_dir / topic).mkdir(parents=True, exist_ok=True)
    (broker_dir / topic / f"{time.time_ns()}.json").write_text(
        json.dumps(list(key_value_pairs))
    )


class FakeKafka(datasource.DataSource):
    @classmethod
    def name(cls):
        return "stand_in_kafka"

    def schema(self):
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return _Reader(self._connect() / self.options["subscribe"])

    def simpleStreamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        return _StreamReader(self._connect() / self.options["subscribe"])

    def writer(self, schema, overwrite):
        return _Writer(self._connect(), self.options["topic"])

    def _connect(self) -> Path:
        if self.options.get("kafka.sasl.jaas.config") != CREDENTIALS:
            raise PermissionError("authentication failed")
        return Path(self.options["kafka.bootstrap.servers"])


def _read_records(topic_dir: Path) -> list[tuple]:
    pairs = [
        pair
        for file in sorted(topic_dir.iterdir())
        for pair in json.loads(file.read_text())
    ]
    return [
        (key.encode(), value.encode(), 0, offset, None)
        for offset, (key, value) in enumerate(pairs)
    ]


class _Reader(datasource.DataSourceReader):
    def __init__(self, topic):
        self.topic = topic

    def read(self, partition):
        yield from _read_records(self.topic)


class _StreamReader(datasource.SimpleDataSourceStreamReader):
    def __init__(self, topic):
        self.topic = topic

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        records = _read_records(self.topic)
        return iter(records[start["offset"] :]), {"offset": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.topic)[start["offset"] : end["offset"]])


class _Writer(datasource.DataSourceWriter):
    def __init__(self, folder, topic):
        self.folder, self.topic = folder, topic

    def write(self, iterator):
        produce(self.folder, self.topic, ((row.key, row.value) for row in iterator))
        return datasource.WriterCommitMessage()
