"""Fake Kafka and MongoDB connectors that store their data in a local directory.

Pass the directory path in place of the Kafka bootstrap servers or MongoDB connection URI.
"""

import os
import pickle
import time
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)


def read_written_rows(directory) -> list[dict]:
    files = sorted(Path(directory).glob("rows-*"))
    return [row for file in files for row in pickle.loads(file.read_bytes())]


def read_recorded_options(directory, role: str) -> dict[str, str]:
    return pickle.loads(Path(directory, role).read_bytes())


class _FakeClient:
    def __init__(self, directory: str, role: str, options):
        self.folder = Path(directory)
        self.folder.mkdir(exist_ok=True)
        (self.folder / role).write_bytes(pickle.dumps(dict(options)))


class _FakeWriter(_FakeClient, DataSourceWriter):
    def write(self, iterator):
        rows = [row.asDict(recursive=True) for row in iterator]
        if any(row.get("topic") == "refused" for row in rows):
            raise ConnectionError("the broker refused the send")
        (self.folder / f"rows-{time.time_ns()}-{os.getpid()}").write_bytes(
            pickle.dumps(rows)
        )
        return WriterCommitMessage()


class _FakeReader(_FakeClient, DataSourceStreamReader):
    def initialOffset(self):
        return {"next": 0}

    def latestOffset(self):
        return {"next": len(read_written_rows(self.folder))}

    def partitions(self, start, end):
        return [InputPartition(range(start["next"], end["next"]))]

    def read(self, partition):
        for offset, row in enumerate(read_written_rows(self.folder)):
            if offset in partition.value:
                yield row["key"], row["value"], row["topic"], 0, offset, None, 1


class FolderKafka(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"
        )

    def streamReader(self, schema):
        return _FakeReader(
            self.options["kafka.bootstrap.servers"], "reader", self.options
        )

    def writer(self, schema, overwrite):
        return _FakeWriter(
            self.options["kafka.bootstrap.servers"], "writer", self.options
        )


class FolderMongo(DataSource):
    def writer(self, schema, overwrite):
        return _FakeWriter(self.options["connection.uri"], "writer", self.options)
