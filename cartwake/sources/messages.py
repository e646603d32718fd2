"""Kafka and file-based streaming sources that share a common message schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.model import MESSAGE_SCHEMA
from cartwake.sources.tables import to_stream_glob
from cartwake.storage import HadoopFileSystem

START_POSITIONS = ("earliest", "latest")

# Kafka consumer defaults: transactional messages are visible only after they are committed.
READ_DEFAULTS = {"isolation.level": "read_committed"}


class MessageSource(Protocol):
    def stream(
        self, spark: SparkSession, topics: Sequence[str], start: str, checkpoint: str
    ) -> DataFrame:
        """Stream messages from `topics`. `start` is ignored when resuming from `checkpoint`."""


@dataclass(frozen=True)
class Broker:
    """A Kafka source. `settings` are passed to the Kafka client, e.g. security.protocol.

    Each micro-batch reads all available messages unless limited by `messages_per_batch`.
    """

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int | None = None
    connector: str = "kafka"

    def client_options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        """Return the client settings as `kafka.`-prefixed options for the Spark connector."""
        settings = {**defaults, **self.settings, "bootstrap.servers": self.servers}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def stream(
        self, spark: SparkSession, topics: Sequence[str], start: str, checkpoint: str
    ) -> DataFrame:
        reader = spark.readStream.format(self.connector).options(
            **self.client_options(READ_DEFAULTS),
            subscribe=",".join(topics),
            startingOffsets=start,
        )
        # Without this, a partition skewed by bot traffic would be read by a single task.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return reader.load().select(
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_timestamp"),
            F.col("timestampType").alias("timestamp_type"),
        )


@dataclass(frozen=True)
class FileLog:
    """A message source backed by a single Parquet file or a directory that may receive new files.

    Each micro-batch reads all available files unless limited by `files_per_batch`. Starting at
    "latest" skips messages that arrived before the first run (`now`, or the current time if unset).
    Set `partitioned` if the data uses Hive-style partitioning, such as topic=page_loaded.
    """

    path: str
    files_per_batch: int | None = None
    now: datetime | None = None
    partitioned: bool = False

    def stream(
        self, spark: SparkSession, topics: Sequence[str], start: str, checkpoint: str
    ) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        reader = reader.option("recursiveFileLookup", not self.partitioned)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        messages = reader.parquet(to_stream_glob(spark, self.path))
        messages = messages.filter(F.col("topic").isin(*topics))
        start_time = self._first_start(HadoopFileSystem(spark), start, checkpoint)
        return (
            messages.filter(F.col("msg_timestamp") >= F.lit(start_time))
            if start_time
            else messages
        )

    def _first_start(
        self, fs: HadoopFileSystem, start: str, checkpoint: str
    ) -> datetime | None:
        """Return the starting timestamp persisted on the first run, or None to read everything."""
        marker_path = f"{checkpoint}/start-position"
        if fs.exists(marker_path):
            return datetime.fromisoformat(fs.read_text(marker_path))
        if start == "earliest" or fs.names(checkpoint):
            return None
        start_time = self.now or datetime.now(UTC)
        fs.write_text(marker_path, start_time.isoformat())
        return start_time
