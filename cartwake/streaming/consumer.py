"""Shared streaming job configuration, and helpers to start and await queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwake.model import TOPICS, WINDOW_TIME
from cartwake.operators.codec import decode_timestamped_events
from cartwake.session import temporary_defaults
from cartwake.sources.messages import START_POSITIONS, MessageSource
from cartwake.storage import HadoopFileSystem

# Use RocksDB for state that grows with visitors, products or events beyond the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, the default checkpoint manager forks several processes per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Consumer:
    """Configuration for a streaming job.

    `checkpoint` stores offsets and state; once populated, it overrides `start` ("earliest" or
    "latest"). A `live` job runs until stopped; other jobs exit after processing the backlog.
    `delay_seconds` is the watermark delay behind the maximum event time. `every_seconds` is the
    trigger interval for a live job; if unset, the job's own default applies.
    """

    spark: SparkSession
    source: MessageSource
    checkpoint: str
    start: str = "earliest"
    live: bool = False
    delay_seconds: int = 60
    every_seconds: int | None = None

    def __post_init__(self):
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )

    def messages(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        return self.source.stream(self.spark, topics, self.start, self.checkpoint)

    def events(self, *fields: str) -> DataFrame:
        """Return a watermarked stream of the events that have a timestamp, decoding `fields`."""
        events = decode_timestamped_events(self.messages(), *fields)
        return events.withWatermark(WINDOW_TIME, f"{self.delay_seconds} seconds")

    def launch(
        self,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
        every_seconds: int = 0,
    ) -> StreamingQuery:
        trigger_seconds = (
            every_seconds if self.every_seconds is None else self.every_seconds
        )
        return launch(
            self.spark, writer, self.checkpoint, self.live, settings, trigger_seconds
        )

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        commits = HadoopFileSystem(self.spark).names(f"{self.checkpoint}/commits")
        return max((int(name) for name in commits if name.isdigit()), default=-1)


def launch(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    live: bool,
    settings: Mapping[str, str] | None = None,
    every_seconds: int = 0,
) -> StreamingQuery:
    """Start a query with `settings` as defaults. If `live`, trigger at `every_seconds` intervals."""
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if live
        else {"availableNow": True}
    )
    is_mounted = HadoopFileSystem(spark).scheme(checkpoint) == "file"
    with temporary_defaults(
        spark,
        {**(_MOUNTED_CHECKPOINT_SETTINGS if is_mounted else {}), **(settings or {})},
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
