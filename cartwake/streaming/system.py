"""End-to-end streaming pipeline: the publisher and three standard consumers run concurrently."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwake.sinks.collection import CountSink, FolderCollection
from cartwake.sinks.metrics import CounterPage, MetricFeed
from cartwake.sinks.topics import TopicSink
from cartwake.streaming.consumer import Consumer, await_queries
from cartwake.streaming.counts import start_action_counts, start_topic_counters
from cartwake.streaming.event_log import EventLog, start_event_log
from cartwake.streaming.publisher import start_publisher


class Outputs:
    """Sinks for the standard consumers, under `path` except a custom `collection` or `metrics`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        collection: CountSink | None = None,
        metrics: MetricFeed | None = None,
    ):
        self.collection = collection or FolderCollection(spark, f"{path}/collection")
        self.metrics = metrics
        self.counters = CounterPage(spark, f"{path}/counters.prom")
        self.event_log = EventLog(spark, f"{path}/event-log")


@dataclass(frozen=True)
class System:
    """A publisher that streams files from `actions_path` to `topics`, plus the topics' consumers.

    Each of the four queries has its own checkpoint under `checkpoint`, so a restart does not
    duplicate messages, counts or log entries. `every_seconds` is the consumers' trigger interval
    in live mode.
    """

    spark: SparkSession
    actions_path: str
    topics: TopicSink
    outputs: Outputs
    checkpoint: str
    send_time: datetime | None = None
    every_seconds: int | None = None

    def run(self, live: bool = False) -> None:
        """Run until all available data is processed or, if `live`, until stopped.

        If a query fails, the others are stopped and its error is raised.
        """
        with self.started(live) as queries:
            await_queries(*queries)

    @contextmanager
    def started(self, live: bool = True) -> Iterator[list[StreamingQuery]]:
        """Start and yield the queries, publisher first. Stop them all when the context exits."""
        outputs = self.outputs
        consumers = {
            "counts": (
                partial(start_action_counts, metrics=outputs.metrics),
                outputs.collection,
            ),
            "counters": (start_topic_counters, outputs.counters),
            "event-log": (start_event_log, outputs.event_log),
        }
        with ExitStack() as stack:
            queries = [self._start_publisher(live)]
            stack.callback(queries[0].stop)
            if not live:
                await_queries(*queries)
            for name, (start_query, sink) in consumers.items():
                queries.append(start_query(self.consumer(name, live), sink))
                stack.callback(queries[-1].stop)
            yield queries

    def consumer(self, name: str, live: bool = False) -> Consumer:
        source = self.topics.source()
        checkpoint_path = f"{self.checkpoint}/{name}"
        return Consumer(
            self.spark,
            source,
            checkpoint_path,
            live=live,
            every_seconds=self.every_seconds,
        )

    def _start_publisher(self, live: bool) -> StreamingQuery:
        checkpoint_path = f"{self.checkpoint}/publisher"
        return start_publisher(
            self.spark,
            self.actions_path,
            self.topics,
            checkpoint_path,
            live,
            self.send_time,
        )
