"""Sinks that publish each message to the topic in its `topic` column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.model import MESSAGE_SCHEMA, POSITION_COLUMNS, TOPICS
from cartwake.sinks.deliveries import Deliveries
from cartwake.sources.messages import Broker, FileLog, MessageSource
from cartwake.storage import write_partitioned

# Kafka producer defaults: acks from all in-sync replicas, retries and timeouts.
DELIVERY_DEFAULTS = {
    "acks": "all",
    "retries": "5",
    "retry.backoff.ms": "1000",
    "max.block.ms": "120000",
    "request.timeout.ms": "30000",
}


class TopicSink(Protocol):
    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish all `messages`, raising an error if any send fails."""

    def source(self) -> MessageSource:
        """Return a source that reads the published messages."""


@dataclass(frozen=True)
class BrokerTopics:
    """A Kafka sink with at-least-once delivery: a retried task resends its rows."""

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        options = self.source().client_options(DELIVERY_DEFAULTS)
        records = messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")
        records.write.format(self.connector).options(**options).mode("append").save()

    def source(self) -> Broker:
        return Broker(self.servers, self.settings, connector=self.connector)


class FolderTopics:
    """A sink that stores topics as Parquet directories. Each delivery is atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._deliveries = Deliveries(spark, path)

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish all `messages`, unless `delivery_id` has already been committed."""
        delivery_id = delivery_id or str(self._deliveries.next_number())
        # Keep the topic as a data column too, since not every topic is a valid directory name.
        topic = F.col("topic")
        is_path_safe = topic.isin(*TOPICS) | topic.rlike(r"^[\w.-]{1,200}\z")
        routed_df = messages.withColumn(
            "route", F.when(is_path_safe, topic).otherwise("(other)")
        )
        self._deliveries.commit(
            delivery_id, lambda path: write_partitioned(routed_df, "route", path)
        )

    def publish_new(
        self, messages: DataFrame, key: Sequence[str] = POSITION_COLUMNS
    ) -> None:
        """Publish only the messages not already stored. `key` must be unique in the input."""
        self.publish(self._deliveries.undelivered(messages, key))

    def source(self) -> FileLog:
        return FileLog(self._deliveries.path)

    def read(self, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        return self._deliveries.read(schema).drop("delivery", "route")
