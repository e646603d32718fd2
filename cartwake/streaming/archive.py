"""Streaming deduplication jobs: an exactly-once message archive and a feed of distinct events."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.text import decode_visitor_id
from cartwake.functions.times import floor_divide, utc_date
from cartwake.model import (
    EVENT_FIELDS,
    EVENT_TIME,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    TEXT_FIELDS,
)
from cartwake.operators.codec import decode, decode_timestamped_events
from cartwake.operators.positions import reduce_duplicate_skew
from cartwake.sinks.deliveries import Deliveries
from cartwake.storage import HadoopFileSystem
from cartwake.streaming.consumer import LARGE_STATE_SETTINGS, Consumer

_FIELD_SCHEMA = "shopping_timestamp timestamp, action_type string, target string, value string, url string"
EVENT_SCHEMA = f"topic string, visitor string, {_FIELD_SCHEMA}"
ARCHIVE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, msg_key binary, msg_timestamp timestamp, "
    f"{_FIELD_SCHEMA}, event_date date, topic string"
)

DEDUP_RETENTION_SECONDS = 3 * 24 * 3600

_OFFSETS_PER_FILE = 2**18

_LOW_OVERHEAD_STATE_SETTINGS = {
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits on the watermark, so state eviction can be deferred to the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# The directory name Spark uses for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# TIMESTAMP_MICROS columns have min/max statistics, enabling predicate pushdown on arrival time.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class Archive:
    """Stores each message exactly once as a typed event, partitioned by event date and topic.

    Batches are deduplicated against the archive itself, so there is no streaming state to grow and
    no limit on how late a duplicate may arrive. Duplicates share an event date and arrival time,
    so only files that overlap the batch on both are checked. This also makes it safe to replay a
    batch or retry a partially written one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark)
        self._files.make_folder(path)

    def append(self, messages: DataFrame) -> None:
        names = self._files.names(self.path)
        stored_partitions = {name for name in names if name.startswith("event_date=")}
        events = to_archive_schema(reduce_duplicate_skew(messages))
        if not stored_partitions:
            self._write(events, stored=events.limit(0))
            return
        events.persist()
        try:
            self._write(events, stored=self._overlapping(events, stored_partitions))
        finally:
            events.unpersist()

    def read(self, *partitions: str) -> DataFrame:
        paths = [f"{self.path}/{partition}" for partition in partitions] or [self.path]
        return (
            self.spark.read.schema(ARCHIVE_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _overlapping(self, events: DataFrame, stored_partitions: set[str]) -> DataFrame:
        event_date = F.coalesce(
            F.col("event_date").cast("string"), F.lit(_NULL_PARTITION_VALUE)
        )
        arrival_us = F.unix_micros("msg_timestamp")
        batch_partitions, min_us, max_us = events.agg(
            F.collect_set(F.concat(F.lit("event_date="), event_date)),
            F.min(arrival_us),
            F.max(arrival_us),
        ).first()
        partitions = stored_partitions.intersection(batch_partitions)
        if not partitions:
            return events.limit(0)
        arrival_range = F.timestamp_micros(F.lit(min_us)), F.timestamp_micros(
            F.lit(max_us)
        )
        return self.read(*partitions).filter(
            F.col("msg_timestamp").between(*arrival_range)
        )

    def _write(self, events: DataFrame, stored: DataFrame) -> None:
        writer = deduplicate_for_write(events, stored).write.partitionBy(
            "event_date", "topic"
        )
        writer.parquet(self.path, mode="append")


def deduplicate_for_write(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate `events` and drop any that are already in `stored`.

    A single shuffle groups rows by output file (an offset range within a partition). It also
    co-locates duplicates with any matching stored position, which ranks first in the window.
    """
    positions = stored.select(
        "event_date", *POSITION_COLUMNS, F.lit(True).alias("is_stored")
    )
    file_key = ["event_date", *PARTITION_COLUMNS, "range"]
    dedup_window = Window.partitionBy(*file_key, "msg_offset").orderBy(
        F.desc("is_stored")
    )
    return (
        events.unionByName(positions, allowMissingColumns=True)
        .withColumn("range", floor_divide("msg_offset", _OFFSETS_PER_FILE))
        .repartition(*file_key)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1 AND is_stored IS NULL")
        .select(events.columns)
    )


def to_archive_schema(messages: DataFrame) -> DataFrame:
    event_date = utc_date(EVENT_TIME).alias("event_date")
    return decode(messages).select(
        *POSITION_COLUMNS, "msg_key", "msg_timestamp", *EVENT_FIELDS, event_date
    )


def start_archive(consumer: Consumer, archive: Archive) -> StreamingQuery:
    """Archive every message. Messages without an event time go to the null date partition."""
    writer = consumer.messages().writeStream.foreachBatch(
        lambda batch, _: archive.append(batch)
    )
    return consumer.launch(writer, _TIMESTAMP_PUSHDOWN_SETTINGS)


def start_distinct_events(
    consumer: Consumer,
    sink: Deliveries,
    remember_seconds: int = DEDUP_RETENTION_SECONDS,
) -> StreamingQuery:
    """Emit the first occurrence of each event, ignoring payload formatting, partition and offset.

    An event's SHA-256 digest stays in state for at least `remember_seconds` after it is first seen.
    The watermark uses processing time, so client clock skew and lagging partitions cannot cause an
    event to be dropped as late: any event whose digest is not in state is emitted.
    """

    def deduplicate_within_batches(batches):
        for batch in batches:
            digests = batch["digest"]
            yield batch.take(pc.index_in(digests.unique(), value_set=digests))

    decoded_df = decode_timestamped_events(consumer.messages(), *TEXT_FIELDS)
    dedup_key = F.struct(
        "topic", "visitor", F.unix_micros(EVENT_TIME).alias("at"), *TEXT_FIELDS
    )
    events = decoded_df.select(
        "topic", decode_visitor_id().alias("visitor"), *EVENT_FIELDS
    )
    events = events.withColumn("digest", F.unhex(F.sha2(F.to_json(dedup_key), 256)))
    distinct_events = (
        # Spark does no map-side deduplication here, so many duplicates would overload one task.
        events.mapInArrow(deduplicate_within_batches, events.schema)
        .withColumn("seen_at", F.current_timestamp())
        .withWatermark("seen_at", f"{remember_seconds} seconds")
        .dropDuplicatesWithinWatermark(["digest"])
        .drop("digest", "seen_at")
    )
    writer = distinct_events.writeStream.foreachBatch(sink.append)
    return consumer.launch(
        writer, {**LARGE_STATE_SETTINGS, **_LOW_OVERHEAD_STATE_SETTINGS}
    )
