"""Streaming aggregations: finalized window counts, live counts, sliding rates and topic counters."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwake.functions.times import window_bounds
from cartwake.model import COUNT_SCHEMA
from cartwake.operators.codec import decode_timestamped_events
from cartwake.operators.counters import compute_topic_counters
from cartwake.operators.counts import count_actions_by_window, compute_sliding_rates
from cartwake.operators.documents import COUNT_KEY
from cartwake.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)
from cartwake.sinks.collection import CountSink
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.keyed import KeyedTable
from cartwake.sinks.metrics import CounterPage
from cartwake.storage import HadoopFileSystem
from cartwake.streaming.consumer import LARGE_STATE_SETTINGS, Consumer, await_queries

log = logging.getLogger(__name__)

PAGE_REFRESH_SECONDS = 15

_MIN_STATE_PARTITIONS = 2
_CORES_PER_PARTITION = 16

RATE_SCHEMA = (
    "window_start timestamp, window_end timestamp, event_count bigint, add_count bigint, "
    "purchase_count bigint, events_per_second double, purchases_per_add double"
)


def start_action_counts(
    consumer: Consumer,
    collection: CountSink,
    metrics: CountSink | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Count events per minute and action, and append each window once the watermark closes it.

    One query writes to both sinks, so the stream is read and aggregated once. Monitoring failures
    must not block `collection`: a failed write to `metrics` is logged and the job continues.
    """
    if HadoopFileSystem(consumer.spark).exists(_get_drain_marker_path(consumer)):
        raise RuntimeError(
            f"the job at {consumer.checkpoint} was drained and cannot start again"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if metrics:
            _write_to_sinks(batch_df, batch_id, collection, metrics)
        else:
            collection.append(batch_df, batch_id)
        if after_batch:
            after_batch()

    counts = count_actions_by_window(consumer.events("action_type"))
    return _start_small_state_query(
        consumer, counts.writeStream.outputMode("append").foreachBatch(write_batch)
    )


def _write_to_sinks(
    counts: DataFrame, batch_id: int, collection: CountSink, metrics: CountSink
) -> None:
    counts.persist()
    try:
        collection.append(counts, batch_id)
        try:
            metrics.append(counts, batch_id)
        except Exception:
            log.exception("metric records of batch %d were not delivered", batch_id)
    finally:
        counts.unpersist()


def drain_action_counts(
    consumer: Consumer, collection: CountSink, metrics: CountSink | None = None
) -> int:
    """Permanently drain a stopped action count job and return its final batch ID.

    The job first processes its backlog, which also completes any batch interrupted by a crash.
    The final batch flushes the remaining open windows, read from the checkpoint's state store.
    """
    fs = HadoopFileSystem(consumer.spark)
    marker_path = _get_drain_marker_path(consumer)
    if not fs.exists(marker_path):
        await_queries(
            start_action_counts(replace(consumer, live=False), collection, metrics)
        )
        fs.write_text(marker_path, "")

    batch_id = consumer.last_batch() + 1
    if batch_id:
        state = consumer.spark.read.format("statestore").load(consumer.checkpoint)
        open_windows = state.select(
            *window_bounds("key.window"),
            "key.action_type",
            F.col("value.count").alias("event_count"),
        )
        for sink in filter(None, (collection, metrics)):
            sink.append(open_windows, batch_id)
    return batch_id


def _get_drain_marker_path(consumer: Consumer) -> str:
    return f"{consumer.checkpoint}/drained"


def live_count_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, COUNT_SCHEMA, COUNT_KEY)


def start_live_counts(consumer: Consumer, table: KeyedTable) -> StreamingQuery:
    """Upsert each window's count whenever it changes.

    There is no watermark, so late events are never dropped. State (one row per minute and action)
    is kept off-heap because it never expires and action cardinality is unbounded.
    """
    counts = count_actions_by_window(
        decode_timestamped_events(consumer.messages(), "action_type")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(table.upsert)
    return consumer.launch(writer, LARGE_STATE_SETTINGS)


def start_sliding_rates(consumer: Consumer, sink: Deliveries) -> StreamingQuery:
    """Append the counts and rates for each five-minute window once the watermark closes it."""
    rates = compute_sliding_rates(consumer.events("action_type"))
    return _start_small_state_query(
        consumer, rates.writeStream.outputMode("append").foreachBatch(sink.append)
    )


def start_topic_counters(consumer: Consumer, page: CounterPage) -> StreamingQuery:
    """Count messages per topic, regardless of payload, and refresh `page` after each batch."""
    writer = compute_topic_counters(consumer.messages()).writeStream.outputMode(
        "complete"
    )
    writer = writer.foreachBatch(lambda counters, _: page.replace(counters))
    return _start_small_state_query(consumer, writer, PAGE_REFRESH_SECONDS)


def _start_small_state_query(
    consumer: Consumer, writer: DataStreamWriter, every_seconds: int = 0
) -> StreamingQuery:
    """Start a query whose state is a few rows per minute, regardless of input volume.

    Every state partition writes files in every batch, so the partition count is kept low.
    """
    spark = consumer.spark
    max_partitions = (
        _MIN_STATE_PARTITIONS
        + spark.sparkContext.defaultParallelism // _CORES_PER_PARTITION
    )
    num_partitions = min(max_partitions, get_shuffle_partitions(spark))
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        return consumer.launch(writer, every_seconds=every_seconds)
