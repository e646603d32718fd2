"""Event counts per minute and action, in batch and across the streaming job's lifecycle."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.times import HOUR, period_index
from cartwake.model import TOPICS
from cartwake.operators import counts
from cartwake.operators.codec import filter_by_topics
from cartwake.operators.documents import to_counts, extract_batch_id
from cartwake.plans.backlog import Backlog
from cartwake.sinks.collection import FolderCollection
from cartwake.sinks.metrics import MetricFeed
from cartwake.sources.messages import FileLog
from cartwake.sources.replay import LogReplay, create_batched_source
from cartwake.sources.tables import read_messages
from cartwake.streaming.consumer import await_queries
from cartwake.streaming.counts import (
    RATE_SCHEMA,
    drain_action_counts,
    live_count_table,
    start_action_counts,
    start_live_counts,
    start_sliding_rates,
)

FIRST_START = datetime(2025, 11, 2, tzinfo=UTC)
RESTART_AT = datetime(2025, 11, 2, 18, 24, 30, tzinfo=UTC)


def windowed_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored log's events per minute and action in a single batch pass.

    There are no late events or open windows in batch mode, so this is the baseline for the
    streaming jobs. Duplicates are counted; rows without an event time are excluded.
    """
    return counts.recompute_action_counts(read_messages(spark, data_dir))


def stream_action_counts_to_collection(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the log through the action count job and return the closed windows it wrote.

    The log is processed as a single backlog, so no event is late. Returns one row per minute and
    action, except for trailing windows that the watermark has not passed, which remain in the
    checkpoint. Action types are not normalised, and null forms its own group.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    collection = FolderCollection(spark, backlog.output)
    await_queries(start_action_counts(backlog.consumer(), collection))
    return to_counts(collection.read())


def stream_action_counts_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fan out one stream of closed windows to both the collection and the metric feed.

    Returns the rows read back from both sinks, labelled by `sink`. The counts match unless a write
    to the feed failed.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    collection = FolderCollection(spark, backlog.output)
    metrics = MetricFeed(spark, f"{backlog.work}/metrics")
    await_queries(start_action_counts(backlog.consumer(), collection, metrics))
    collection_df = to_counts(collection.read()).selectExpr("'collection' AS sink", "*")
    return collection_df.unionByName(
        metrics.read().drop("batch_id").selectExpr("'metrics' AS sink", "*")
    )


def stream_action_counts_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Restart the action count job mid-stream and report which run closed each window.

    This simulates a deployment on real traffic. The first run processes messages that arrived
    before `restart_at` and the second processes the rest. Open windows are restored from the
    checkpoint, and events for windows closed by the first run are dropped.
    """
    backlog = Backlog(spark, data_dir, None)
    run_no = F.when(F.col("msg_timestamp") < F.lit(restart_at), 1).otherwise(2)
    replay = LogReplay(
        filter_by_topics(read_messages(spark, data_dir)),
        run_no,
        f"{backlog.work}/replay",
    )
    consumer = backlog.consumer(replay.source)
    collection = FolderCollection(spark, backlog.output)

    replay.release(1)
    await_queries(start_action_counts(consumer, collection))
    in_first_run = extract_batch_id() <= consumer.last_batch()
    replay.release(2)
    await_queries(start_action_counts(consumer, collection))
    return to_counts(
        collection.read(), F.when(in_first_run, 1).otherwise(2).alias("run_no")
    )


def stream_counts_from_latest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_start: datetime = FIRST_START,
) -> DataFrame:
    """Start the action count job from the latest offsets, skipping existing messages.

    Messages that arrived before `first_start` affect neither the counts nor the watermark. Later
    arrivals are counted regardless of how old their event time is.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    collection = FolderCollection(spark, backlog.output)
    consumer = backlog.consumer(FileLog(backlog.log, now=first_start), start="latest")
    await_queries(start_action_counts(consumer, collection))
    return to_counts(collection.read())


def stream_counts_late_arrivals(
    spark: SparkSession, data_dir: str, batch_hours: int = 12
) -> DataFrame:
    """Replay the log through the running action count job in arrival order, dropping late events.

    Each micro-batch covers `batch_hours` of arrivals. Compare the result with
    `windowed_action_counts` to measure data lost to lateness. Spark filters late events using the
    previous batch's watermark. Each batch of input is released while the previous one is still
    being written, so no empty batch advances that watermark in between.
    """
    backlog = Backlog(spark, data_dir, None)
    batch_index = period_index("msg_timestamp", batch_hours * HOUR)
    replay = LogReplay(
        filter_by_topics(read_messages(spark, data_dir)),
        batch_index,
        f"{backlog.work}/replay",
    )
    collection = FolderCollection(spark, backlog.output)

    replay.release_next()
    consumer = replace(backlog.consumer(replay.source), live=True)
    query = start_action_counts(consumer, collection, after_batch=replay.release_next)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return to_counts(collection.read())


def stream_live_counts_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert counts into a live table per micro-batch, including open windows and late events.

    This lets dashboards show partial counts for the current minute. Once the log is consumed, the
    table matches `windowed_action_counts` regardless of batch boundaries.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    source = create_batched_source(
        spark, backlog.log, TOPICS, f"{backlog.work}/batches"
    )
    table = live_count_table(spark, backlog.output)
    await_queries(start_live_counts(backlog.consumer(source), table))
    return table.read()


def stream_counts_drain_on_shutdown(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the action count job to completion, then flush the remaining open windows.

    The collection then accounts for every event with an event time. `closed_by` indicates whether
    a window was closed by the watermark or by the drain.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    collection = FolderCollection(spark, backlog.output)
    drain_batch_id = drain_action_counts(backlog.consumer(), collection)
    closed_by = F.when(extract_batch_id() == drain_batch_id, "drain").otherwise(
        "watermark"
    )
    return to_counts(collection.read(), closed_by.alias("closed_by"))


def stream_sliding_action_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream traffic, cart add and purchase metrics in five-minute windows sliding every minute.

    Each event falls in five windows, which smooths the metrics. Only closed, non-empty windows are
    returned, and `purchases_per_add` is null for windows without cart adds.
    """
    return Backlog(spark, data_dir, work_dir).deliver(start_sliding_rates, RATE_SCHEMA)


def rollup_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-minute counts to hourly and daily grains, with totals and the peak minute.

    Long-range dashboards read these instead of the per-minute counts. `all_actions` flags a
    period's total row, since a null action forms its own group. Ties for the peak are broken by
    the earliest minute.
    """
    return counts.roll_up_counts(windowed_action_counts(spark, data_dir))


def action_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each action's per-minute count against a trailing one-hour baseline.

    A minute is flagged if it has at least five events and is more than four standard deviations
    above the mean of the preceding 60 minutes. Minutes without events count as zero.
    """
    return counts.detect_spikes(windowed_action_counts(spark, data_dir))


def topic_action_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate topics and actions to reconcile topic counters with windowed counts.

    Topic counters include every row, whereas windows exclude rows without an event time. Returns
    one row for each of the nine topics, with count columns that sum to `total`.
    """
    return counts.topic_action_matrix(read_messages(spark, data_dir))
