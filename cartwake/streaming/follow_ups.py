"""Streaming jobs that correlate events with follow-ups: add to checkout, and search to click.

A stream-stream join would put each visitor's events in one task and compare them pairwise, which
does not scale when a bot skews the traffic. These jobs instead append pending events to a table in
the checkpoint directory, partitioned by minute. Each micro-batch reads the partitions that are due
and processes them with batch operators that distribute a visitor's events by time. Pending events
are never rewritten.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.text import decode_visitor_id
from cartwake.functions.times import MILLISECOND, MINUTE, SECOND, period_index
from cartwake.model import EVENT_TIME, POSITION_COLUMNS
from cartwake.operators.codec import decode_timestamped_events
from cartwake.operators.visitors import (
    CHECKOUT_TIMEOUT,
    CLICK_TIMEOUT,
    abandoned_adds,
    click_through,
)
from cartwake.sinks.deliveries import Deliveries
from cartwake.storage import HadoopFileSystem, materialize, scratch_space
from cartwake.streaming.consumer import Consumer

_MIN_EVENT_TIME = -(2**62)


@dataclass(frozen=True)
class FollowUpRule:
    """A rule that matches `topic` events with `answer_topic` events within `wait` microseconds.

    `field` is the payload field retained for `topic` events. `settle` takes the due events, their
    follow-up events and the timeout, and returns rows matching `schema`.
    """

    topic: str
    field: str
    answer_topic: str
    wait: int
    settle: Callable[[DataFrame, DataFrame, int], DataFrame]
    schema: str

    def start(self, consumer: Consumer, sink: Deliveries) -> StreamingQuery:
        """Start a query that finalizes each event once, when the watermark passes its timeout.

        Events that arrive after their timeout has expired are dropped as late.
        """
        pending_store = _PendingEventStore(
            consumer.spark, f"{consumer.checkpoint}/waiting"
        )
        event_micros = F.unix_micros(EVENT_TIME)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start = pending_store.settled_before(batch_id)
            with scratch_space(consumer.spark):
                new_df = materialize(
                    _deduplicate_events(batch_df.filter(event_micros >= start))
                )
                (max_event_micros,) = new_df.agg(
                    F.max(F.unix_millis(EVENT_TIME) * MILLISECOND)
                ).first()
                lag_micros = consumer.delay_seconds * SECOND + self.wait
                end = (
                    start
                    if max_event_micros is None
                    else max(start, max_event_micros - lag_micros)
                )

                due_df = materialize(
                    pending_store.with_new(new_df, self.topic, start, end).distinct()
                )
                follow_ups_df = pending_store.with_new(
                    new_df, self.answer_topic, start, end + self.wait
                )
                follow_ups_df = follow_ups_df.join(
                    due_df, "visitor", "left_semi"
                ).distinct()
                sink.append(self.settle(due_df, follow_ups_df, self.wait), batch_id)
                pending_store.add(
                    new_df.filter(F.col("topic").isNotNull() & (event_micros >= end))
                )
            pending_store.finish(batch_id, start, end)

        return consumer.launch(
            self._relevant(consumer).writeStream.foreachBatch(process_batch)
        )

    def _relevant(self, consumer: Consumer) -> DataFrame:
        """Select both topics' keyed events. Other rows keep only event time, for the watermark."""
        topic = F.col("topic")
        is_relevant = (
            topic.isin(self.topic, self.answer_topic) & F.col("msg_key").isNotNull()
        )
        return decode_timestamped_events(consumer.messages(), self.field).select(
            *(
                F.when(is_relevant, F.col(name)).alias(name)
                for name in POSITION_COLUMNS
            ),
            F.when(is_relevant, decode_visitor_id()).alias("visitor"),
            F.when(is_relevant & (topic == self.topic), F.col(self.field)).alias(
                self.field
            ),
            EVENT_TIME,
        )


class _PendingEventStore:
    """Pending events partitioned by minute and topic, plus the cutoff time for finalized events.

    Each job run writes to its own directory and reads from those of all runs. A replayed batch
    appends its events again, which is safe because they are deduplicated after reading.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = HadoopFileSystem(spark)
        self._path = path
        self._progress = f"{path}/_settled"
        self._own = f"{path}/run={uuid.uuid4()}"
        run_dirs = [
            f"{path}/{name}"
            for name in self._files.names(path)
            if name.startswith("run=")
        ]
        self._inherited = {
            directory: ts
            for run_dir in run_dirs
            for directory, ts in self._minutes(run_dir).items()
        }

    def settled_before(self, batch_id: int) -> int:
        """Return the cutoff time, in microseconds, as of the batch's first attempt."""
        if not batch_id:
            return _MIN_EVENT_TIME
        return json.loads(self._files.read_text(self._progress))[str(batch_id)]

    def with_new(
        self, events_df: DataFrame, topic: str, start: int, end: int
    ) -> DataFrame:
        """Union stored events with `events_df`, filtered to `topic` and times in [start, end)."""
        partitions = self._inherited | self._minutes(self._own)
        paths = [
            path
            for path, minute_start in partitions.items()
            if start - MINUTE < minute_start < end
        ]
        if paths:
            reader = events_df.sparkSession.read.schema(events_df.schema).option(
                "basePath", self._path
            )
            events_df = events_df.union(
                reader.parquet(*paths).select(events_df.columns)
            )
        event_micros = F.unix_micros(EVENT_TIME)
        return events_df.filter(
            (F.col("topic") == topic) & (event_micros >= start) & (event_micros < end)
        )

    def add(self, events_df: DataFrame) -> None:
        with_minute_df = events_df.withColumn(
            "minute", period_index(EVENT_TIME, MINUTE)
        )
        writer = with_minute_df.hint("rebalance", "minute", "topic").write.partitionBy(
            "minute", "topic"
        )
        writer.parquet(self._own, mode="append")

    def finish(self, batch_id: int, start: int, end: int) -> None:
        """Commit the batch's progress and delete this run's partitions not needed for replay."""
        self._files.write_text(
            self._progress, json.dumps({batch_id: start, batch_id + 1: end})
        )
        for path, minute_start in self._minutes(self._own).items():
            if minute_start + MINUTE <= start:
                self._files.remove(path)

    def _minutes(self, run_dir: str) -> dict[str, int]:
        """Map each minute partition path in a run to its start time in microseconds."""
        names = (
            name for name in self._files.names(run_dir) if name.startswith("minute=")
        )
        return {
            f"{run_dir}/{name}": int(name.removeprefix("minute=")) * MINUTE
            for name in names
        }


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate messages and collapse all timestamp-only rows into the latest one."""
    key_columns = events_df.drop(EVENT_TIME).columns
    return events_df.groupBy(*key_columns).agg(F.max(EVENT_TIME).alias(EVENT_TIME))


ABANDONED_CARTS = FollowUpRule(
    topic="added_to_cart",
    field="url",
    answer_topic="checking_out",
    wait=CHECKOUT_TIMEOUT,
    settle=abandoned_adds,
    schema=(
        "msg_partition bigint, msg_offset bigint, visitor string, product string, "
        "added_at timestamp, due_at timestamp"
    ),
)

SEARCH_CLICK_THROUGH = FollowUpRule(
    topic="product_searched",
    field="value",
    answer_topic="product_clicked",
    wait=CLICK_TIMEOUT,
    settle=click_through,
    schema=(
        "msg_partition bigint, msg_offset bigint, visitor string, searched_at timestamp, "
        "search_text string, click_count bigint, first_click_at timestamp"
    ),
)
