"""Watermark simulation over a stored log: window close times and late events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import decode_visitor_id
from cartwake.functions.times import (
    MINUTE,
    SECOND,
    micros_between,
    period_start,
    seconds_between,
    add_micros,
)
from cartwake.model import EVENT_TIME, POSITION_COLUMNS
from cartwake.operators.codec import decode_timestamped_events
from cartwake.operators.sequences import Sequences, min_after
from cartwake.storage import fits_broadcast, materialize

WATERMARK_DELAYS = (0, 10, 60, 300, 3600, 86400)


def compute_window_close_times(
    messages: DataFrame, delay_seconds: int = 60
) -> DataFrame:
    """Compute each one-minute window's earliest close time and its latency from the window end.

    The latency is negative if a clock ran ahead, and null if the window is still open.
    """
    latency = seconds_between(add_micros("window_start", MINUTE), "closed_at").alias(
        "wait_seconds"
    )
    close_times = _compute_close_times_by_delay(
        decode_timestamped_events(messages), [delay_seconds]
    )
    return close_times.select("window_start", "event_count", "closed_at", latency)


def compute_late_event_rates(
    messages: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Compute the worst-case count and share of dropped events for each watermark delay, in seconds.

    An event is late only if it arrives strictly after its window's earliest close time. Events
    therefore need no sorting: each is compared only with the close times of its own window.
    """
    events = materialize(
        decode_timestamped_events(messages).select(EVENT_TIME, "msg_timestamp")
    )
    by_delay = (
        _compute_close_times_by_delay(events, delays)
        .groupBy("window_start")
        .pivot("delay", list(delays))
    )
    close_times = materialize(by_delay.agg(F.min("closed_at")))
    window_start = period_start(EVENT_TIME, MINUTE).alias("window_start")
    arrivals = events.select(window_start, "msg_timestamp")
    if fits_broadcast(close_times):
        arrivals = arrivals.withColumn("count", F.lit(1))
        close_times = F.broadcast(close_times)
    else:
        # Pre-aggregate: identical rows compress so well that Spark may not detect and split the skew.
        arrivals = materialize(arrivals.groupBy(*arrivals.columns).count())

    def build_delay_metrics(delay: int) -> Column:
        late_count = F.when(F.col("msg_timestamp") > F.col(str(delay)), F.col("count"))
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("count")).alias("event_count"),
            F.zeroifnull(F.sum(late_count)).alias("late_count"),
        )

    return (
        arrivals.join(close_times, "window_start")
        .agg(F.array(*map(build_delay_metrics, delays)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("late_share", F.try_divide("late_count", "event_count"))
    )


def _compute_close_times_by_delay(
    events: DataFrame, delays: Sequence[int]
) -> DataFrame:
    """For each window and delay, find the first arrival with event time >= window end + delay.

    These thresholds are whole seconds, so the first arrival per second of event time is enough.
    Each window is placed on that timeline at its threshold and takes the earliest arrival after it.
    """
    per_second = materialize(
        events.groupBy(period_start(EVENT_TIME, SECOND).alias("second")).agg(
            F.count("*").alias("events"), F.min("msg_timestamp").alias("first_arrival")
        )
    )
    windows = (
        per_second.groupBy(period_start("second", MINUTE).alias("window_start"))
        .agg(F.sum("events").alias("event_count"))
        .withColumn("delay", F.explode(F.lit(list(delays)).cast("array<bigint>")))
        .withColumn(
            "second", add_micros("window_start", MINUTE + F.col("delay") * SECOND)
        )
    )
    arrivals = per_second.withColumn("delay", F.lit(0))
    timeline = windows.unionByName(arrivals, allowMissingColumns=True)
    timeline = timeline.withColumn("is_arrival", F.col("window_start").isNull())
    return (
        Sequences.whole(timeline, ["second", "is_arrival", "delay"])
        .scan(closed_at=min_after("first_arrival"))
        .filter(~F.col("is_arrival"))
        .select("window_start", "event_count", "delay", "closed_at")
    )


def detect_clock_skew(messages: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Find visitors with event times more than `delay_seconds` ahead of arrival time.

    A single such event advances the watermark past the current time, so on-time events from all
    visitors are dropped as late. Messages without a key are grouped under a null visitor.
    """
    skew_micros = micros_between("msg_timestamp", EVENT_TIME)
    return (
        decode_timestamped_events(messages)
        .filter(skew_micros > delay_seconds * SECOND)
        .groupBy(decode_visitor_id().alias("visitor"))
        .agg(
            F.count_distinct(*POSITION_COLUMNS).alias("message_count"),
            (F.max(skew_micros) / SECOND).alias("greatest_lead_seconds"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )
