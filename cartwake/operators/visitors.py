"""Visitor behaviour analysis: sessionization, traffic bursts, click-through and cart abandonment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.columns import post_watermark_condition
from cartwake.functions.text import extract_product, decode_visitor_id
from cartwake.functions.times import MINUTE, SECOND, floor_divide, add_micros
from cartwake.model import EVENT_TIME, POSITION_COLUMNS, WINDOW_TIME
from cartwake.operators.codec import filter_by_topics, decode_timestamped_events
from cartwake.operators.positions import deduplicate_messages
from cartwake.storage import materialize

CHECKOUT_TIMEOUT = 30 * MINUTE
CLICK_TIMEOUT = 5 * MINUTE


def aggregate_forward_window(events: DataFrame, window_micros: int) -> DataFrame:
    """For each (visitor, at, marks), sum the visitor's `marks` over `[at, at + window_micros)`.

    Times are in microseconds. Returns one row per visitor and `at`, with the sum in `marks_ahead`
    and the earliest time with positive `marks` in `first_ahead`. A range join would explode for
    high-volume bots, so time is bucketed by `window_micros` instead. Each window covers the rest of
    its own bucket plus the next bucket up to the same offset. Both are running sums.
    """
    weight = F.col("marks")
    event_micros = F.col("at")
    is_current_bucket = F.col("buckets_back") == 0
    buckets_back = F.when(weight > 0, F.lit([0, 1])).otherwise(F.lit([0]))
    bucketed = (
        events.groupBy("visitor", "at")
        .agg(F.sum("marks").alias("marks"))
        .withColumn("buckets_back", F.explode(buckets_back))
        .withColumn(
            "bucket", floor_divide(event_micros, window_micros) - F.col("buckets_back")
        )
        .withColumn("offset", F.pmod(event_micros, F.lit(window_micros)))
    )
    running_window = Window.partitionBy("visitor", "bucket").orderBy(F.desc("offset"))
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_bucket_total = F.sum(F.when(is_current_bucket, 0).otherwise(weight)).over(
        bucket_window
    )
    correction = F.sum(F.when(is_current_bucket, weight).otherwise(-weight)).over(
        running_window
    )
    first_in_current = F.min(
        F.when(is_current_bucket & (weight > 0), event_micros)
    ).over(running_window)
    first_in_next = F.min(F.when(~is_current_bucket, event_micros)).over(bucket_window)
    window_exprs = {
        "marks_ahead": next_bucket_total + correction,
        "first": F.coalesce(first_in_current, first_in_next),
    }
    first_in_window = F.when(F.col("marks_ahead") > 0, F.col("first")).alias(
        "first_ahead"
    )
    return (
        bucketed.withColumns(window_exprs)
        .filter(is_current_bucket)
        .select("visitor", "at", "marks", "marks_ahead", first_in_window)
    )


def find_high_rate_visitors(
    messages: DataFrame, min_events: int = 20, window_seconds: int = 60
) -> DataFrame:
    """Find visitors with at least `min_events` events in any sliding window of `window_seconds`.

    A sliding window overlaps two fixed buckets of the same length, one of which holds at least half
    its events. Counts per bucket therefore filter out most visitors before any sorting.
    """
    window_micros = window_seconds * SECOND
    event_cols = decode_visitor_id().alias("visitor"), F.unix_micros(EVENT_TIME).alias(
        "at"
    )
    keyed = filter_by_topics(messages).filter(F.col("msg_key").isNotNull())
    events = deduplicate_messages(
        keyed,
        lambda df: decode_timestamped_events(df).select(*POSITION_COLUMNS, *event_cols),
    )
    event_times = materialize(events.drop(*POSITION_COLUMNS))
    bucket_counts = event_times.groupBy(
        "visitor", floor_divide("at", window_micros)
    ).count()
    candidate_buckets = bucket_counts.filter(2 * F.col("count") >= min_events)
    candidate_visitors = materialize(candidate_buckets.select("visitor").distinct())

    candidate_events = event_times.join(
        candidate_visitors, "visitor", "left_semi"
    ).withColumn("marks", F.lit(1))
    peak_start = F.min_by("at", F.struct(-F.col("marks_ahead"), "at"))
    return (
        aggregate_forward_window(candidate_events, window_micros)
        .groupBy("visitor")
        .agg(
            F.max("marks_ahead").alias("peak_count"),
            F.timestamp_micros(peak_start).alias("peak_start"),
            F.sum("marks").alias("event_count"),
        )
        .filter(F.col("peak_count") >= min_events)
        .withColumn("traffic_share", F.col("event_count") / event_times.count())
    )


def sessionize_events(events: DataFrame, gap_duration: str = "30 minutes") -> DataFrame:
    """Sessionize batch or streaming events per visitor, splitting on gaps over `gap_duration`."""
    topic = F.col("topic")
    return (
        events.filter(post_watermark_condition(F.col("msg_key").isNotNull()))
        .groupBy(
            decode_visitor_id().alias("visitor"),
            F.session_window(WINDOW_TIME, gap_duration),
        )
        .agg(
            F.min(EVENT_TIME).alias("first_event"),
            F.max(EVENT_TIME).alias("last_event"),
            F.count("*").alias("event_count"),
            F.count_if(topic == "added_to_cart").alias("add_count"),
            F.bool_or(topic == "checking_out").alias("checked_out"),
        )
        .drop("session_window")
    )


def abandoned_adds(
    adds: DataFrame, checkouts: DataFrame, wait: int = CHECKOUT_TIMEOUT
) -> DataFrame:
    """Return cart adds with no checkout by the same visitor in `[added_at, added_at + wait]`.

    Time is bucketed by `wait`. If any checkout matches an add, so does the last one in the add's
    bucket or the first one in the next, so each add is joined against only those two.
    """
    event_micros = F.unix_micros(EVENT_TIME)
    candidates = (
        checkouts.groupBy(
            F.col("visitor").alias("buyer"),
            floor_divide(event_micros, wait).alias("own"),
        )
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        .selectExpr(
            "buyer", "stack(2, own, last, own - 1, first) AS (bucket, checkout)"
        )
    )
    join_conditions = [
        F.col("visitor") == F.col("buyer"),
        floor_divide(event_micros, wait) == F.col("bucket"),
        F.col("checkout").between(event_micros, event_micros + wait),
    ]
    return adds.join(candidates, join_conditions, "left_anti").select(
        "msg_partition",
        "msg_offset",
        "visitor",
        extract_product().alias("product"),
        F.col(EVENT_TIME).alias("added_at"),
        add_micros(EVENT_TIME, wait).alias("due_at"),
    )


def click_through(
    searches: DataFrame, clicks: DataFrame, wait: int = CLICK_TIMEOUT
) -> DataFrame:
    """For each search, count the visitor's clicks strictly after it and at most `wait` later."""
    search_windows = searches.withColumn("at", F.unix_micros(EVENT_TIME) + 1)
    events = search_windows.select("visitor", "at", F.lit(0).alias("marks")).union(
        clicks.select("visitor", F.unix_micros(EVENT_TIME), F.lit(1))
    )
    return search_windows.join(
        aggregate_forward_window(events, wait), ["visitor", "at"]
    ).select(
        "msg_partition",
        "msg_offset",
        "visitor",
        F.col(EVENT_TIME).alias("searched_at"),
        F.col("value").alias("search_text"),
        F.col("marks_ahead").alias("click_count"),
        F.timestamp_micros("first_ahead").alias("first_click_at"),
    )
