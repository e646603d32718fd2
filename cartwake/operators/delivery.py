"""Message delivery metrics: partition load, message loss, idle periods and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.text import decode_visitor_id
from cartwake.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_index,
    period_start,
    seconds_between,
)
from cartwake.model import EVENT_TIME, PARTITION_COLUMNS, POSITION_COLUMNS, TEXT_FIELDS
from cartwake.operators.codec import filter_by_topics, decode_timestamped_events
from cartwake.operators.positions import (
    WORD_KEY,
    deduplicate_messages,
    contains_offset,
    build_offset_bitmaps,
    get_word_start,
)
from cartwake.storage import materialize


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count, payload bytes and most frequent key."""
    has_key = F.col("msg_key").isNotNull()
    count = F.col("count")
    payload_size = F.zeroifnull(F.length("msg_value")).alias("bytes")
    per_key = (
        deduplicate_messages(
            messages, lambda df: df.select(*POSITION_COLUMNS, "msg_key", payload_size)
        )
        .groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(F.count("*").alias("count"), F.sum("bytes").alias("bytes"))
    )
    per_partition = per_key.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(count).alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.sum(F.when(has_key, 0).otherwise(count)).alias("unkeyed_count"),
        F.min_by("msg_key", F.when(has_key, F.struct(-count, "msg_key"))).alias(
            "top_key"
        ),
        F.max(F.when(has_key, count).otherwise(0)).alias("top_visitor_count"),
    )
    topic_total = F.sum("message_count").over(Window.partitionBy("topic"))
    return per_partition.select(
        *PARTITION_COLUMNS,
        "message_count",
        "payload_bytes",
        (F.col("message_count") / topic_total).alias("topic_share"),
        "unkeyed_count",
        decode_visitor_id("top_key").alias("top_visitor"),
        "top_visitor_count",
    )


def audit_sends(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Count failed, delivered and acknowledged-but-missing sends per publisher and topic.

    A receipt without an offset can never match, so its `send_id` replaces the bitmap word in the
    join key. This avoids join skew when an outage produces many such receipts.
    """
    acknowledged = F.col("error_text").isNull()
    in_log = F.coalesce(contains_offset("bits"), F.lit(False))
    return (
        receipts.distinct()
        .withColumn("word", F.coalesce(get_word_start(), "send_id"))
        .join(materialize(build_offset_bitmaps(messages)), list(WORD_KEY), "left")
        .groupBy("publisher", "topic")
        .agg(
            F.count("*").alias("send_count"),
            F.count("error_text").alias("failed_count"),
            F.count_if(acknowledged & in_log).alias("delivered_count"),
            F.count_if(acknowledged & ~in_log).alias("missing_count"),
            F.count_if(F.col("retries") > 0).alias("retried_count"),
            F.max("elapsed_ms").alias("slowest_ms"),
        )
    )


def find_idle_periods(messages: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Find periods in which a topic received no messages; `ongoing` ones reach the end of the log.

    Arrivals are bucketed by the threshold duration. A longer gap cannot fit inside one bucket, so
    only each bucket's first and last arrival are sorted. The sort size therefore depends on the
    time span, not on message volume.
    """
    threshold_micros = threshold_seconds * SECOND
    log = filter_by_topics(messages)
    buckets = log.groupBy(
        "topic", period_index("msg_timestamp", threshold_micros).alias("period")
    ).agg(
        F.min("msg_timestamp").alias("first"),
        F.max("msg_timestamp").alias("silent_from"),
    )
    next_arrival = F.lead("first").over(Window.partitionBy("topic").orderBy("period"))
    log_end = log.select(F.max("msg_timestamp")).scalar()
    return (
        buckets.withColumn("resumed", next_arrival)
        .withColumn("silent_until", F.coalesce("resumed", log_end))
        .filter(micros_between("silent_from", "silent_until") > threshold_micros)
        .select(
            "topic",
            "silent_from",
            "silent_until",
            seconds_between("silent_from", "silent_until").alias("silent_seconds"),
            F.col("resumed").isNull().alias("ongoing"),
        )
    )


def compute_duplicate_inflation(messages: DataFrame) -> DataFrame:
    """Measure how much duplicate events inflate the window counts, per hour and action.

    Text fields are compared by hash to avoid shuffling their full contents.
    """
    fields_json = F.to_json(
        F.array("topic", decode_visitor_id(), "target", "value", "url")
    )
    dedup_key = F.col(EVENT_TIME), F.unhex(F.sha2(fields_json, 256))
    return (
        decode_timestamped_events(messages, *TEXT_FIELDS)
        .groupBy(period_start(EVENT_TIME, HOUR).alias("hour_start"), "action_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*dedup_key).alias("event_count"),
        )
        .withColumn("inflation", F.col("row_count") / F.col("event_count") - 1)
    )
