"""Data quality checks: validation, undeclared values, schema drift and strict reader failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.payloads import mask_string_values, infer_field_types
from cartwake.model import (
    ACTIONS,
    EVENT_FIELDS,
    EVENT_TIME,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    TOPICS,
)
from cartwake.operators.codec import decode, is_well_formed, filter_by_topics
from cartwake.operators.positions import (
    count_offsets_below,
    deduplicate_messages,
    build_offset_bitmaps,
)
from cartwake.storage import materialize


def validate(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and assign each its first matching `verdict` and a `destination`.

    Messages routed to "accepted" have typed fields; those in "quarantine" keep their raw payload.
    """
    payload = F.col("msg_value")
    is_accepted = F.col("verdict") == "ok"
    verdict = (
        F.when(~F.col("topic").isin(*TOPICS), "unknown_topic")
        .when(payload.isNull() | (F.length(payload) == 0), "empty")
        .when(~F.is_valid_utf8(payload.cast("string")), "bad_encoding")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("time_text").isNull(), "no_time")
        .when(F.col(EVENT_TIME).isNull(), "bad_time")
        .when(F.col("action_type").isin(*ACTIONS), "ok")
        .otherwise("unknown_action")
    )
    events = decode(
        deduplicate_messages(messages), (*EVENT_FIELDS, "time_text", "is_object")
    )
    return events.withColumn("verdict", verdict).select(
        *POSITION_COLUMNS,
        "msg_key",
        "msg_timestamp",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in EVENT_FIELDS),
        F.when(~is_accepted, payload).alias("msg_value"),
        "verdict",
        F.when(is_accepted, "accepted").otherwise("quarantine").alias("destination"),
    )


def find_undeclared_values(messages: DataFrame) -> DataFrame:
    """Find undeclared topics, and undeclared action types within the declared topics."""
    is_declared_topic = F.col("topic").isin(*TOPICS)
    action = F.col("action_type")
    violation_cols = {
        "field_name": F.when(is_declared_topic, "action_type").otherwise("topic"),
        "found_value": F.when(is_declared_topic, action).otherwise(F.col("topic")),
    }
    undeclared = decode(messages, ["action_type"]).filter(
        ~is_declared_topic | ~action.isin(*ACTIONS)
    )
    return _aggregate_volumes(
        _compute_volume_per_word(
            undeclared.withColumns(violation_cols), *violation_cols
        ),
        *violation_cols,
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level keys and JSON types observed in each topic."""
    masked_payload = mask_string_values(F.col("msg_value").cast("string"))
    word_volumes = _compute_volume_per_word(
        filter_by_topics(messages).withColumn("shape", masked_payload), "shape"
    )
    fields = (
        _aggregate_volumes(word_volumes, "topic", "shape")
        .select("*", F.inline(infer_field_types(F.col("shape"))))
        .withColumn("declared", F.col("field_name").isin(*EVENT_FIELDS))
    )
    return _aggregate_volumes(fields, "topic", "field_name", "json_type", "declared")


def _compute_volume_per_word(messages: DataFrame, *keys: str) -> DataFrame:
    time_bounds = {
        "first_seen": F.min("msg_timestamp"),
        "last_seen": F.max("msg_timestamp"),
    }
    return build_offset_bitmaps(messages, *keys, **time_bounds).withColumn(
        "message_count", F.bit_count("bits")
    )


def _aggregate_volumes(volumes: DataFrame, *keys: str) -> DataFrame:
    return volumes.groupBy(*keys).agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def find_strict_reader_failures(messages: DataFrame) -> DataFrame:
    """Find where a strict reader fails in each partition, and count the read and blocked messages.

    To avoid sorting partitions, the log is scanned once into bitmaps, whose bits are then counted
    on either side of the first malformed offset.
    """
    is_malformed = F.col("halts")
    message_count = F.bit_count("bits")
    flagged_messages = decode(filter_by_topics(messages), ["is_object"]).withColumn(
        "halts", ~is_well_formed()
    )
    bitmaps = materialize(
        build_offset_bitmaps(flagged_messages, "halts", least=F.min("msg_offset"))
    )
    stop_offsets = (
        bitmaps.filter(is_malformed)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min("least").alias("stop_offset"))
    )
    read_count = count_offsets_below("stop_offset")
    return (
        bitmaps.join(materialize(stop_offsets), list(PARTITION_COLUMNS), "left")
        .groupBy(*PARTITION_COLUMNS, "stop_offset")
        .agg(
            F.sum(read_count).alias("messages_read"),
            F.sum(message_count - read_count).alias("messages_blocked"),
            F.sum(F.when(is_malformed, message_count).otherwise(0)).alias(
                "bad_messages"
            ),
        )
    )
