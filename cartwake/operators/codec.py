"""Encode and decode event messages. All transformations support batch and streaming input."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions import payloads
from cartwake.functions.columns import with_pushdown_barrier
from cartwake.functions.times import format_iso_timestamp, to_window_time
from cartwake.model import (
    EVENT_FIELDS,
    EVENT_TIME,
    POSITION_COLUMNS,
    TEXT_FIELDS,
    TOPICS,
    WINDOW_TIME,
)

# Prefix of a landing page event's value, followed by the page title.
LANDING_PREFIX = "Home Page engagement - "

# The timestamp_type for timestamps set by the producer rather than the broker.
CREATE_TIME = 0


def filter_by_topics(messages: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics))


def decode(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS, strict: bool = False
) -> DataFrame:
    """Parse each message's payload and add `fields` as columns; fewer fields decode faster.

    Supports the five event fields, `time_text` (the raw timestamp string) and `is_object`.
    A payload that is not a single complete JSON object yields null fields, while an unparseable
    timestamp nulls only the event time. With `strict`, a payload that is not a JSON object or not
    valid UTF-8 fails the job.
    """
    if strict:
        messages = _assert_well_formed(messages)
    parsed, exact, columns = _build_decode_expressions(tuple(fields))
    parsed_messages = messages.withColumn("_parsed", parsed).withColumn("_exact", exact)
    return parsed_messages.select("*", columns).drop("_parsed", "_exact")


@cache
def _build_decode_expressions(fields: tuple[str, ...]) -> tuple[Column, Column, Column]:
    """Build the column expressions that decode `fields`.

    Cached because building them takes many JVM calls, and some jobs need them in every batch.
    """
    keys = EVENT_TIME, *(key for key in TEXT_FIELDS if key in fields)
    parsed, exact = F.col("_parsed"), F.col("_exact")
    is_object = payloads.is_json_object(parsed)
    needs_exact_parse = reduce(
        or_, (payloads.may_contain_numbers(parsed[key]) for key in keys)
    )

    def build_field_column(name: str) -> Column:
        if name == "is_object":
            return is_object
        if name == EVENT_TIME:
            return F.when(
                is_object, payloads.parse_event_time(parsed[name], exact[0].is_number)
            )
        key = EVENT_TIME if name == "time_text" else name
        return F.when(is_object, F.coalesce(exact[keys.index(key)].text, parsed[key]))

    return (
        payloads.parse_json_object(_text(), keys),
        F.when(
            is_object & needs_exact_parse, payloads.extract_exact_fields(_text(), keys)
        ),
        with_pushdown_barrier(
            *(build_field_column(name).alias(name) for name in fields)
        ),
    )


def is_well_formed() -> Column:
    """Check that a decoded payload is one JSON object in valid UTF-8, as strict mode requires."""
    return F.col("is_object") & F.is_valid_utf8(_text())


def _assert_well_formed(messages: DataFrame) -> DataFrame:
    error_message = F.format_string(
        "unreadable payload in %s/%d at offset %d", *POSITION_COLUMNS
    )
    decoded = decode(messages, ["is_object"])
    return decoded.filter(F.assert_true(is_well_formed(), error_message).isNull()).drop(
        "is_object"
    )


def _text() -> Column:
    return F.col("msg_value").cast("string")


def decode_timestamped_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode event time and `fields` for subscribed topics, dropping rows with no event time."""
    events = decode(filter_by_topics(messages), (EVENT_TIME, *fields))
    timestamped = events.filter(F.col(EVENT_TIME).isNotNull())
    return timestamped.withColumn(WINDOW_TIME, to_window_time(EVENT_TIME))


def encode_actions(actions: DataFrame, send_time: datetime | None = None) -> DataFrame:
    """Encode each browser action as a message with a null key.

    Actions without a timestamp use `send_time`, which defaults to the current time.
    Action IDs are assigned in arrival order, so they serve as offsets in a file-based log.
    """
    sent_at = F.lit(send_time) if send_time else F.current_timestamp()
    value = F.coalesce("value", F.concat(F.lit(LANDING_PREFIX), "page_title"))
    payload = payloads.serialize_payload(format_iso_timestamp(EVENT_TIME))
    events = actions.withColumns(
        {"value": value, EVENT_TIME: F.coalesce("acted_at", sent_at)}
    )
    return events.select(
        *_build_message_columns(F.col("action_id"), F.col("topic"), payload, sent_at)
    )


def build_probe_messages(
    spark: SparkSession, topic: str, text: str, num_messages: int
) -> DataFrame:
    """Build messages with the raw payload `text` to test whether a topic accepts writes."""
    envelope = _build_message_columns(
        F.col("id"), F.lit(topic), F.lit(text), F.current_timestamp()
    )
    return spark.range(num_messages).select(*envelope)


def _build_message_columns(
    offset: Column, topic: Column, payload: Column, sent_at: Column
) -> list[Column]:
    return [
        offset.alias("msg_offset"),
        topic.alias("topic"),
        F.lit(0).cast("bigint").alias("msg_partition"),
        F.lit(None).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        sent_at.alias("msg_timestamp"),
        F.lit(CREATE_TIME).alias("timestamp_type"),
    ]


def normalize(messages: DataFrame) -> DataFrame:
    """Reserialize payloads in canonical form, dropping messages with no event time."""
    payload = payloads.serialize_payload(format_iso_timestamp(EVENT_TIME)).cast(
        "binary"
    )
    events = decode_timestamped_events(messages, *TEXT_FIELDS)
    return events.withColumn("msg_value", payload).select(*messages.columns)


def extract_payload_fields(
    messages: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select `passthrough_columns`, followed by the raw payload and its five fields as strings."""
    fields = ("time_text", *TEXT_FIELDS)
    payload = F.col("msg_value").cast("string").alias("payload")
    return decode(messages, fields).select(*passthrough_columns, payload, *fields)
