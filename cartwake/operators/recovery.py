"""Recovery of rejected messages with fixable wrapping, encoding, casing or timestamp errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import payloads
from cartwake.functions.columns import with_pushdown_barrier
from cartwake.functions.text import ascii_lower
from cartwake.functions.times import format_iso_timestamp
from cartwake.model import ACTIONS, EVENT_FIELDS, EVENT_TIME, TEXT_FIELDS, TOPICS
from cartwake.operators.codec import decode, is_well_formed

# Columns that identify the source message of a recovered event.
SOURCE_POSITION = ("source_topic", "msg_partition", "source_offset")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return distinct messages with bad JSON, no event time, or an undeclared topic or action."""
    is_declared = F.col("topic").isin(*TOPICS) & F.col("action_type").isin(*ACTIONS)
    is_valid = is_declared & is_well_formed() & F.col(EVENT_TIME).isNotNull()
    events = decode(messages, (EVENT_TIME, "action_type", "is_object"))
    return events.filter(~is_valid.eqNullSafe(True)).select(messages.columns).distinct()


def recover_messages(rejected_messages: DataFrame) -> DataFrame:
    """Build a valid message for each event that can be recovered from the rejected messages.

    Each keeps its key and arrival time, and records its `SOURCE_POSITION` and its `item_no` within
    the source message. `time_filled` is true if the event time fell back to the arrival time. One
    message may yield several events and several topics may normalize to one, so the new offset is
    a hash of the source position and item index.
    """
    raw_text = F.col("msg_value").cast("string")
    decoded_text = F.when(F.is_valid_utf8(raw_text), raw_text).otherwise(
        F.decode("msg_value", "ISO-8859-1")
    )
    item, fields = F.col("item"), F.col("members")
    is_object = payloads.is_json_object(payloads.parse_json_object(item, ()))
    parsed = F.when(
        is_object, payloads.extract_exact_fields(item, EVENT_FIELDS, any_case=True)
    )
    events = (
        rejected_messages.select(
            "*",
            with_pushdown_barrier(
                payloads.unquote_json_string(decoded_text).alias("text")
            ),
        )
        .select("*", F.posexplode(payloads.items(F.col("text"))).alias("place", "item"))
        .select("*", with_pushdown_barrier(parsed.alias("members")))
        .withColumns(
            {name: fields[EVENT_FIELDS.index(name)].text for name in TEXT_FIELDS}
        )
        .withColumns(
            {"source_topic": F.col("topic"), "source_offset": F.col("msg_offset")}
        )
        .withColumns(
            {name: ascii_lower(F.trim(name)) for name in ("topic", "action_type")}
        )
        .filter(F.col("topic").isin(*TOPICS) & F.col("action_type").isin(*ACTIONS))
    )
    parsed_time = payloads.parse_event_time(fields[0].text, fields[0].is_number)
    recovered_cols = {
        "item_no": F.col("place") + 1,
        "time_filled": parsed_time.isNull(),
        "msg_offset": F.shiftrightunsigned(F.xxhash64(*SOURCE_POSITION, "place"), 2),
        "msg_value": payloads.serialize_payload(format_iso_timestamp(EVENT_TIME)).cast(
            "binary"
        ),
    }
    timestamped_events = events.withColumn(
        EVENT_TIME, F.coalesce(parsed_time, "msg_timestamp")
    )
    return timestamped_events.withColumns(recovered_cols).select(
        *rejected_messages.columns,
        "source_topic",
        "source_offset",
        "item_no",
        "time_filled"
    )
