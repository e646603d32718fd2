"""Data quality plans for published messages."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.model import EVENT_TIME, POSITION_COLUMNS, TEXT_FIELDS
from cartwake.operators import quality, recovery
from cartwake.operators.codec import decode
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.topics import FolderTopics
from cartwake.sources.tables import read_messages
from cartwake.storage import materialize, allocate_work_dir, write_partitioned


def validate_and_quarantine_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store valid events and quarantine invalid messages with a reason, in a single commit.

    Each message, on any topic, is routed to exactly one destination. Its verdict is the first match
    among unknown_topic, empty, bad_encoding, not_object, no_time, bad_time, unknown_action and
    ok. Reruns in the same `work_dir` validate only new messages.
    """
    output = Deliveries(spark, work_dir or allocate_work_dir(spark, "validated"))
    validated = quality.validate(
        output.undelivered(read_messages(spark, data_dir), POSITION_COLUMNS)
    )
    output.commit(
        output.next_number(),
        lambda path: write_partitioned(validated, "destination", path),
    )
    return output.read(validated.schema.toDDL()).select(
        *POSITION_COLUMNS, "verdict", "destination"
    )


def recover_rejected_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair recoverable rejected messages and publish them as valid events.

    Invalid UTF-8 is decoded as Latin-1, double-encoded payloads are unwrapped, and arrays are
    exploded. Keys, topics and actions are matched case-insensitively, and topics and actions are
    trimmed. Missing or unparseable timestamps fall back to the arrival time. Unrecoverable messages
    are quarantined unchanged. Reruns in the same `work_dir` append only new records.
    Returns the published events with their source positions.
    """
    base_dir = work_dir or allocate_work_dir(spark, "recovery")
    rejected = materialize(
        recovery.get_rejected_messages(read_messages(spark, data_dir))
    )
    recovered = materialize(recovery.recover_messages(rejected))
    topics = FolderTopics(spark, f"{base_dir}/topics")
    topics.publish_new(recovered, recovery.SOURCE_POSITION)

    quarantine = Deliveries(spark, f"{base_dir}/quarantine")
    recovered_positions = recovered.select(*recovery.SOURCE_POSITION).toDF(
        *POSITION_COLUMNS
    )
    unrecoverable = rejected.join(
        recovered_positions, list(POSITION_COLUMNS), "left_anti"
    )
    quarantine.append(
        quarantine.undelivered(unrecoverable, POSITION_COLUMNS),
        quarantine.next_number(),
    )

    source_columns = (
        "source_topic",
        "msg_partition",
        "source_offset AS msg_offset",
        "item_no",
    )
    published = decode(topics.read(recovered.schema.toDDL()))
    return published.selectExpr(
        *source_columns, "topic", EVENT_TIME, "time_filled", *TEXT_FIELDS
    )


def strict_read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first offset per partition where a strict reader fails, and count blocked messages.

    A strict reader accepts only a single complete JSON object in valid UTF-8. `stop_offset` is null
    for partitions with no malformed messages. Duplicate rows are counted once.
    """
    return quality.find_strict_reader_failures(read_messages(spark, data_dir))


def out_of_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List undeclared topics and actions with their message counts and first and last seen times.

    These indicate new or misconfigured publishers. Case mismatches, extra spaces and empty strings
    are reported, but null actions are not. Duplicate rows are counted once.
    """
    return quality.find_undeclared_values(read_messages(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types to detect drift from the five declared fields.

    Returns one row per topic, top-level key and type, with the message count and first and last
    seen times. If a payload contains a duplicate key, the last value is used.
    """
    return quality.detect_schema_drift(read_messages(spark, data_dir))
