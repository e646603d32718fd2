"""Topic consumer jobs: decoding, logging, archiving, deduplication and resuming from offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.model import EVENT_FIELDS, EVENT_TIME, POSITION_COLUMNS
from cartwake.operators.codec import decode, filter_by_topics
from cartwake.plans.backlog import Backlog
from cartwake.sinks.inbox import GroupInbox
from cartwake.sources.tables import read_messages, read_table
from cartwake.storage import allocate_work_dir
from cartwake.streaming.archive import (
    EVENT_SCHEMA,
    Archive,
    start_archive,
    start_distinct_events,
)
from cartwake.streaming.consumer import await_queries
from cartwake.streaming.event_log import EventLog, start_event_log


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages from the subscribed topics into typed events with partition and offset.

    All rows are preserved, including duplicates. A payload that is not a single JSON object yields
    null fields instead of raising an error.
    """
    return decode(filter_by_topics(read_messages(spark, data_dir))).select(
        *POSITION_COLUMNS, *EVENT_FIELDS
    )


def stream_event_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the topics from the earliest offset and write a readable log entry per event.

    Returns each entry with its topic, partition and offset. Timestamps keep their original format,
    and missing fields appear as None. Payloads that are not JSON objects are quarantined without
    failing the job.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    event_log = EventLog(spark, backlog.output)
    await_queries(start_event_log(backlog.consumer(), event_log))
    return event_log.entries()


def stream_archive_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive deduplicated messages by event date and topic, and summarise the archive.

    The archive keeps messages beyond the broker's retention period. Late messages are never
    dropped, and those without an event time are stored under a null date. Returns the message count
    and event time range per date and topic.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    archive = Archive(spark, backlog.output)
    await_queries(start_archive(backlog.consumer(), archive))
    return (
        archive.read()
        .groupBy("event_date", "topic")
        .agg(
            F.count("*").alias("message_count"),
            F.min(EVENT_TIME).alias("first_event"),
            F.max(EVENT_TIME).alias("last_event"),
        )
    )


def stream_drop_retried_sends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drop duplicates caused by producer retries and redelivery from the stream.

    Events with an event time are deduplicated on topic, visitor and all five decoded fields.
    Partition, offset, arrival time and JSON formatting are ignored.
    """
    return Backlog(spark, data_dir, work_dir).deliver(
        start_distinct_events, EVENT_SCHEMA
    )


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group: str = "event_log",
) -> DataFrame:
    """Deliver a consumer group's unread messages and save its new offsets.

    Each partition resumes from the group's latest commit, even if it rewinds the offset, or from
    the earliest message if there is no committed offset. A rerun in the same `work_dir` delivers
    only new messages.
    """
    inbox = GroupInbox(spark, work_dir or allocate_work_dir(spark, "inbox"), group)
    commits = read_table(spark, data_dir, "offset_commits")
    events = inbox.deliver(read_messages(spark, data_dir), commits)
    return events.select(*POSITION_COLUMNS, EVENT_TIME, "action_type", "started_from")
