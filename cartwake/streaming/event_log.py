"""Streaming job that writes each event as a human-readable log entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.functions.text import LOG_LABELS, format_log_entry
from cartwake.model import POSITION_COLUMNS
from cartwake.operators.codec import decode
from cartwake.sinks.deliveries import Deliveries
from cartwake.streaming.consumer import Consumer

_RECORD_SCHEMA = "topic string, msg_partition bigint, msg_offset bigint, entry string, msg_value binary"


class EventLog:
    """An event log stored as plain `text` and as `records` with topic, partition and offset.

    Payloads that are not JSON objects are quarantined in `records` with their raw bytes.
    The first `show` entries of each batch are also printed to the console for monitoring.
    """

    def __init__(self, spark: SparkSession, path: str, show: int = 0):
        self._records = Deliveries(spark, f"{path}/records", merge_daily=True)
        self._text = Deliveries(spark, f"{path}/text", "text", merge_daily=True)
        self._show = show

    def append(self, records: DataFrame, batch_id: int) -> None:
        self._records.append(records, batch_id)
        entries = self.entries(batch_id).select("entry")
        self._text.append(entries, batch_id)
        if not self._show:
            return
        for (entry,) in entries.take(self._show):
            print(entry, flush=True)
        if (remaining := entries.count() - self._show) > 0:
            print(
                f"\n... and {remaining} more in {self._text.path_of(batch_id)}",
                flush=True,
            )

    def entries(self, *batch_ids: int) -> DataFrame:
        records = self._records.read(_RECORD_SCHEMA, *batch_ids)
        return records.filter(F.col("entry").isNotNull()).select(
            *POSITION_COLUMNS, "entry"
        )

    def set_aside(self) -> DataFrame:
        records = self._records.read(_RECORD_SCHEMA)
        return records.filter(F.col("entry").isNull()).select(
            *POSITION_COLUMNS, "msg_value"
        )


def build_log_records(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return each message's position with its log `entry`, or its raw payload if malformed."""
    is_valid = F.col("is_object")
    events = decode(messages, ("is_object", *(name for _, name in LOG_LABELS)), strict)
    return events.select(
        *POSITION_COLUMNS,
        F.when(is_valid, format_log_entry()).alias("entry"),
        F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
    )


def start_event_log(
    consumer: Consumer, log: EventLog, strict: bool = False
) -> StreamingQuery:
    """Log each message once. Malformed payloads are quarantined, or fail the job if `strict`."""
    records = build_log_records(consumer.messages(), strict)
    return consumer.launch(records.writeStream.foreachBatch(log.append))
