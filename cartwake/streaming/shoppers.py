"""Streaming views of shoppers and products: visits, trending products and availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.availability import REPORT_TOPIC, get_latest_availability
from cartwake.operators.engagement import count_hourly_cart_adds, rank_trending_products
from cartwake.operators.visitors import sessionize_events
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.keyed import KeyedTable
from cartwake.streaming.consumer import LARGE_STATE_SETTINGS, Consumer

VISIT_SCHEMA = (
    "visitor string, first_event timestamp, last_event timestamp, event_count bigint, "
    "add_count bigint, checked_out boolean"
)
RANKING_SCHEMA = (
    "hour_start timestamp, product_rank int, product string, add_count bigint"
)
AVAILABILITY_SCHEMA = (
    "product string, available boolean, as_of timestamp, last_unavailable_at timestamp"
)

# Merge sessions locally to avoid shuffling every event from a high-volume bot to a single task.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_visits(consumer: Consumer, sink: Deliveries) -> StreamingQuery:
    """Append each visit once the watermark is 30 minutes past its last event."""
    writer = (
        sessionize_events(consumer.events())
        .writeStream.outputMode("append")
        .foreachBatch(sink.append)
    )
    return consumer.launch(
        writer, {**LARGE_STATE_SETTINGS, **_LOCAL_SESSION_MERGE_SETTINGS}
    )


def start_trending_products(
    consumer: Consumer, sink: Deliveries, limit: int = 10
) -> StreamingQuery:
    """Append hourly rankings. All counts for an hour are finalized and ranked in the same batch."""

    def write_rankings(hourly_counts_df: DataFrame, batch_id: int) -> None:
        sink.append(rank_trending_products(hourly_counts_df, limit), batch_id)

    writer = count_hourly_cart_adds(consumer.events("url")).writeStream.outputMode(
        "append"
    )
    return consumer.launch(writer.foreachBatch(write_rankings), LARGE_STATE_SETTINGS)


def availability_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, AVAILABILITY_SCHEMA, ["product"])


def start_availability(consumer: Consumer, table: KeyedTable) -> StreamingQuery:
    """Upsert the availability of each product in a batch. Late reports are never dropped."""
    writer = get_latest_availability(
        consumer.messages([REPORT_TOPIC])
    ).writeStream.outputMode("update")
    return consumer.launch(writer.foreachBatch(table.upsert), LARGE_STATE_SETTINGS)
