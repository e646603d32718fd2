"""Streaming job that watches a directory of browser actions and publishes them to topics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwake.model import TABLE_SCHEMAS
from cartwake.operators.codec import encode_actions
from cartwake.sinks.topics import TopicSink
from cartwake.sources.tables import to_stream_glob
from cartwake.streaming.consumer import launch


def start_publisher(
    spark: SparkSession,
    actions_path: str,
    topic_sink: TopicSink,
    checkpoint_path: str,
    live: bool = False,
    send_time: datetime | None = None,
) -> StreamingQuery:
    """Publish action files as they arrive. A failed send fails the batch so it can be retried."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts and distinguishes publishers that share topics.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        topic_sink.publish(batch_df, f"{query_id}-{batch_id}")

    reader = spark.readStream.schema(TABLE_SCHEMAS["shopper_actions"])
    actions_df = reader.parquet(
        to_stream_glob(spark, actions_path), recursiveFileLookup=True
    )
    messages_df = encode_actions(actions_df, send_time)
    return launch(
        spark,
        messages_df.writeStream.foreachBatch(publish_batch),
        checkpoint_path,
        live,
    )
