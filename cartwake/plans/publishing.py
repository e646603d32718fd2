"""Plans that publish new events, normalized payloads and raw message copies to topics."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.model import MESSAGE_SCHEMA, PARTITION_COLUMNS, POSITION_COLUMNS
from cartwake.operators.codec import normalize, extract_payload_fields, filter_by_topics
from cartwake.operators.documents import to_counts, extract_batch_id
from cartwake.operators.offsets import build_replay_messages
from cartwake.operators.positions import deduplicate_messages
from cartwake.sinks.collection import FolderCollection
from cartwake.sinks.metrics import MetricFeed
from cartwake.sinks.topics import FolderTopics
from cartwake.sources.replay import LogReplay
from cartwake.sources.tables import read_actions, read_messages, get_table_path
from cartwake.storage import materialize, allocate_work_dir
from cartwake.streaming.consumer import await_queries
from cartwake.streaming.publisher import start_publisher
from cartwake.streaming.system import Outputs, System

SEND_TIME = datetime(2025, 11, 4, tzinfo=UTC)
SECOND_WAVE_START = datetime(2025, 11, 1, 12, tzinfo=UTC)
THIRD_WAVE_START = datetime(2025, 11, 2, 18, 24, 30, tzinfo=UTC)


def publish_shopper_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    send_time: datetime = SEND_TIME,
) -> DataFrame:
    """Publish each browser action to its topic as a JSON event and return the published events.

    All rows are sent, including duplicates and rows for undeclared topics. A missing timestamp
    defaults to `send_time`, and a missing landing page value is derived from the page title.
    Reruns in the same `work_dir` send every row of new files and skip processed files.
    """
    base_dir = work_dir or allocate_work_dir(spark, "publisher")
    actions_path = get_table_path(data_dir, "shopper_actions")
    topics = FolderTopics(spark, f"{base_dir}/topics")
    await_queries(
        start_publisher(
            spark, actions_path, topics, f"{base_dir}/checkpoint", send_time=send_time
        )
    )
    return extract_payload_fields(
        topics.read(), F.col("msg_offset").alias("action_id"), "topic"
    )


def publish_and_count_end_to_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    send_time: datetime = SEND_TIME,
) -> DataFrame:
    """Publish the browser actions, consume the topics, and return window counts and counters.

    The window count, topic counter and event log queries consume the messages concurrently. Rows
    of kind "window" are labeled with an action, and those of kind "topic" with a topic.
    """
    base_dir = work_dir or allocate_work_dir(spark, "system")
    topics = FolderTopics(spark, f"{base_dir}/topics")
    outputs = Outputs(spark, f"{base_dir}/output")
    actions_path = get_table_path(data_dir, "shopper_actions")
    System(
        spark, actions_path, topics, outputs, f"{base_dir}/checkpoint", send_time
    ).run()
    window_counts = to_counts(outputs.collection.read()).selectExpr(
        "'window' AS kind", "window_start", "action_type AS label", "event_count"
    )
    return window_counts.union(
        outputs.counters.read().selectExpr("'topic'", "NULL", "topic", "total")
    )


def live_system_across_restart(
    spark: SparkSession,
    data_dir: str,
    second_wave: datetime = SECOND_WAVE_START,
    third_wave: datetime = THIRD_WAVE_START,
    send_time: datetime = SEND_TIME,
) -> DataFrame:
    """Replay actions through the streaming pipeline in three waves, restarting before the third.

    Simulates a deployment: the publisher ingests files as they arrive while the consumers run.
    Returns the closed windows from the `collection` and `metrics` sinks, each tagged with the wave
    that closed it, and a snapshot of the topic `counters` after each wave.
    """
    base_dir = allocate_work_dir(spark, "system")
    acted_at = F.col("acted_at")
    wave = (
        F.when(acted_at < F.lit(second_wave), 1)
        .when(acted_at < F.lit(third_wave), 2)
        .otherwise(3)
    )
    replay = LogReplay(read_actions(spark, data_dir), wave, f"{base_dir}/actions")

    def build_pipeline() -> System:
        collection = FolderCollection(spark, f"{base_dir}/collection", shape="spark")
        outputs = Outputs(
            spark,
            f"{base_dir}/output",
            collection,
            MetricFeed(spark, f"{base_dir}/metrics"),
        )
        topics = FolderTopics(spark, f"{base_dir}/topics")
        checkpoint_dir = f"{base_dir}/checkpoint"
        return System(
            spark, replay.source.path, topics, outputs, checkpoint_dir, send_time, 0
        )

    sink_results, last_batch_ids = [], []
    for waves in ([1, 2], [3]):
        pipeline = build_pipeline()
        with pipeline.started() as queries:
            for wave_no in waves:
                replay.release(wave_no)
                for query in queries:
                    query.processAllAvailable()
                last_batch_ids.append(pipeline.consumer("counts").last_batch())
                snapshot = materialize(pipeline.outputs.counters.read())
                sink_results.append(
                    snapshot.selectExpr(
                        "'counters'", str(wave_no), "NULL", "topic", "total"
                    )
                )

    closing_wave = 1 + sum(
        (F.col("batch_id") > last_id).cast("int") for last_id in last_batch_ids
    )
    stored_counts = to_counts(
        pipeline.outputs.collection.read(), extract_batch_id().alias("batch_id")
    )
    counts_by_sink = {
        "collection": stored_counts,
        "metrics": pipeline.outputs.metrics.read(),
    }
    for name, counts in counts_by_sink.items():
        sink_results.append(
            counts.select(
                F.lit(name), closing_wave, "window_start", "action_type", "event_count"
            )
        )
    combined = reduce(DataFrame.union, sink_results)
    return combined.toDF("sink", "wave_no", "window_start", "label", "event_count")


def normalize_payloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish every timestamped event in the canonical JSON format.

    Consumers then need not handle epoch timestamps, time zones, extra keys or non-string values.
    Messages are deduplicated, and their positions and field values are preserved.
    """
    topics = FolderTopics(spark, work_dir or allocate_work_dir(spark, "topics"))
    topics.publish_new(
        deduplicate_messages(
            filter_by_topics(read_messages(spark, data_dir)), normalize
        )
    )
    return extract_payload_fields(topics.read(), *POSITION_COLUMNS)


def atomic_raw_republish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delivery: str = "replay",
) -> DataFrame:
    """Copy all messages byte for byte to replay topics in a single atomic commit.

    Topic T is copied to T.replay with the same partitions and with offsets renumbered from 0.
    The write is idempotent per `delivery`. Returns each copy's source offset, size and digest.
    """
    topics = FolderTopics(spark, work_dir or allocate_work_dir(spark, "topics"))
    topics.publish(build_replay_messages(read_messages(spark, data_dir)), delivery)
    return topics.read(f"{MESSAGE_SCHEMA}, source_offset bigint").select(
        *PARTITION_COLUMNS,
        F.col("msg_offset").alias("new_offset"),
        "source_offset",
        F.translate(F.hex("msg_key"), "ABCDEF", "abcdef").alias("key_hex"),
        F.length("msg_value").cast("bigint").alias("value_bytes"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )
