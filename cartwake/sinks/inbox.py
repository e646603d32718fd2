"""Storage for a consumer group's consumed events and offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.model import EVENT_FIELDS, PARTITION_COLUMNS, POSITION_COLUMNS
from cartwake.operators.codec import decode, filter_by_topics
from cartwake.operators.offsets import get_committed_offsets, filter_unread_messages
from cartwake.operators.positions import deduplicate_messages
from cartwake.sinks.deliveries import Deliveries
from cartwake.storage import materialize

_EVENT_SCHEMA = (
    "topic string, msg_partition bigint, msg_offset bigint, shopping_timestamp timestamp, "
    "action_type string, target string, value string, url string, started_from string"
)
_POSITION_SCHEMA = "topic string, msg_partition bigint, next_offset bigint"


class GroupInbox:
    """Sink that atomically commits a consumer group's unread events and new offsets on each run."""

    def __init__(self, spark: SparkSession, path: str, group: str):
        self.spark = spark
        self.group = group
        self._runs = Deliveries(spark, path)

    def deliver(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        """Write and return unread events. Stored offsets take precedence over broker `commits`."""
        run_id = self._runs.next_number()
        if run_id:
            start_offsets = self._positions(self._runs.path_of(run_id - 1))
        else:
            group_commits = commits.filter(F.col("group_name") == self.group)
            start_offsets = materialize(
                get_committed_offsets(group_commits).drop("group_name")
            )

        def to_events(df: DataFrame) -> DataFrame:
            return decode(df).select(*POSITION_COLUMNS, *EVENT_FIELDS, "started_from")

        def write_events_and_offsets(staging_dir: str) -> None:
            events = deduplicate_messages(
                filter_unread_messages(filter_by_topics(messages), start_offsets),
                to_events,
            )
            events.write.parquet(f"{staging_dir}/events")
            next_offsets = self._events(staging_dir).select(
                *PARTITION_COLUMNS, F.col("msg_offset") + 1
            )
            max_offset = F.max("next_offset").alias("next_offset")
            end_offsets = (
                start_offsets.union(next_offsets)
                .groupBy(*PARTITION_COLUMNS)
                .agg(max_offset)
            )
            end_offsets.write.parquet(f"{staging_dir}/positions")

        self._runs.commit(run_id, write_events_and_offsets)
        return self._events(self._runs.path_of(run_id))

    def _events(self, run_dir: str) -> DataFrame:
        return self.spark.read.schema(_EVENT_SCHEMA).parquet(f"{run_dir}/events")

    def _positions(self, run_dir: str) -> DataFrame:
        return self.spark.read.schema(_POSITION_SCHEMA).parquet(f"{run_dir}/positions")
