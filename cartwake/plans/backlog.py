"""Run a streaming job over the stored log as a single backlog."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwake.sinks.deliveries import Deliveries
from cartwake.sources.messages import FileLog, MessageSource
from cartwake.sources.tables import get_table_path
from cartwake.storage import allocate_work_dir
from cartwake.streaming.consumer import Consumer, await_queries


class Backlog:
    """The stored log in `data_dir`, and the work directory for one job's checkpoint and output."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None):
        self.spark = spark
        self.log = get_table_path(data_dir, "topic_messages")
        self.work = work_dir or allocate_work_dir(spark, "stream")
        self.output = f"{self.work}/output"

    def consumer(
        self, source: MessageSource | None = None, start: str = "earliest"
    ) -> Consumer:
        return Consumer(
            self.spark, source or FileLog(self.log), f"{self.work}/checkpoint", start
        )

    def deliver(
        self, start_job: Callable[[Consumer, Deliveries], StreamingQuery], schema: str
    ) -> DataFrame:
        """Run a job that appends to the output directory, then return the directory's full contents."""
        sink = Deliveries(self.spark, self.output)
        await_queries(start_job(self.consumer(), sink))
        return sink.read(schema).drop("delivery")
