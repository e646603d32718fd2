"""Replay a stored message log to a streaming job in batches, simulating its original arrival."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.model import MESSAGE_SCHEMA
from cartwake.sources.messages import FileLog
from cartwake.storage import (
    SPLITTABLE_PARQUET_OPTIONS,
    HadoopFileSystem,
    write_partitioned,
)


class LogReplay:
    """Stages messages in numbered batches (`wave` partitions) and releases each to `source`.

    The log is written once, without a shuffle; releasing a batch only moves a directory. A replay
    reopened on the same directory resumes where it left off.
    """

    def __init__(self, messages: DataFrame, batch_id_col: Column, replay_dir: str):
        self._files = HadoopFileSystem(messages.sparkSession)
        self._waiting = f"{replay_dir}/waiting"
        self.source = FileLog(f"{replay_dir}/arrived")
        if not self._files.exists(self.source.path):
            write_partitioned(
                messages.withColumn("wave", batch_id_col), "wave", self._waiting
            )
            self._files.make_folder(self.source.path)

    def waiting(self) -> list[int]:
        names = self._files.names(self._waiting)
        return sorted(
            int(name.removeprefix("wave="))
            for name in names
            if name.startswith("wave=")
        )

    def release(self, batch_id: int) -> None:
        """Make a batch visible to `source`, unless it is empty or already released."""
        if batch_id in self.waiting():
            self.hand_over(batch_id, f"{self.source.path}/wave={batch_id}")

    def hand_over(self, batch_id: int, target_dir: str) -> None:
        """Move a pending batch's files to `target_dir`, which must not exist yet."""
        self._files.move(f"{self._waiting}/wave={batch_id}", target_dir)

    def release_next(self) -> None:
        for batch_id in self.waiting()[:1]:
            self.release(batch_id)


def create_batched_source(
    spark: SparkSession,
    path: str,
    topics: Sequence[str],
    staging_dir: str,
    num_batches: int = 2,
) -> FileLog:
    """Create a source that reads the log at `path` in roughly `num_batches` micro-batches.

    A file is never split across batches, so a log with too few files is first rewritten as smaller
    files in `staging_dir`.
    """
    log_df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    if len(log_df.inputFiles()) < num_batches:
        filtered_df = log_df.filter(F.col("topic").isin(*topics))
        rows_per_file = math.ceil(filtered_df.count() / num_batches)
        writer = filtered_df.write.options(
            **SPLITTABLE_PARQUET_OPTIONS, maxRecordsPerFile=rows_per_file
        )
        writer.mode("ignore").parquet(staging_dir)
        log_df = spark.read.schema(MESSAGE_SCHEMA).parquet(staging_dir)
        path = staging_dir
    return FileLog(
        path, files_per_batch=math.ceil(len(log_df.inputFiles()) / num_batches)
    )
