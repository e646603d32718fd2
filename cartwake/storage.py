"""Shared storage utilities: session work directories and file system operations for sinks."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartwake.session import temporary_defaults, is_local

# Keep row groups small so that multiple tasks can read one file in parallel.
SPLITTABLE_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "100000",
    "parquet.block.size": str(8 * 2**20),
}

# Config key and default for the maximum row count at which a narrow numeric table is broadcast.
BROADCAST_ROWS_SETTING = "spark.cartwake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

_allocated_work_dirs: ContextVar[list[str]] = ContextVar(
    "work folders of the current scratch space"
)


def allocate_work_dir(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwake-"))
        root = sc.getCheckpointDir()
    path = f"{root.rstrip('/')}/cartwake-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    _allocated_work_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track the work directories allocated inside the block and delete them on exit.

    DataFrames backed by those directories must be consumed or written elsewhere before then.
    """
    work_dirs: list[str] = []
    token = _allocated_work_dirs.set(work_dirs)
    try:
        yield
    finally:
        _allocated_work_dirs.reset(token)
        for work_dir in work_dirs:
            HadoopFileSystem(spark).remove(work_dir)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to a work directory and read it back, using `target_session` if given.

    This truncates lineage in a way that survives executor loss. It also helps join planning: Spark
    sees the actual size, broadcasts the table if it is under `spark.sql.autoBroadcastJoinThreshold`,
    and otherwise plans a plain shuffle join whose skewed partitions AQE can split.
    """
    spark = df.sparkSession
    path = allocate_work_dir(spark, "table")
    df.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(path)
    return (target_session or spark).read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, fixed-width materialized table is small enough to broadcast."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write `df` as Parquet, partitioned by `partition_col`.

    Each task keeps one writer open per value and sorts only if it hits the concurrent writer limit.
    """
    with temporary_defaults(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
    ):
        df.write.options(**SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            partition_col
        ).parquet(path)


class HadoopFileSystem:
    """File operations for any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def scheme(self, path: str) -> str:
        return self._locate(path)[0].getUri().getScheme()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, source_path = self._locate(source)
        if self.exists(target) or not fs.rename(source_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete `path` recursively. Callers must only pass paths they created in this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file via a temp file and rename, so readers never see partial data."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.replace(temp_path.toString(), path)

    def replace(self, source: str, target: str) -> None:
        """Overwrite `target` with `source` in a single rename operation."""
        fs, target_path = self._locate(target)
        fs_package = self._jvm.org.apache.hadoop.fs
        overwrite = fs_package.Options.Rename.OVERWRITE
        options = self._jvm.java.lang.reflect.Array.newInstance(overwrite.getClass(), 1)
        options[0] = overwrite
        file_context = fs_package.FileContext.getFileContext(
            fs.getUri(), self._configuration
        )
        file_context.rename(self._path(source), target_path, options)
