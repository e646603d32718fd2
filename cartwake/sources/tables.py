"""Table readers. Each table is a file or directory named NAME.parquet in the data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cartwake.model import TABLE_SCHEMAS
from cartwake.storage import HadoopFileSystem


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_actions")


def to_stream_glob(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark only streams directories and globs."""
    if not HadoopFileSystem(spark).is_file(path):
        return path
    parent_dir, filename = posixpath.split(path)
    return posixpath.join(parent_dir, f"{{{filename}}}")
