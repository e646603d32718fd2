"""Sinks for the result collection, which stores one document per closed window and action."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwake.model import DOCUMENT_SCHEMA
from cartwake.operators.documents import to_documents
from cartwake.sinks.deliveries import Deliveries

# Supported document storage schemas, which differ only in field names.
DOCUMENT_SCHEMAS = {
    "standard": DOCUMENT_SCHEMA,
    "spark": (
        "doc_id string, window struct<start: timestamp, end: timestamp>, "
        "action_type string, count bigint"
    ),
}


class CountSink(Protocol):
    def append(self, counts: DataFrame, batch_id: int) -> None:
        """Write a batch of window counts. Implementations must be idempotent."""


class FolderCollection:
    """Parquet-backed collection that writes one delivery per batch and compacts completed days."""

    def __init__(self, spark: SparkSession, path: str, shape: str = "standard"):
        self._deliveries = Deliveries(spark, path, merge_daily=True)
        self._shape = shape

    def append(self, counts: DataFrame, batch_id: int) -> None:
        self._deliveries.append(
            _conform_to_schema(to_documents(counts, batch_id), self._shape), batch_id
        )

    def read(self) -> DataFrame:
        """Return the documents in the standard schema, regardless of the storage schema."""
        stored = self._deliveries.read(DOCUMENT_SCHEMAS[self._shape])
        return _conform_to_schema(stored.drop("delivery"), "standard")


@dataclass(frozen=True)
class DocumentStore:
    """MongoDB-backed collection. Replayed batches reuse their IDs and replace their documents."""

    uri: str = field(repr=False)
    database: str
    collection: str
    shape: str = "standard"
    connector: str = "mongodb"

    def append(self, counts: DataFrame, batch_id: int) -> None:
        (
            _conform_to_schema(to_documents(counts, batch_id), self.shape)
            .withColumnRenamed("doc_id", "_id")
            .write.format(self.connector)
            .option("connection.uri", self.uri)
            .options(
                database=self.database,
                collection=self.collection,
                operationType="replace",
            )
            .mode("append")
            .save()
        )


def _conform_to_schema(documents: DataFrame, shape: str) -> DataFrame:
    renamed = F.struct("*").cast(StructType.fromDDL(DOCUMENT_SCHEMAS[shape]))
    return documents.select(renamed.alias("document")).select("document.*")
