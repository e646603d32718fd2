"""Upserts into plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.sinks.deliveries import Deliveries


class KeyedTable:
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    Each upsert writes a versioned delta, and reads return the latest row for each key. A full
    snapshot is written every `snapshot_every` versions to limit the number of deltas a read has
    to merge. Files are never modified in place, so a failed upsert leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 20,
    ):
        self._changes = Deliveries(spark, f"{path}/changes")
        self._snapshots = Deliveries(spark, f"{path}/snapshots")
        self._schema = schema
        self._key = key
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have one row per key. Usable as a `foreachBatch` callback."""
        self._changes.append(df, version)
        if version and version % self._snapshot_every == 0:
            self._snapshots.commit(version, self.read().write.parquet)
            # Retain the previous snapshot for readers that are still using it.
            self._snapshots.retire_before(version - self._snapshot_every)
            self._changes.retire_before(version - self._snapshot_every)

    def next_version(self) -> int:
        return self._changes.next_number()

    def read(self) -> DataFrame:
        """Read the current version of the table. Later upserts do not affect the result."""
        snapshot_version = self._snapshots.next_number() - 1
        # List versions explicitly so Spark does not treat two reads of the table as the same scan.
        delta_versions = [
            name for name in self._changes.names() if int(name) >= snapshot_version
        ]
        versioned_df = self._changes.read(self._schema, *delta_versions)
        if snapshot_version >= 0:
            versioned_df = versioned_df.unionByName(
                self._snapshots.read(self._schema, snapshot_version)
            )
        elif len(delta_versions) == 1:
            # A single upsert has one row per key, so there is nothing to merge.
            return versioned_df.drop("delivery")
        row = F.struct(*versioned_df.drop("delivery").columns)
        latest_row = F.max_by(row, F.col("delivery").cast("bigint"))
        return (
            versioned_df.groupBy(*self._key)
            .agg(latest_row.alias("row"))
            .select("row.*")
        )
