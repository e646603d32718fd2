"""Directory-backed storage for deliveries: named, atomically committed batches."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cartwake.storage import SPLITTABLE_PARQUET_OPTIONS, HadoopFileSystem

MERGED_PREFIX = "merged-"

_PREFIX = "delivery="
_MANIFEST = "_replaces"
_MERGED_FILE_BYTES = 256 * 2**20


class Deliveries:
    """Store that writes each delivery to a staging directory, then renames it to `delivery=NAME`.

    Readers never see a partial delivery, and committing the same name again, as with a replayed
    micro-batch, is a no-op. As with a streaming checkpoint, the file system must support atomic
    directory renames, and the directory must be owned by a single job.

    A merged delivery has a manifest of the deliveries it replaces. Committing it atomically hides
    them from `read`, although they still count as committed. With `merge_daily`, the first `append`
    of a UTC day compacts the deliveries this instance wrote on previous days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        merge_daily: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._merge_daily = merge_daily
        self._files = HadoopFileSystem(spark)
        self._made_here: dict[str, date] = {}
        self._merges: set[str] = set()
        self._replaced: set[str] = set()
        self._files.make_folder(path)
        self._note_merges()

    def path_of(self, name: int | str) -> str:
        return f"{self.path}/{_PREFIX}{name}"

    def has(self, name: int | str) -> bool:
        return str(name) in self._replaced or self._files.exists(self.path_of(name))

    def names(self) -> list[str]:
        """Return the names of deliveries that have not been replaced by compaction."""
        return [name for name in self._note_merges() if name not in self._replaced]

    def commit(self, name: int | str, write_fn: Callable[[str], None]) -> bool:
        """Stage a delivery with `write_fn` and commit it. Return False if already committed."""
        if self.has(name):
            return False
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging_dir)
            self._files.move(staging_dir, self.path_of(name))
        finally:
            self._files.remove(staging_dir)
        self._made_here[str(name)] = today()
        return True

    def append(self, df: DataFrame, name: int | str) -> None:
        """Commit `df` as a delivery. Can be used as a `foreachBatch` callback.

        A replayed batch is still evaluated so that the streaming query commits its state.
        """
        if not self.commit(
            name,
            df.write.format(self._format).options(**SPLITTABLE_PARQUET_OPTIONS).save,
        ):
            df.write.format("noop").mode("append").save()
        elif (
            self._merge_daily
            and min(self._made_here.values()) < self._made_here[str(name)]
        ):
            self.merge_finished_days(df.schema.toDDL(), self._made_here.get)

    def merge_finished_days(
        self, schema: str, get_date: Callable[[str], date | None]
    ) -> None:
        """Compact unmerged deliveries by day, skipping the latest day and undated deliveries."""
        names_by_day = defaultdict(list)
        for name in self.names():
            if not name.startswith(MERGED_PREFIX) and (day := get_date(name)):
                names_by_day[day].append(name)
        for day in sorted(names_by_day)[:-1]:
            self._merge(
                schema,
                names_by_day[day],
                f"{MERGED_PREFIX}{day}-from-{names_by_day[day][0]}",
            )

    def next_number(self) -> int:
        """Return the highest numeric delivery name plus one, for runs without a batch ID."""
        names = [*self.names(), *self._replaced]
        return max((int(name) for name in names if name.isdigit()), default=-1) + 1

    def undelivered(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Anti-join `df` with the committed rows on `key`, so reruns append only new input."""
        names = self.names()
        if not names:
            return df
        committed_keys = self.read(df.select(*key).schema.toDDL(), *names)
        return df.join(committed_keys, list(key), "left_anti").select(*df.columns)

    def read(self, schema: str, *names: int | str) -> DataFrame:
        """Read the named deliveries (all by default), with each name in the `delivery` column."""
        schema = f"{schema}, delivery string"
        paths = [self.path_of(name) for name in names or self.names()]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(self._format).schema(schema)
        return reader.options(basePath=self.path, lineSep="\n").load(paths)

    def retire_before(self, cutoff: int) -> None:
        """Delete deliveries numbered below `cutoff`, but only those written by this instance."""
        self._remove_own([name for name in self._made_here if int(name) < cutoff])

    def _merge(self, schema: str, names: list[str], merged_name: str) -> None:
        def write_merged(staging_dir: str) -> None:
            total_bytes = sum(self._files.size(self.path_of(name)) for name in names)
            df = self.read(schema, *names).drop("delivery")
            coalesced = df.coalesce(max(1, math.ceil(total_bytes / _MERGED_FILE_BYTES)))
            coalesced.write.format(self._format).options(
                **SPLITTABLE_PARQUET_OPTIONS
            ).save(staging_dir)
            self._files.write_text(f"{staging_dir}/{_MANIFEST}", json.dumps(names))

        self.commit(merged_name, write_merged)
        self._made_here.pop(merged_name, None)
        self._note_merges()
        self._remove_own([name for name in names if name in self._replaced])

    def _remove_own(self, names: list[str]) -> None:
        for name in names:
            if self._made_here.pop(name, None):
                self._files.remove(self.path_of(name))

    def _note_merges(self) -> list[str]:
        """Load any new merge manifests and return all delivery names in the directory."""
        entries = self._files.names(self.path)
        names = [
            entry.removeprefix(_PREFIX)
            for entry in entries
            if entry.startswith(_PREFIX)
        ]
        for name in {
            name for name in names if name.startswith(MERGED_PREFIX)
        } - self._merges:
            manifest = self._files.read_text(f"{self.path_of(name)}/{_MANIFEST}")
            self._replaced.update(json.loads(manifest))
            self._merges.add(name)
        return names


def today() -> date:
    return datetime.now(UTC).date()
