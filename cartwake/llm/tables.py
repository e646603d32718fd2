"""Shared helpers for reading, deduplicating, sampling and materializing corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.session import temporary_defaults
from cartwake.sources.tables import get_table_path
from cartwake.storage import BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS, materialize

_LOW_RESOURCE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, and tasks process smaller blocks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}
_SAMPLING_BUCKETS = 2**40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `labels` or `embeddings`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per `key`, for operators that require unique keys.

    Rows with a null key are dropped. Among duplicates, the row with the greatest `content` is
    kept. If there are no duplicates, only the key column is shuffled to confirm that.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    selected_row = F.max_by(row_struct, F.struct(content, F.to_json(row_struct)))
    return df.groupBy(key).agg(selected_row.alias("row")).select("row.*")


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def is_sample_candidate(sample_key: Column, limit: int, total_rows: int) -> Column:
    """Check whether a uniform `sample_key` is plausibly in the lowest `limit` of `total_rows`."""
    return sample_key < (2 * limit + 50) / max(total_rows, 1)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected by content hash."""
    sample_key = uniform_hash(*df.columns)
    candidates = df.filter(is_sample_candidate(sample_key, limit, df.count()))
    return candidates.orderBy(sample_key, *df.columns).limit(limit)


def settle(df: DataFrame) -> DataFrame:
    """Call `materialize` with settings that reduce disk and memory usage."""
    with temporary_defaults(df.sparkSession, _LOW_RESOURCE_CONF):
        return materialize(df)


def broadcast_frequency_filter(counts: DataFrame) -> Column:
    """Return a filter on `seen` that keeps the most frequent rows within the broadcast limit."""
    remaining_capacity = int(
        counts.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
    )
    histogram = counts.groupBy(F.length(F.bin("seen"))).count()
    for bit_length, row_count in sorted(histogram.collect(), reverse=True):
        remaining_capacity -= row_count
        if remaining_capacity < 0:
            return F.col("seen") >= 2**bit_length
    return F.lit(True)
