"""Plans that reconcile, backfill and compact the output of previous runs."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.times import HOUR, SECOND, parse_iso_timestamp, period_index
from cartwake.model import COUNT_SCHEMA, MESSAGE_SCHEMA, POSITION_COLUMNS
from cartwake.operators import documents
from cartwake.sinks.deliveries import MERGED_PREFIX, Deliveries
from cartwake.sinks.keyed import KeyedTable
from cartwake.sources.replay import LogReplay
from cartwake.sources.tables import read_messages, read_table
from cartwake.storage import materialize, allocate_work_dir


def compact_count_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the collection and report the duplicates caused by replays.

    Keeps the document with the highest ID per window and action. The report includes the number of
    copies, whether their counts differed, and the resulting overcount.
    """
    compacted = materialize(
        documents.compact_documents(read_table(spark, data_dir, "count_documents"))
    )
    output = Deliveries(spark, work_dir or allocate_work_dir(spark, "compacted"))
    output.append(documents.to_collection_schema(compacted), output.next_number())
    return compacted


def reconcile_counts_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored counts against the log to detect missing and duplicated windows.

    Only the overlapping time range is compared. Each window and action is classified as missing,
    extra, duplicated, differs or equal, in that order of precedence.
    """
    stored = read_table(spark, data_dir, "count_documents")
    return documents.reconcile_counts(stored, read_messages(spark, data_dir))


def backfill_counts_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert recomputed counts into a writable copy of the collection and return a merge report.

    Windows that predate the log keep their stored counts because they cannot be recomputed. Each
    window and action is marked inserted, updated, unchanged or kept. The merge is atomic.
    """
    path = work_dir or allocate_work_dir(spark, "backfill")
    collection = KeyedTable(spark, path, COUNT_SCHEMA, documents.COUNT_KEY)
    recomputed = materialize(
        documents.recompute_complete_windows(read_messages(spark, data_dir))
    )
    if not collection.next_version():
        stored = documents.compact_documents(
            read_table(spark, data_dir, "count_documents")
        )
        collection.upsert(stored.select(*recomputed.columns), 0)
    previous_counts = collection.read()
    collection.upsert(recomputed, collection.next_version())
    return documents.build_merge_report(collection.read(), previous_counts, recomputed)


def merge_small_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the log in hourly deliveries, as a streaming job would, and compact each completed day.

    Every UTC day except the latest is considered complete. The earliest hour is then replayed,
    which is a no-op even though its directory was removed. Returns every stored row with its hex
    key and value digest, plus the `grain` and start time of the delivery that contains it.
    """
    messages = read_messages(spark, data_dir)
    hour_index = period_index("msg_timestamp", HOUR)
    store = Deliveries(spark, work_dir or allocate_work_dir(spark, "store"))
    replay = LogReplay(messages, hour_index, allocate_work_dir(spark, "hours"))
    hour_starts = {
        hour: datetime.fromtimestamp(hour * HOUR // SECOND, UTC)
        for hour in replay.waiting()
    }
    delivery_names = {
        hour: f"{start.date()}T{start:%H}" for hour, start in hour_starts.items()
    }
    for hour, name in delivery_names.items():
        store.commit(name, partial(replay.hand_over, hour))
    store.merge_finished_days(
        MESSAGE_SCHEMA, lambda name: date.fromisoformat(name[:10])
    )
    for hour in sorted(delivery_names)[:1]:
        store.commit(
            delivery_names[hour], messages.filter(hour_index == hour).write.parquet
        )

    name = F.col("delivery")
    is_merged = name.startswith(MERGED_PREFIX)
    midnight = F.concat(F.substring(name, len(MERGED_PREFIX) + 1, 10), F.lit("T00"))
    start = F.concat(F.when(is_merged, midnight).otherwise(name), F.lit(":00:00Z"))
    return store.read(MESSAGE_SCHEMA).select(
        F.when(is_merged, "day").otherwise("hour").alias("grain"),
        parse_iso_timestamp(start).alias("period_start"),
        *POSITION_COLUMNS,
        "msg_timestamp",
        F.lower(F.hex("msg_key")).alias("key_hex"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )
