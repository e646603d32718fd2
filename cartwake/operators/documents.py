"""Schema conversion, reconciliation and repair for documents in the result collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.counts import recompute_action_counts

COUNT_KEY = ("window_start", "action_type")

# A doc_id has 24 hex digits: the batch ID, followed by a digest of the window and action.
_BATCH_DIGITS = 8
_DIGEST_DIGITS = 16


def to_documents(counts: DataFrame, batch_id: int) -> DataFrame:
    """Convert window counts to documents. IDs increase with each batch and are stable on replay."""
    key = F.to_json(
        F.struct(F.unix_micros("window_start").alias("start"), "action_type")
    )
    digest = F.substring(F.sha2(key, 256), 1, _DIGEST_DIGITS)
    doc_id = F.concat(F.lit(f"{batch_id:0{_BATCH_DIGITS}x}"), digest)
    return to_collection_schema(counts.withColumn("doc_id", doc_id))


def extract_batch_id() -> Column:
    """Extract the batch ID that `to_documents` encoded in `doc_id`."""
    return F.conv(F.substring("doc_id", 1, _BATCH_DIGITS), 16, 10).cast("bigint")


def to_collection_schema(counts: DataFrame) -> DataFrame:
    bounds = F.col("window_start").alias("start_time"), F.col("window_end").alias(
        "end_time"
    )
    time_window = F.struct(*bounds).alias("time_window")
    return counts.select("doc_id", time_window, "action_type", "event_count")


def to_counts(documents: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Flatten documents into window counts, followed by `passthrough_columns`."""
    return documents.select(
        F.col("time_window.start_time").alias("window_start"),
        F.col("time_window.end_time").alias("window_end"),
        "action_type",
        "event_count",
        *passthrough_columns,
    )


def compact_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per window and action, with statistics on its duplicates."""
    count = F.col("event_count")
    latest_count = F.max_by(count, "doc_id")
    return (
        _to_timestamped_counts(documents)
        .groupBy(*COUNT_KEY)
        .agg(
            F.max_by("window_end", "doc_id").alias("window_end"),
            latest_count.alias("event_count"),
            F.max("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            (F.min(count) != F.max(count)).alias("counts_differ"),
            (F.sum(count) - latest_count).alias("excess_count"),
        )
        .selectExpr("window_start", "window_end", "* EXCEPT (window_start, window_end)")
    )


def recompute_complete_windows(messages: DataFrame) -> DataFrame:
    """Recompute per-minute counts from the start of the log. Earlier windows may be incomplete."""
    log_start = messages.select(F.min("msg_timestamp")).scalar()
    return recompute_action_counts(messages).filter(F.col("window_start") >= log_start)


def build_merge_report(
    merged: DataFrame, stored: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Report each merged count with its previously stored value and merge outcome."""
    aligned = _align_counts(
        merged.select(*COUNT_KEY, "event_count"),
        stored.select(*COUNT_KEY, F.col("event_count").alias("previous_count")),
        recomputed.select(*COUNT_KEY, F.col("event_count").alias("recount")),
    )
    outcome = (
        F.when(F.col("recount").isNull(), "kept")
        .when(F.col("previous_count").isNull(), "inserted")
        .when(F.col("recount") == F.col("previous_count"), "unchanged")
        .otherwise("updated")
    )
    return aligned.withColumn("outcome", outcome).drop("recount")


def reconcile_counts(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare stored and recomputed counts for windows covered by both the collection and log."""
    stored = _to_timestamped_counts(documents)
    in_shared_range = F.col("window_start").between(
        messages.select(F.min("msg_timestamp")).scalar(),
        stored.select(F.max("window_start")).scalar(),
    )
    aligned = _align_counts(
        recompute_action_counts(messages).selectExpr(
            *COUNT_KEY, "event_count AS log_count"
        ),
        stored.selectExpr(
            *COUNT_KEY, "event_count AS stored_count", "1 AS document_count"
        ),
    )
    status = (
        F.when(F.col("document_count") == 0, "missing")
        .when(F.col("log_count") == 0, "extra")
        .when(F.col("document_count") > 1, "duplicated")
        .when(F.col("log_count") != F.col("stored_count"), "differs")
        .otherwise("equal")
    )
    return aligned.filter(in_shared_range).fillna(0).withColumn("verdict", status)


def _to_timestamped_counts(documents: DataFrame) -> DataFrame:
    return to_counts(documents, "doc_id").filter(F.col("window_start").isNotNull())


def _align_counts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Sum each input's counts per window and action, as a null-safe outer join in one shuffle."""
    combined = first
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    count_columns = combined.drop(*COUNT_KEY).columns
    return combined.groupBy(*COUNT_KEY).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
