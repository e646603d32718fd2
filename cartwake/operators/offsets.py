"""Log offset analysis: committed offsets, consumer lag and offset gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.times import (
    HOUR,
    SECOND,
    floor_divide,
    micros_between,
    period_start,
)
from cartwake.model import PARTITION_COLUMNS, POSITION_COLUMNS
from cartwake.operators.codec import filter_by_topics
from cartwake.operators.positions import (
    WORD_KEY,
    count_offsets_below,
    find_offset_runs,
    build_offset_bitmaps,
    reduce_duplicate_skew,
    get_word_start,
)
from cartwake.operators.ranking import compute_exact_median
from cartwake.operators.sequences import Sequences, last_before, min_after, sum_before
from cartwake.storage import materialize

REPLAY_SUFFIX = ".replay"

COMMIT_ORDER = ("committed_at", "commit_id")

# A partition's bitmap is sorted in slices of this many offsets.
_OFFSETS_PER_SLICE = 2**20


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed `next_offset` per group and partition, even if lower or null."""
    latest_offset = F.max_by("next_offset", F.struct(*COMMIT_ORDER))
    return commits.groupBy("group_name", *PARTITION_COLUMNS).agg(
        latest_offset.alias("next_offset")
    )


def filter_unread_messages(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return each partition's messages from `next_offset` onwards, or all if it has no offset."""
    next_offset = F.col("next_offset")
    started_from = F.when(next_offset.isNull(), "earliest").otherwise("commit")
    return (
        messages.join(committed_offsets, list(PARTITION_COLUMNS), "left")
        .filter(next_offset.isNull() | (F.col("msg_offset") >= next_offset))
        .select(*messages.columns, started_from.alias("started_from"))
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread message count and oldest unread timestamp per group and partition.

    The committed offsets split a partition into ranges, and each range is counted once regardless
    of the number of groups. A group's lag is the sum over the ranges from its offset onwards.
    """
    offsets_by_group = F.map_from_entries(
        F.collect_list(F.struct("group_name", "next_offset"))
    )
    partition_offsets = materialize(
        get_committed_offsets(commits)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            offsets_by_group.alias("by_group"),
            F.collect_set("next_offset").alias("cuts"),
        )
    )
    offset_ranges = materialize(
        _aggregate_offset_ranges(filter_by_topics(messages), partition_offsets)
    )
    group_offsets = (
        offset_ranges.groupBy(*PARTITION_COLUMNS)
        .agg(F.max("end_offset").alias("end_offset"))
        .join(partition_offsets, list(PARTITION_COLUMNS), "left")
        .withColumn("groups", commits.select(F.collect_set("group_name")).scalar())
        .withColumn("group_name", F.explode("groups"))
        .withColumn("next_offset", F.try_element_at("by_group", "group_name"))
    )
    unread_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(
        F.desc_nulls_last("next_offset")
    )
    return (
        group_offsets.unionByName(offset_ranges, allowMissingColumns=True)
        .select(
            "group_name",
            *PARTITION_COLUMNS,
            "next_offset",
            "end_offset",
            F.zeroifnull(F.sum("messages").over(unread_window)).alias(
                "messages_behind"
            ),
            F.min("oldest").over(unread_window).alias("oldest_waiting"),
        )
        .filter(F.col("group_name").isNotNull())
    )


def _aggregate_offset_ranges(
    messages: DataFrame, partition_offsets: DataFrame
) -> DataFrame:
    """Aggregate the messages in each range between consecutive committed offsets.

    `next_offset` is the start of the range, or null for messages before any committed offset.
    """
    range_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    bitmaps = build_offset_bitmaps(
        messages.join(partition_offsets, list(PARTITION_COLUMNS), "left"),
        range_start.alias("next_offset"),
        oldest=F.min("msg_timestamp"),
        end_offset=F.max("msg_offset") + 1,
    )
    return bitmaps.groupBy(*PARTITION_COLUMNS, "next_offset").agg(
        F.sum(F.bit_count("bits")).alias("messages"),
        F.min("oldest").alias("oldest"),
        F.max("end_offset").alias("end_offset"),
    )


def compute_commit_latency(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute arrival-to-commit latency per consumer group, topic and arrival hour.

    A group's commits are interleaved with a partition's messages, each at the last offset it
    covers. A message's commit time is then the earliest among the commits that sort after it.
    """
    consumer_cols = ["group_name", *PARTITION_COLUMNS]
    arrivals = (
        filter_by_topics(messages).select(*POSITION_COLUMNS, "msg_timestamp").distinct()
    )
    groups = commits.select(F.collect_set("group_name")).scalar()
    group_arrivals = arrivals.withColumn("groups", groups).withColumn(
        "group_name", F.explode("groups")
    )
    earliest_commits = (
        filter_by_topics(commits)
        .filter(F.col("next_offset").isNotNull())
        .groupBy(*consumer_cols, (F.col("next_offset") - 1).alias("msg_offset"))
        .agg(F.min("committed_at").alias("committed_at"))
    )
    combined = group_arrivals.drop("groups").unionByName(
        earliest_commits, allowMissingColumns=True
    )
    combined = materialize(
        combined.withColumn("is_commit", F.col("committed_at").isNotNull())
    )
    slice_id = floor_divide("msg_offset", _OFFSETS_PER_SLICE)
    hour_key = F.struct(
        "group_name", "topic", period_start("msg_timestamp", HOUR).alias("hour_start")
    )
    latency_counts = materialize(
        Sequences.sliced(combined, consumer_cols, ["msg_offset", "is_commit"], slice_id)
        .scan(confirmed_at=min_after("committed_at"))
        .filter("NOT is_commit")
        .groupBy(
            hour_key.alias("hour"),
            micros_between("msg_timestamp", "confirmed_at").alias("wait"),
        )
        .count()
    )
    totals = latency_counts.groupBy("hour").agg(
        F.sum("count").alias("message_count"),
        F.sum(F.nvl2("wait", "count", F.lit(0))).alias("confirmed_count"),
        F.max("wait").alias("longest"),
    )
    return totals.join(
        compute_exact_median(latency_counts, "hour", "wait", "count"), "hour", "left"
    ).select(
        "hour.*",
        "message_count",
        "confirmed_count",
        (F.col("median") / SECOND).alias("median_seconds"),
        (F.col("longest") / SECOND).alias("max_seconds"),
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewind or clear a group's offset, causing it to reprocess messages."""
    consumer_key = F.to_json(F.struct("group_name", *PARTITION_COLUMNS))
    history = Sequences.of_distinct(
        commits.withColumn("reader", consumer_key), "reader", COMMIT_ORDER
    )
    from_offset = F.col("previous.next_offset")
    to_offset = F.col("next_offset")
    return (
        history.scan(previous=last_before(F.struct("next_offset")))
        .filter(
            from_offset.isNotNull() & (to_offset.isNull() | (to_offset < from_offset))
        )
        .select(
            "commit_id",
            "group_name",
            *PARTITION_COLUMNS,
            "committed_at",
            from_offset.alias("from_offset"),
            to_offset.alias("to_offset"),
            (from_offset - to_offset).alias("offsets_rewound"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in a partition.

    Gaps are detected in the bitmap, and timestamps are looked up only for the adjacent messages.
    """
    first_missing = F.col("first_missing")
    previous_run_end = F.col("lower")
    gap_boundaries = materialize(
        _order_by_offset(find_offset_runs(build_offset_bitmaps(messages)), "first")
        .scan(lower=last_before("last"))
        .filter(F.col("first") > previous_run_end + 1)
        .select(
            *PARTITION_COLUMNS,
            (previous_run_end + 1).alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
            F.explode(F.array(previous_run_end, "first")).alias("msg_offset"),
        )
    )
    return (
        messages.join(gap_boundaries, list(POSITION_COLUMNS))
        .groupBy(*PARTITION_COLUMNS, "first_missing", "last_missing")
        .agg(
            (F.col("last_missing") - first_missing + 1).alias("missing_count"),
            F.min_by("msg_timestamp", "msg_offset").alias("before_time"),
            F.max_by("msg_timestamp", "msg_offset").alias("after_time"),
        )
    )


def build_replay_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and assign them to replay topics with contiguous offsets from 0.

    A message's new offset is its rank in its partition's bitmap, so payloads are never sorted.
    They are shuffled once, by bitmap word, for both the deduplication and the join with the ranks.
    """
    bitmaps = _order_by_offset(build_offset_bitmaps(messages), "word")
    ranks = materialize(bitmaps.scan(earlier=sum_before(F.bit_count("bits"))))
    replay_cols = {
        "topic": F.concat("topic", F.lit(REPLAY_SUFFIX)),
        "msg_offset": F.col("earlier") + count_offsets_below("msg_offset"),
        "source_offset": F.col("msg_offset"),
    }
    deduplicated = (
        reduce_duplicate_skew(messages)
        .withColumn("word", get_word_start())
        .repartition(*WORD_KEY)
        .distinct()
    )
    ranked_messages = deduplicated.join(ranks.hint("shuffle_hash"), list(WORD_KEY))
    return ranked_messages.withColumns(replay_cols).select(
        *messages.columns, "source_offset"
    )


def _order_by_offset(df: DataFrame, offset_col: str) -> Sequences:
    return Sequences.sliced(
        df,
        PARTITION_COLUMNS,
        [offset_col],
        floor_divide(offset_col, _OFFSETS_PER_SLICE),
    )
