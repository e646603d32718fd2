"""Health monitoring jobs for the broker log and its producers and consumers."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import delivery, offsets, sketches, watermarks
from cartwake.sources.tables import read_messages, read_table


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag in every partition of the subscribed topics.

    Lag is the actual number of pending messages, which is less than the offset difference when
    there are gaps. A group with no committed offset lags by the entire partition.
    """
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.compute_consumer_lag(read_messages(spark, data_dir), commits)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits that rewound a consumer group's offset, to explain reprocessed events.

    Commits that clear the offset are also listed, with a null `to_offset`.
    """
    return offsets.find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the log, as evidence of message loss.

    Each gap includes the arrival times of the messages on either side. All topics are checked.
    Offsets before a partition's first message do not count as a gap.
    """
    return offsets.find_offset_gaps(read_messages(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each partition's load and identify its most frequent key.

    This shows whether a single visitor causes a topic's partition skew. Duplicate rows count once,
    and ties are broken by the smallest key.
    """
    return delivery.compute_partition_load(read_messages(spark, data_dir))


def send_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile publisher receipts against the log to find failed, retried and lost sends.

    Sends are counted per publisher and topic as failed, delivered or missing. A missing send was
    acknowledged, but is not in the log at the partition and offset on its receipt.
    """
    receipts = read_table(spark, data_dir, "send_receipts")
    return delivery.audit_sends(receipts, read_messages(spark, data_dir))


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods longer than five minutes in which a topic received no messages.

    Idle periods are based on arrival time. A period is `ongoing` if the topic stayed idle until
    the last arrival in any topic.
    """
    return delivery.find_idle_periods(read_messages(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many events each candidate watermark delay could drop.

    A longer delay drops fewer events but adds latency. Returns one row per delay from zero to one
    day, assuming the worst case in which the watermark advances after every arrival.
    """
    return watermarks.compute_late_event_rates(read_messages(spark, data_dir))


def window_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long after its end each one-minute window was closed by the watermark.

    Low traffic delays results, and a clock that runs ahead makes `wait_seconds` negative. Both
    `closed_at` and `wait_seconds` are null for a window that is still open.
    """
    return watermarks.compute_window_close_times(read_messages(spark, data_dir))


def fast_visitor_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors whose clock skew is large enough to close windows prematurely.

    Returns one row per visitor with event times more than a minute ahead of arrival time.
    Duplicate rows count once.
    """
    return watermarks.detect_clock_skew(read_messages(spark, data_dir))


def resend_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent and duplicate messages inflate the counts per hour and action.

    `inflation` is the number of excess rows divided by the number of distinct events. It shows
    whether deduplicating before aggregation justifies the state it requires.
    """
    return delivery.compute_duplicate_inflation(read_messages(spark, data_dir))


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of event-to-arrival delay per topic and day.

    Delays are in microseconds and may be negative. The count, min and max are exact, and each
    quantile has a rank error well under 0.5%.
    """
    return sketches.estimate_delay_quantiles(read_messages(spark, data_dir))


def consumer_commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each message's arrival to each group's first commit past its offset.

    Complements lag by measuring time instead of volume. Returns total and committed message counts
    and the exact median and max latency per group, topic and arrival hour. A message stays committed
    after a later rewind, and a commit timestamped before the arrival gives a negative latency.
    """
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.compute_commit_latency(read_messages(spark, data_dir), commits)
