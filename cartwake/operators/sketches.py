"""Approximate aggregations using mergeable sketches, which shuffle per-task summaries, not rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.columns import with_pushdown_barrier
from cartwake.functions.text import extract_page
from cartwake.functions.times import DAY, HOUR, micros_between, period_start, utc_date
from cartwake.model import EVENT_TIME
from cartwake.operators.codec import decode, filter_by_topics, decode_timestamped_events
from cartwake.storage import materialize

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The rank error of an approximate quantile is at most 1 / 2000 of the group size.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 95, 99)

# A frequent-items sketch of this size has a count error below 0.0005 of all events.
_MAX_TRACKED_PAGES = 6000
_MERGE_GROUPS = 256


def estimate_distinct_visitors(messages: DataFrame) -> DataFrame:
    """Estimate distinct visitors per topic by hour, day and all time; a null topic covers all topics.

    The log is scanned once into an HLL sketch per hour and topic. All rollups are unions of those.
    """
    hourly_sketches = (
        filter_by_topics(messages)
        .filter(F.col("msg_key").isNotNull())
        .groupBy("topic", period_start("msg_timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("msg_key"), _HLL_BITS).alias("sketch"),
        )
    )
    periods = F.create_map(
        F.lit("hour"),
        "hour",
        F.lit("day"),
        period_start("hour", DAY),
        F.lit("all"),
        F.lit(None),
    )
    # Force a merge with a self-union: an unmerged sketch uses an estimator that depends on row order.
    merged = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    return (
        hourly_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .withColumn("topic", F.explode(F.array("topic", F.lit(None))))
        .groupBy("grain", "period_start", "topic")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(merged).alias("visitor_estimate"),
        )
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate event-to-arrival delay quantiles per topic and day, with exact min and max."""
    delay = micros_between(EVENT_TIME, "msg_timestamp")
    estimates = F.percentile_approx(
        delay, [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    # Clamp to the exact min and max: the sketch's doubles can round a delay of centuries past them.
    quantiles = (
        F.greatest(F.min(delay), F.least(estimates[index], F.max(delay))).alias(
            f"p{p}_micros"
        )
        for index, p in enumerate(_PERCENTILES)
    )
    return (
        decode_timestamped_events(messages)
        .groupBy("topic", utc_date("msg_timestamp").alias("arrival_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.min(delay).alias("min_micros"),
            *quantiles,
            F.max(delay).alias("max_micros"),
        )
    )


def estimate_frequent_pages(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate counts for pages with at least `min_share` of the events that have a page.

    Pages up to 0.001 below `min_share` may also appear. Partial sketches are merged in groups, so
    no single task has to merge them all. Each group's error is proportional to its event count, so
    summing the groups' estimates preserves the error bound.
    """
    pages = decode(filter_by_topics(messages), ["url"]).select(
        with_pushdown_barrier(extract_page().alias("page"))
    )
    max_tracked = F.lit(_MAX_TRACKED_PAGES)
    top_pages = F.call_function("approx_top_k", F.col("page"), max_tracked, max_tracked)
    group_estimates = materialize(
        pages.filter(F.col("page").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(top_pages.alias("top"), F.count("*").alias("events"))
    )
    return (
        group_estimates.select(F.inline("top").alias("page", "estimate"))
        .groupBy("page")
        .agg(F.sum("estimate").alias("count_estimate"))
        .withColumn("total_events", group_estimates.select(F.sum("events")).scalar())
        .filter(F.col("count_estimate") >= (min_share - 0.0005) * F.col("total_events"))
    )
