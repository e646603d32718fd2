"""Event-time window counts and the dashboard metrics derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_micros,
    window_bounds,
)
from cartwake.model import ACTIONS, EVENT_TIME, TOPICS, WINDOW_TIME
from cartwake.operators.codec import decode, filter_by_topics, decode_timestamped_events


def count_actions_by_window(
    events: DataFrame, window_duration: str = "1 minute"
) -> DataFrame:
    """Count events per tumbling window and action.

    Null actions form their own group. Supports batch and streaming.
    """
    return (
        events.groupBy(F.window(WINDOW_TIME, window_duration), "action_type")
        .agg(F.count("*").alias("event_count"))
        .select(*window_bounds(), "action_type", "event_count")
    )


def recompute_action_counts(messages: DataFrame) -> DataFrame:
    """Recompute per-minute action counts from a stored log, with no late data or open windows."""
    return count_actions_by_window(decode_timestamped_events(messages, "action_type"))


def compute_sliding_rates(events: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute traffic, cart add and purchase metrics over a window that slides every minute."""
    action = F.col("action_type")
    return (
        events.groupBy(F.window(WINDOW_TIME, f"{window_minutes} minutes", "1 minute"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(action == "add_to_cart").alias("add_count"),
            F.count_if(action == "purchase").alias("purchase_count"),
        )
        .select(*window_bounds(), "event_count", "add_count", "purchase_count")
        .withColumn("events_per_second", F.col("event_count") / (60 * window_minutes))
        .withColumn("purchases_per_add", F.try_divide("purchase_count", "add_count"))
    )


def roll_up_counts(counts: DataFrame) -> DataFrame:
    """Roll up per-minute counts by hour and day, per action and overall, with the peak minute."""
    minute_counts = counts.groupingSets(
        [["window_start", "action_type"], ["window_start"]],
        "window_start",
        "action_type",
    ).agg(
        (F.grouping("action_type") == 1).alias("all_actions"),
        F.sum("event_count").alias("n"),
    )
    periods = F.stack(
        F.lit(2),
        F.lit("hour"),
        period_start("window_start", HOUR),
        F.lit("day"),
        period_start("window_start", DAY),
    )
    return (
        minute_counts.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start", "all_actions", "action_type")
        .agg(
            F.sum("n").alias("event_count"),
            F.count("*").alias("active_minutes"),
            F.max("n").alias("peak_count"),
            F.min_by("window_start", F.struct(-F.col("n"), "window_start")).alias(
                "peak_minute"
            ),
        )
    )


def detect_spikes(
    counts: DataFrame, min_count: int = 5, z_threshold: int = 4
) -> DataFrame:
    """Find minutes where a known action's z-score against the prior hour exceeds `z_threshold`.

    Rows are partitioned by day, with the preceding hour replicated into each partition. The test
    compares squared integers, so rounding cannot misclassify a count exactly at the threshold.
    """
    baseline_minutes = HOUR // MINUTE
    event_day = period_index("window_start", DAY)
    partition_days = F.sequence(
        event_day, period_index(add_micros("window_start", HOUR), DAY)
    )
    baseline_window = (
        Window.partitionBy("action_type", "day")
        .orderBy(period_index("window_start", MINUTE))
        .rangeBetween(-baseline_minutes, -1)
    )
    count = F.col("event_count").cast("decimal(15,0)")
    total = F.col("total")
    scaled_deviation = baseline_minutes * count - total
    scaled_variance = baseline_minutes * F.col("squares") - total * total
    return (
        counts.filter(F.col("action_type").isin(*ACTIONS))
        .withColumn("day", F.explode(partition_days))
        .withColumns(
            {
                "total": F.zeroifnull(F.sum(count).over(baseline_window)),
                "squares": F.zeroifnull(F.sum(count * count).over(baseline_window)),
            }
        )
        .filter((F.col("day") == event_day) & (count >= min_count))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
        )
        .select(
            "window_start",
            "action_type",
            "event_count",
            (total.cast("double") / baseline_minutes).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_minutes).alias("baseline_sd"),
        )
    )


def topic_action_matrix(messages: DataFrame) -> DataFrame:
    """Count rows by subscribed topic and action. Rows with no event time are counted separately."""
    action = F.col("action_type")
    categories = (*ACTIONS, "other", "no_action", "no_time")
    category = (
        F.when(F.col(EVENT_TIME).isNull(), "no_time")
        .when(action.isNull(), "no_action")
        .when(action.isin(*ACTIONS), action)
        .otherwise("other")
    )
    events = decode(filter_by_topics(messages), (EVENT_TIME, "action_type"))
    all_topics = messages.sparkSession.tvf.explode(F.lit(list(TOPICS))).toDF("topic")
    return (
        events.select("topic", category.alias("kind"))
        .unionByName(all_topics, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_count")
                for name in categories
            ),
            F.count("kind").alias("total"),
        )
    )
