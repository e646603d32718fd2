"""Forecast each topic's hourly message volume from the preceding days."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.times import HOUR, floor_divide, micros_between, add_micros
from cartwake.model import TOPICS
from cartwake.operators.codec import filter_by_topics

_HOURS_PER_DAY = 24

# In units of Poisson noise (the square root of a count): how far a day's count may deviate from
# the median before it is clipped, and how far smoothing may adjust an hourly value.
_OUTLIER_NOISE_UNITS = 5
_SMOOTHING_NOISE_UNITS = 2


def forecast_day(
    messages: DataFrame, day: datetime, history_days: int = 3
) -> DataFrame:
    """Return the actual count, historical mean and forecast per topic for the 24 hours from `day`.

    The forecast is the mean after clipping spikes and outages towards the median, smoothed with
    adjacent hours to the extent that Poisson noise can explain their differences.
    """
    history = F.slice("counts", 2, history_days)
    sorted_counts = F.sort_array(history)
    median = (
        sorted_counts[(history_days - 1) // 2] + sorted_counts[history_days // 2]
    ) / 2
    past_counts = [history[index] for index in range(history_days)]
    clipped_mean = (
        sum(
            _clip_to_noise_band(count, F.col("median"), _OUTLIER_NOISE_UNITS)
            for count in past_counts
        )
        / history_days
    )

    level = F.col("level")
    hour_window = Window.partitionBy("topic").orderBy("hour")
    day_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_level = F.coalesce(
        F.lag(level).over(hour_window), F.last(level).over(day_window)
    )
    next_level = F.coalesce(
        F.lead(level).over(hour_window), F.first(level).over(day_window)
    )
    return (
        _count_by_hour(messages, day, history_days)
        .withColumn("median", median)
        .withColumn("level", clipped_mean)
        .withColumn("smooth", (prev_level + 2 * level + next_level) / 4)
        .select(
            "topic",
            add_micros(F.lit(day), F.col("hour") * HOUR).alias("hour_start"),
            F.col("counts")[0].alias("actual_count"),
            (sum(past_counts) / history_days).alias("baseline"),
            _clip_to_noise_band(F.col("smooth"), level, _SMOOTHING_NOISE_UNITS).alias(
                "forecast"
            ),
        )
    )


def _count_by_hour(messages: DataFrame, day: datetime, history_days: int) -> DataFrame:
    """Return `counts` for `day` and each preceding day, for every topic and hour of the day."""
    start = day - timedelta(days=history_days)
    end = day + timedelta(days=1)
    arrival = F.col("msg_timestamp")
    hour_offset = floor_divide(micros_between(F.lit(day), arrival), HOUR)
    observed = filter_by_topics(messages).filter(
        (arrival >= F.lit(start)) & (arrival < F.lit(end))
    )
    observed = observed.select(
        "topic",
        F.pmod(hour_offset, F.lit(_HOURS_PER_DAY)).alias("hour"),
        (-floor_divide(hour_offset, _HOURS_PER_DAY)).alias("days_back"),
    )
    grid = messages.sparkSession.range(_HOURS_PER_DAY, numPartitions=1).select(
        F.explode(F.lit(list(TOPICS))).alias("topic"), F.col("id").alias("hour")
    )
    counts = (F.count_if(F.col("days_back") == lag) for lag in range(history_days + 1))
    padded = observed.unionByName(grid, allowMissingColumns=True)
    return padded.groupBy("topic", "hour").agg(F.array(*counts).alias("counts"))


def _clip_to_noise_band(value: Column, centre: Column, noise_units: int) -> Column:
    margin = noise_units * F.sqrt(centre + 1)
    return F.greatest(centre - margin, F.least(value, centre + margin))
