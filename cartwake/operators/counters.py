"""Compute topic counters, rebuild exporter counters and sample totals at scrape intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.exposition import format_counter_line
from cartwake.functions.times import SECOND, period_index
from cartwake.operators.codec import filter_by_topics
from cartwake.operators.sequences import Sequences, sum_before
from cartwake.session import get_shuffle_partitions
from cartwake.storage import materialize

# The exporter's routes and supported HTTP methods. COUNTING_ROUTE increments the counter for the
# topic in its last path segment, and SCRAPE_ROUTE exposes the counters.
COUNTING_ROUTE = r"^/process_event/([^/]+)\z"
SCRAPE_ROUTE = r"^/metrics(/|\z)"
SERVED_METHODS = ("GET", "HEAD")

_TICKS_PER_SLICE = 4096


def compute_topic_counters(messages: DataFrame) -> DataFrame:
    """Count rows per topic and format each count as a metric line. Supports batch and streaming."""
    totals = messages.groupBy("topic").agg(F.count("*").alias("total"))
    return totals.withColumn(
        "line", format_counter_line(F.col("topic"), F.col("total"))
    )


def compute_exporter_counters(requests: DataFrame) -> DataFrame:
    """Compute each exporter's current counters, which reset to zero on restart.

    Requests that increment no counter are grouped under a null topic, as they can still indicate
    a restart.
    """
    path_topic = F.nullif(F.regexp_extract("url_path", COUNTING_ROUTE, 1), F.lit(""))
    topic = F.when(F.col("http_method").isin(*SERVED_METHODS), path_topic)
    current_start = F.max("started_at").over(Window.partitionBy("exporter"))
    return (
        requests.groupBy("exporter", topic.alias("topic"), "started_at")
        .agg(F.count_distinct("request_id").alias("total"))
        .withColumn("current_start", current_start)
        .filter(
            (F.col("started_at") == F.col("current_start")) & F.col("topic").isNotNull()
        )
        .drop("current_start")
        .withColumn("line", format_counter_line(F.col("topic"), F.col("total")))
    )


def summarize_request_outcomes(requests: DataFrame) -> DataFrame:
    """Summarize requests by exporter and outcome. Only "counted" requests increment a counter."""
    method = F.col("http_method")
    path = F.col("url_path")
    route = (
        F.when(path.rlike(COUNTING_ROUTE), "counted")
        .when(path.rlike(SCRAPE_ROUTE), "scraped")
        .when(path == "/", "greeted")
    )
    outcome = (
        F.when(method.isNull() | path.isNull(), "unreadable")
        .when(F.col("route").isNull(), "unknown_route")
        .when(~method.isin(*SERVED_METHODS), "wrong_method")
        .otherwise(F.col("route"))
    )
    exporter_total = F.sum("request_count").over(Window.partitionBy("exporter"))
    return (
        requests.withColumn("route", route)
        .groupBy("exporter", outcome.alias("outcome"))
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("exporter_share", F.col("request_count") / exporter_total)
    )


def sample_counter_totals(messages: DataFrame, every_seconds: int = 15) -> DataFrame:
    """Sample each topic's cumulative count at every scrape tick, including those with no traffic.

    A topic's ticks run from the first after its earliest arrival to the first after the latest
    arrival in any topic. Ticks are generated in slices to distribute a long history across tasks.
    """
    interval = every_seconds * SECOND
    arrivals = materialize(
        filter_by_topics(messages)
        .groupBy("topic", (period_index("msg_timestamp", interval) + 1).alias("tick"))
        .agg(F.count("*").alias("added"))
    )
    tick_ranges = arrivals.groupBy("topic").agg(F.min("tick").alias("first"))
    tick_ranges = tick_ranges.withColumn(
        "last", arrivals.select(F.max("tick")).scalar()
    )
    slice_starts = F.sequence("first", "last", F.lit(_TICKS_PER_SLICE))
    slice_end = F.least(F.col("slice_start") + _TICKS_PER_SLICE - 1, "last")
    ticks = (
        tick_ranges.withColumn("slice_start", F.explode(slice_starts))
        .repartition(
            get_shuffle_partitions(messages.sparkSession), "topic", "slice_start"
        )
        .withColumn("tick", F.explode(F.sequence("slice_start", slice_end)))
        .join(arrivals, ["topic", "tick"], "left")
        .fillna({"added": 0})
    )
    series = Sequences.sliced(ticks, ["topic"], ["tick"], F.col("slice_start"))
    return series.scan(earlier=sum_before("added")).select(
        "topic",
        F.timestamp_micros(F.col("tick") * interval).alias("sampled_at"),
        (F.col("earlier") + F.col("added")).alias("total"),
        "added",
    )
