"""Product availability, as reported by the product_availability topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import extract_product
from cartwake.model import ACTIONS, EVENT_TIME
from cartwake.operators.codec import filter_by_topics, decode_timestamped_events
from cartwake.operators.sequences import Sequences
from cartwake.storage import materialize

REPORT_TOPIC = "product_availability"


def extract_availability_reports(messages: DataFrame) -> DataFrame:
    """Extract (product, reported_at, unavailable) from each event that has all three."""
    action = F.col("action_type")
    return (
        decode_timestamped_events(
            filter_by_topics(messages, [REPORT_TOPIC]), "action_type", "url"
        )
        .filter(action.isin(*ACTIONS))
        .select(
            extract_product().alias("product"),
            F.col(EVENT_TIME).alias("reported_at"),
            (action == "product_unavailable").alias("unavailable"),
        )
        .filter(F.col("product").isNotNull())
    )


def get_latest_availability(messages: DataFrame) -> DataFrame:
    """Return each product's latest state, in batch or streaming. Ties resolve to unavailable."""
    unavailable_at = F.when(F.col("unavailable"), F.col("reported_at"))
    available = ~F.col("as_of").eqNullSafe(F.col("last_unavailable_at"))
    return (
        extract_availability_reports(messages)
        .groupBy("product")
        .agg(
            F.max("reported_at").alias("as_of"),
            F.max(unavailable_at).alias("last_unavailable_at"),
        )
        .select("product", available.alias("available"), "as_of", "last_unavailable_at")
    )


def find_unavailable_periods(messages: DataFrame) -> DataFrame:
    """Return each product's runs of consecutive unavailable report times, and when each ended."""
    unavailable = F.col("unavailable")
    reported_at = F.col("reported_at")
    states = materialize(
        extract_availability_reports(messages)
        .groupBy("product", reported_at)
        .agg(F.bool_or(unavailable).alias("unavailable"))
    )
    periods = Sequences.of(states, "product", ["reported_at"]).runs(
        unavailable,
        F.min(reported_at).alias("unavailable_from"),
        F.max(F.when(unavailable, reported_at)).alias("last_confirmed"),
        F.min(F.when(~unavailable, reported_at)).alias("available_again"),
    )
    report_times = F.col("run_length").alias("report_times")
    return periods.select(
        "product", "unavailable_from", "last_confirmed", report_times, "available_again"
    )
