"""Shopper engagement metrics: page element usage, search terms and cart adds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.columns import post_watermark_condition, with_pushdown_barrier
from cartwake.functions.text import (
    PRODUCT_PATH,
    extract_page,
    extract_product,
    normalize_search_term,
    decode_visitor_id,
)
from cartwake.functions.times import from_window_time, utc_date
from cartwake.model import EVENT_TIME, POSITION_COLUMNS, WINDOW_TIME
from cartwake.operators.codec import decode, filter_by_topics
from cartwake.operators.positions import deduplicate_messages
from cartwake.operators.ranking import get_top_n_per_group

# Maps each per-product count column to its source topic.
PRODUCT_COUNTS = {
    "click_count": "product_clicked",
    "variant_count": "product_variant_selected",
    "warranty_count": "warranty_selected",
    "add_count": "added_to_cart",
}


def compute_usage_by_target(messages: DataFrame) -> DataFrame:
    """Compute event, page and visitor counts and action share per day, action and page element."""
    events = _decode_unique_messages(
        filter_by_topics(messages),
        (EVENT_TIME, "action_type", "target", "url"),
        utc_date(EVENT_TIME).alias("event_date"),
        "action_type",
        "target",
        extract_page().alias("page"),
    ).filter(F.col("event_date").isNotNull())
    action_total = F.sum("event_count").over(
        Window.partitionBy("event_date", "action_type")
    )
    return (
        events.groupBy("event_date", "action_type", "target")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("page").alias("page_count"),
            F.count_distinct("visitor").alias("visitor_count"),
        )
        .withColumn("action_share", F.col("event_count") / action_total)
    )


def rank_search_terms(messages: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top search terms per day, with search and distinct visitor counts."""
    searches = _decode_unique_messages(
        filter_by_topics(messages, ["product_searched"]),
        (EVENT_TIME, "value"),
        utc_date(EVENT_TIME).alias("event_date"),
        normalize_search_term().alias("term"),
    )
    term_counts = (
        searches.filter(F.col("event_date").isNotNull() & (F.col("term") != ""))
        .groupBy("event_date", "term")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("visitor").alias("visitor_count"),
        )
    )
    return get_top_n_per_group(
        term_counts, "event_date", [F.desc("search_count"), "term"], limit, "term_rank"
    )


def compute_product_engagement(messages: DataFrame) -> DataFrame:
    """Compute interaction counts, distinct visitors and conversion ratios per product."""
    count_exprs = (
        F.count_if(F.col("topic") == topic).alias(name)
        for name, topic in PRODUCT_COUNTS.items()
    )
    # Prefilter before parsing: a product path can only appear literally or with JSON escapes.
    payload = F.col("msg_value").cast("string")
    candidates = filter_by_topics(messages).filter(
        payload.contains(PRODUCT_PATH) | payload.contains("\\")
    )
    return (
        _decode_unique_messages(candidates, ["url"], extract_product().alias("product"))
        .filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(*count_exprs, F.count_distinct("visitor").alias("visitor_count"))
        .withColumn("adds_per_click", F.try_divide("add_count", "click_count"))
        .withColumn("warranties_per_add", F.try_divide("warranty_count", "add_count"))
    )


def count_hourly_cart_adds(events: DataFrame) -> DataFrame:
    """Count cart adds per hour and product. Supports batch and streaming."""
    product = F.when(F.col("topic") == "added_to_cart", extract_product())
    return (
        events.withColumn("product", product)
        .filter(post_watermark_condition(F.col("product").isNotNull()))
        .groupBy(F.window(WINDOW_TIME, "1 hour"), "product")
        .agg(F.count("*").alias("add_count"))
        .select(
            from_window_time("window.start").alias("hour_start"), "product", "add_count"
        )
    )


def rank_trending_products(add_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most added products per hour, given the output of `count_hourly_cart_adds`."""
    order_by = [F.desc("add_count"), "product"]
    return get_top_n_per_group(
        add_counts, "hour_start", order_by, limit, "product_rank"
    )


def _decode_unique_messages(
    messages: DataFrame, fields: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Decode and deduplicate messages.

    Returns each message's position, `visitor` and `columns`, which are derived from `fields`.
    """

    def decode_and_project(df: DataFrame) -> DataFrame:
        derived_columns = with_pushdown_barrier(
            decode_visitor_id().alias("visitor"), *columns
        )
        return decode(df, fields).select(*POSITION_COLUMNS, derived_columns)

    return deduplicate_messages(messages, decode_and_project)
