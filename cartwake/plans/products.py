"""Product analytics: engagement, availability and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import availability, carts, engagement
from cartwake.plans.backlog import Backlog
from cartwake.sources.replay import create_batched_source
from cartwake.sources.tables import read_actions, read_messages
from cartwake.streaming.consumer import await_queries
from cartwake.streaming.shoppers import (
    RANKING_SCHEMA,
    availability_table,
    start_availability,
    start_trending_products,
)


def stream_product_availability(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each product's latest known availability across micro-batches.

    Reports are ordered by event time, so a late report never overwrites a newer state. On a
    timestamp tie, the unavailable report takes precedence.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    source = create_batched_source(
        spark, backlog.log, [availability.REPORT_TOPIC], f"{backlog.work}/batches"
    )
    table = availability_table(spark, backlog.output)
    await_queries(start_availability(backlog.consumer(source), table))
    return table.read()


def stream_trending_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the top ten products by cart adds for each hourly window.

    Each window is ranked once, when the watermark closes it. Ties are broken by product in
    ascending order.
    """
    return Backlog(spark, data_dir, work_dir).deliver(
        start_trending_products, RANKING_SCHEMA
    )


def product_unavailable_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods during which each product was unavailable.

    A period spans the first to the last of a run of consecutive unavailable reports.
    `available_again` is the time of the report that ended it, or null if it is ongoing.
    """
    return availability.find_unavailable_periods(read_messages(spark, data_dir))


def product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, variant and warranty selections, cart adds and visitors per product.

    The product is extracted from each event's URL. Rows are deduplicated, and ratios are null when
    the denominator is zero.
    """
    return engagement.compute_product_engagement(read_messages(spark, data_dir))


def carted_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the cart co-occurrence graph.

    Two products share an edge if at least two sessions added both. Each component is labelled with
    its first product in sort order, and an isolated product forms its own component.
    """
    return carts.find_product_groups(read_actions(spark, data_dir))


def frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products in carts, as candidates for bundles.

    An itemset must appear in at least three carts and have at least 0.1% support. `lift` is the
    ratio of its observed support to the support expected if the products were independent.
    """
    return carts.find_frequent_itemsets(read_actions(spark, data_dir))
