"""Plans for visitor behavior and engagement analytics."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import engagement, sketches, visitors
from cartwake.plans.backlog import Backlog
from cartwake.sources.tables import read_messages
from cartwake.streaming.follow_ups import ABANDONED_CARTS, SEARCH_CLICK_THROUGH
from cartwake.streaming.shoppers import VISIT_SCHEMA, start_visits


def stream_visits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each visitor's events into visits using a 30-minute inactivity gap.

    A gap of exactly 30 minutes does not split a visit. Each closed visit includes its time range,
    event and add-to-cart counts, and a checkout flag.
    """
    return Backlog(spark, data_dir, work_dir).deliver(start_visits, VISIT_SCHEMA)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each add-to-cart event with no checkout within 30 minutes.

    A checkout matches all of the visitor's adds in the preceding 30 minutes, bounds inclusive. An
    add remains pending until the watermark passes its deadline.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    return backlog.deliver(ABANDONED_CARTS.start, ABANDONED_CARTS.schema)


def stream_search_click_through(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the product clicks within five minutes after each search.

    Clicks are matched by visitor, and one click may match several searches. A search is emitted
    once the watermark passes the end of its five-minute window, even if it has no clicks.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    return backlog.deliver(SEARCH_CLICK_THROUGH.start, SEARCH_CLICK_THROUGH.schema)


def high_rate_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots: visitors with at least 20 events in any 60-second window.

    Each row includes the visitor's earliest peak window and their share of all events that have
    a visitor and a timestamp.
    """
    return visitors.find_high_rate_visitors(read_messages(spark, data_dir))


def target_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily usage by action and page element.

    Distinct page and visitor counts are exact. Duplicate rows are counted once, and a null action
    or element forms its own group.
    """
    return engagement.compute_usage_by_target(read_messages(spark, data_dir))


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 search terms per day.

    Terms are lowercased and whitespace is normalized. Ties are broken by code point order, and each
    row includes the distinct visitor count.
    """
    return engagement.rank_search_terms(read_messages(spark, data_dir))


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct visitors per topic and overall, by hour, by day and for all time.

    Periods are based on arrival time, and a null topic is the rollup of all nine topics. The
    standard error is 0.8%, and duplicate rows do not affect the estimates.
    """
    return sketches.estimate_distinct_visitors(read_messages(spark, data_dir))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages that account for at least 0.5% of all events.

    A page is a URL without its query string and fragment. There are no false negatives, no page
    below 0.4% is returned, and the count error is at most 0.1% of the events that have a page.
    """
    return sketches.estimate_frequent_pages(read_messages(spark, data_dir))
