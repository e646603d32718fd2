"""Session journey analysis: funnels, attribution and page navigation."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import navigation, sessions
from cartwake.sources.tables import read_actions

HOME_PAGE = "https://shop.example/"


def scripted_session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sessions with the 23-step shopping script to find drop-off points.

    The outcome is `complete` if a session matches the script exactly, `stopped` if it ends early,
    and `deviated` otherwise. `expected_topic` and `found_topic` show the first mismatch.
    """
    return sessions.compute_script_progress(read_actions(spark, data_dir))


def search_to_cart_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each cart add to the last preceding search and flag whether a checkout followed.

    Session actions are ordered by step number rather than browser timestamp, so
    `seconds_since_search` can be negative. It is null if there was no preceding search.
    """
    return sessions.attribute_adds(read_actions(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions that reach each funnel stage in order, from page load to checkout.

    Other actions may occur between stages. Sessions are grouped by start date, and `conversion` is
    the fraction of the previous stage's sessions that reached the current stage.
    """
    return sessions.compute_funnel(read_actions(spark, data_dir))


def topic_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and median duration of topic transitions within sessions.

    A null `to_topic` marks the end of a session. The median is exact and excludes transitions with
    missing timestamps or negative durations.
    """
    return sessions.compute_topic_transitions(read_actions(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their steady-state visit probability in the observed navigation graph.

    Uses PageRank with a damping factor of 0.85 over transitions between distinct pages within
    sessions. The scores sum to 1.
    """
    return navigation.importance(read_actions(spark, data_dir))


def page_checkout_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching checkout from each page within ten transitions.

    Transition probabilities come from all shoppers' navigation before their first checkout. Each
    transition leads to another page, to checkout, or to an exit.
    """
    return navigation.checkout_probability(read_actions(spark, data_dir))


def page_click_depth(
    spark: SparkSession, data_dir: str, home_page: str = HOME_PAGE
) -> DataFrame:
    """Compute each page's minimum click depth from the home page to find hard-to-reach pages.

    Only observed transitions are used. `via_page` is the predecessor on a shortest path; both it
    and the depth are null for unreachable pages.
    """
    return navigation.click_depth(read_actions(spark, data_dir), home_page)
