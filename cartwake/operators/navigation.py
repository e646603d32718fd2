"""Graph analytics on shoppers' page-to-page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import extract_page
from cartwake.operators.graphs import LinearSystem, disable_broadcast, shortest_paths
from cartwake.operators.sequences import first_after, min_over_group
from cartwake.operators.sessions import SESSION_ORDER, order_session_actions
from cartwake.storage import materialize

# Absorbing state for paths that check out. It cannot collide with a page: pages never contain '#'.
_CHECKOUT_NODE = "#checkout"


def count_page_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions between different pages as (source, target, moves).

    The last page of a session has a null target.
    """
    views = order_session_actions(
        actions.filter(extract_page().isNotNull()), extract_page().alias("source")
    )
    return _aggregate_transitions(views.scan(target=first_after("source")))


def importance(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 2e-8
) -> DataFrame:
    """Return each page's transition counts and PageRank, converged to a relative `tolerance`.

    Teleportation and dangling nodes both distribute rank uniformly over all pages, so they only
    scale the solution. The system is solved with a base of 1 per page, then normalized to sum to 1.
    """
    transitions = count_page_transitions(actions)
    links = transitions.filter(F.col("target").isNotNull())
    endpoint_counts = transitions.selectExpr(
        "stack(2, source, 0L, if(target IS NULL, 0L, moves), target, moves, 0L)"
        " AS (page, moves_in, moves_out)"
    )
    pages = materialize(
        endpoint_counts.filter(F.col("page").isNotNull())
        .groupBy("page")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    weight = damping * F.col("moves") / F.col("moves_out")
    edges = links.join(disable_broadcast(pages), F.col("source") == F.col("page"))
    system = LinearSystem(
        pages.withColumnRenamed("page", "node").withColumn("base", F.lit(1.0)),
        edges.select("source", "target", weight.alias("weight")),
    )
    raw_scores = system.solve(tolerance)
    score = F.col("value") / raw_scores.select(F.sum("value")).scalar()
    return raw_scores.select(
        F.col("node").alias("page"), "moves_in", "moves_out", score.alias("score")
    )


def checkout_probability(actions: DataFrame, within_moves: int = 10) -> DataFrame:
    """Return each page's probability of reaching checkout in at most `within_moves` transitions.

    Navigation is modelled as a Markov chain over the observed transitions. A session's path ends
    at its first checkout, or otherwise when the shopper leaves the shop.
    """
    is_checkout = F.col("source") == _CHECKOUT_NODE
    sort_key = F.struct(*SESSION_ORDER)
    state = F.when(F.col("topic") == "checking_out", _CHECKOUT_NODE).otherwise(
        extract_page()
    )
    steps = order_session_actions(
        actions.filter(state.isNotNull()), state.alias("source")
    ).scan(
        target=first_after("source"),
        checkout=min_over_group(F.when(is_checkout, sort_key)),
    )
    transitions = _aggregate_transitions(
        steps.filter(F.col("checkout").isNull() | (sort_key < F.col("checkout")))
    )

    checkout_count = F.sum(
        F.when(F.col("target") == _CHECKOUT_NODE, F.col("moves")).otherwise(0)
    )
    pages = materialize(
        transitions.groupBy(F.col("source").alias("node")).agg(
            F.sum("moves").alias("move_count"),
            (checkout_count / F.sum("moves")).alias("base"),
        )
    )
    # Reverse the edges, since a page's probability depends on those of its successors.
    edges = (
        transitions.filter(F.col("target") != _CHECKOUT_NODE)
        .join(disable_broadcast(pages), F.col("source") == F.col("node"))
        .selectExpr(
            "target AS source", "node AS target", "moves / move_count AS weight"
        )
    )
    probabilities = LinearSystem(pages, edges).iterate(within_moves - 1)
    return probabilities.selectExpr(
        "node AS page", "move_count", "value AS checkout_probability"
    )


def click_depth(actions: DataFrame, home_page: str) -> DataFrame:
    """Return each page's shortest distance from the home page and its predecessor on that path."""
    transitions = count_page_transitions(actions)
    pages = transitions.select(F.col("source").alias("node")).distinct()
    paths = shortest_paths(
        pages, transitions.filter(F.col("target").isNotNull()), home_page
    )
    return paths.toDF("page", "click_depth", "via_page")


def _aggregate_transitions(steps: DataFrame) -> DataFrame:
    """Return each transition's count (`moves`) and lowest action ID (`age`)."""
    transitions = steps.filter(~F.col("source").eqNullSafe(F.col("target")))
    aggregates = F.count("*").alias("moves"), F.min("action_id").alias("age")
    return materialize(transitions.groupBy("source", "target").agg(*aggregates))
