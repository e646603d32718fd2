"""Item-to-item product recommendations based on consecutive interactions.

A product's score for a visitor is its popularity (the fraction of visitors who interacted with it)
plus its highest affinity to a product the visitor has seen. Only the top unseen neighbours of seen
products and the most popular unseen products can score highest, so the exact top N over the whole
catalogue is found without a cross join of visitors and products.
"""

import functools
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import extract_product
from cartwake.operators.ranking import get_top_n_per_group
from cartwake.operators.sequences import Sequences, count_before, last_before
from cartwake.operators.sessions import SESSION_ORDER, order_session_actions
from cartwake.storage import materialize

INTERACTION_TOPICS = ("product_clicked", "added_to_cart")

# Affinity is a fraction of a product's transitions. This pseudocount in the denominator prevents
# overconfident affinities for rarely seen products.
_PRIOR_TRANSITIONS = 2

# Each pass over a product's neighbours multiplies the search depth by this factor.
_DEPTH_GROWTH_FACTOR = 8


def recommend(actions: DataFrame, train_before: datetime, limit: int = 10) -> DataFrame:
    """Return the top unseen products for each visitor with interactions before `train_before`."""
    interactions = materialize(
        actions.filter(F.col("topic").isin(*INTERACTION_TOPICS))
        .filter(F.col("acted_at") < F.lit(train_before))
        .select(
            "session_id",
            *SESSION_ORDER,
            "visitor_id",
            extract_product().alias("product"),
        )
        .dropna()
    )
    seen = materialize(interactions.select("visitor_id", "product").distinct())
    catalogue = _rank_by_popularity(seen)

    related = _get_top_unseen_neighbours(
        seen, _neighbours(interactions, catalogue), limit
    )
    # The join key is skewed towards the same few ranks, so filter the catalogue to those first.
    unseen_ranks = materialize(_get_top_unseen_ranks(seen, catalogue, limit))
    candidates = materialize(
        catalogue.join(unseen_ranks.select("place").distinct(), "place")
    )
    popular = unseen_ranks.join(candidates, "place")
    scores = (
        related.union(popular.select("visitor_id", "product", "popularity"))
        .groupBy("visitor_id", "product")
        .agg(F.max("score").alias("score"))
    )
    return get_top_n_per_group(
        scores, "visitor_id", [F.desc("score"), "product"], limit, "product_rank"
    )


def _rank_by_popularity(seen: DataFrame) -> DataFrame:
    """Return each product's `popularity` and zero-based rank (`place`), breaking ties by name."""
    popularity = F.col("count") / seen.select(F.count_distinct("visitor_id")).scalar()
    visitor_counts = seen.groupBy("product").count()
    products = materialize(
        visitor_counts.select((-popularity).alias("rarity"), "product")
    )
    ranked = Sequences.whole(products, ["rarity", "product"]).scan(place=count_before())
    return materialize(
        ranked.select("product", (-F.col("rarity")).alias("popularity"), "place")
    )


def _compute_affinities(interactions: DataFrame) -> DataFrame:
    """Compute (origin, product, affinity) from consecutive interactions, in both directions.

    Each pair counts once per visitor, so repeated bot traffic weighs no more than one shopper.
    """
    transitions = materialize(
        order_session_actions(interactions, "visitor_id", "product")
        .scan(origin=last_before("product"))
        .filter(F.col("origin") != F.col("product"))
        .selectExpr(
            "visitor_id",
            "stack(2, origin, product, product, origin) AS (origin, product)",
        )
        .groupBy("origin", "product")
        .agg(F.count_distinct("visitor_id").alias("moves"))
    )
    totals = materialize(
        transitions.groupBy("origin").agg(F.sum("moves").alias("total"))
    )
    affinity = F.col("moves") / (F.col("total") + _PRIOR_TRANSITIONS)
    return transitions.join(totals, "origin").select(
        "origin", "product", affinity.alias("affinity")
    )


def _neighbours(interactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank each product's neighbours as (origin, product, score, place), the best at rank 0."""
    pairs = _compute_affinities(interactions).join(catalogue, "product")
    scored = materialize(
        pairs.selectExpr("origin", "product", "-(affinity + popularity) AS loss")
    )
    ranked = Sequences.of(scored, "origin", ["loss", "product"]).scan(
        place=count_before()
    )
    return materialize(
        ranked.selectExpr("origin", "product", "-loss AS score", "place")
    )


def _get_top_unseen_neighbours(
    seen: DataFrame, neighbours: DataFrame, limit: int
) -> DataFrame:
    """Return (visitor_id, product, score) for the top unseen neighbours of each seen product.

    Finds at least `limit` where available. The search only goes deeper for visitors who have seen
    too many of the neighbours, so a hub's long list is not joined to everyone who saw the hub.
    """
    pending = seen.toDF("visitor_id", "origin")
    start = 0
    stop = 2 * limit
    results = []
    while not results or not pending.isEmpty():
        candidates = pending.join(
            neighbours.filter(f"place >= {start} AND place < {stop}"), "origin"
        )
        seen_flags = seen.withColumn("is_known", F.lit(True))
        candidates = materialize(
            candidates.join(seen_flags, ["visitor_id", "product"], "left")
        )
        results.append(
            candidates.filter("is_known IS NULL").select(
                "visitor_id", "product", "score"
            )
        )
        pending = materialize(
            candidates.groupBy("visitor_id", "origin")
            .agg(F.count("*").alias("listed"), F.count("is_known").alias("known"))
            .filter(f"listed = {stop - start} AND listed - known < {limit}")
            .select("visitor_id", "origin")
        )
        start, stop = stop, stop * _DEPTH_GROWTH_FACTOR
    return functools.reduce(DataFrame.union, results)


def _get_top_unseen_ranks(
    seen: DataFrame, catalogue: DataFrame, limit: int
) -> DataFrame:
    """Return the popularity ranks of each visitor's top `limit` unseen products.

    These are the gaps between seen ranks. A sentinel rank beyond the catalogue closes the last gap.
    """
    sentinels = seen.select("visitor_id", F.lit(2**62)).distinct()
    seen_ranks = seen.join(catalogue, "product").select("visitor_id", "place")
    gap_boundaries = materialize(seen_ranks.union(sentinels))
    gap_start = F.coalesce(F.col("previous") + 1, F.lit(0))
    remaining = limit - (gap_start - F.col("taken_before"))
    gap_end = F.least(F.col("place"), gap_start + remaining) - 1
    return (
        Sequences.of(gap_boundaries, "visitor_id", ["place"])
        .scan(previous=last_before("place"), taken_before=count_before())
        .filter(gap_start <= gap_end)
        .select("visitor_id", F.explode(F.sequence(gap_start, gap_end)).alias("place"))
    )
