"""Predict the topic of a shopper's next event with a back-off Markov model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import extract_campaign
from cartwake.operators.sequences import (
    first_after,
    last_before,
    min_over_group,
    sum_before,
)
from cartwake.operators.sessions import SESSION_ORDER, order_session_actions
from cartwake.storage import materialize

END_OF_SESSION = "(end)"

_CONTEXT_LENGTH = 4

# The cart size feature is capped at this many add-to-cart events.
_CART_SIZE_CAP = 6


def build_action_contexts(actions: DataFrame) -> DataFrame:
    """Return each action with its next topic and a `context` built without look-ahead.

    The context features, most important first, are the current topic, the session's landing
    campaign, the running add-to-cart count, and the previous topic.
    """
    is_add = (F.col("topic") == "added_to_cart").cast("int")
    steps = order_session_actions(
        actions, "topic", "acted_at", extract_campaign().alias("campaign")
    ).scan(
        started_at=min_over_group("acted_at"),
        landing=min_over_group(F.struct(*SESSION_ORDER, "campaign")),
        adds=sum_before(is_add),
        previous=last_before("topic"),
        following=first_after("topic"),
    )
    cart_size = F.least(F.col("adds") + is_add, F.lit(_CART_SIZE_CAP)).cast("string")
    previous_topic = F.coalesce("previous", F.lit(""))
    return steps.select(
        "action_id",
        "session_id",
        "started_at",
        F.coalesce("following", F.lit(END_OF_SESSION)).alias("actual_topic"),
        F.array("topic", "landing.campaign", cart_size, previous_topic).alias(
            "context"
        ),
    )


def fit(training: DataFrame, min_examples: int = 20) -> DataFrame:
    """Find the most frequent next topic per topic, and per longer context with enough examples."""
    prefixes = F.array(
        *(F.slice("context", 1, size + 1) for size in range(_CONTEXT_LENGTH))
    )
    most_frequent_topic = F.min_by(
        "actual_topic", F.struct(-F.col("count"), "actual_topic")
    )
    return (
        training.groupBy("context", "actual_topic")
        .count()
        .withColumn("context", F.explode(prefixes))
        .groupBy("context", "actual_topic")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(most_frequent_topic.alias("successor"), F.sum("count").alias("examples"))
        .filter((F.size("context") == 1) | (F.col("examples") >= min_examples))
        .drop("examples")
    )


def predict_next_topic(actions: DataFrame, train_before: datetime) -> DataFrame:
    """Train on sessions starting before `train_before` and predict each next topic in the rest.

    Uses the longest matching context. An unseen topic falls back to `END_OF_SESSION`.
    """
    contexts = materialize(build_action_contexts(actions))
    is_training = F.col("started_at") < F.lit(train_before)
    model = materialize(fit(contexts.filter(is_training)))
    scored = contexts.filter(~is_training).withColumn(
        "predicted_topic", F.lit(END_OF_SESSION)
    )
    for size in range(1, _CONTEXT_LENGTH + 1):
        scored = (
            scored.withColumn("known", F.slice("context", 1, size))
            .join(model.toDF("known", "successor"), "known", "left")
            .withColumn("predicted_topic", F.coalesce("successor", "predicted_topic"))
            .drop("successor")
        )
    return scored.select("action_id", "session_id", "actual_topic", "predicted_topic")
