"""Predict a session's checkout propensity from its first few actions."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import extract_campaign
from cartwake.functions.times import seconds_between
from cartwake.model import TOPICS
from cartwake.operators.sequences import count_before
from cartwake.operators.sessions import order_session_actions
from cartwake.storage import materialize

SESSION_PREFIX_LENGTH = 5

_PREFIX_TOPICS = tuple(topic for topic in TOPICS if topic != "checking_out")
_FEATURES = (*_PREFIX_TOPICS, "unavailable", "campaign", "last_topic", "pace")


def build_session_prefix_features(actions: DataFrame) -> DataFrame:
    """Return features, start time and outcome for sessions with a full, checkout-free prefix.

    Features use only the first `SESSION_PREFIX_LENGTH` actions: their topics, unavailable products,
    landing campaign, and duration in log2 buckets.
    """
    position = F.col("position")
    topic = F.col("topic")
    in_prefix = position < SESSION_PREFIX_LENGTH
    is_unavailable = F.col("action_type") == "product_unavailable"
    prefix_timestamp = F.when(in_prefix, F.col("acted_at"))
    duration_seconds = seconds_between(F.min(prefix_timestamp), F.max(prefix_timestamp))
    sequences = order_session_actions(
        actions,
        "topic",
        "action_type",
        "acted_at",
        extract_campaign().alias("campaign"),
    )
    return (
        sequences.scan(position=count_before())
        .groupBy("session_id")
        .agg(
            F.min("acted_at").alias("started_at"),
            F.min(F.when(topic == "checking_out", position)).alias("checkout"),
            *(
                F.count_if(in_prefix & (topic == name)).alias(name)
                for name in _PREFIX_TOPICS
            ),
            F.count_if(in_prefix & is_unavailable).alias("unavailable"),
            F.max(F.when(position == 0, F.col("campaign"))).alias("campaign"),
            F.max(F.when(position == SESSION_PREFIX_LENGTH - 1, topic)).alias(
                "last_topic"
            ),
            F.floor(F.log2(duration_seconds + 1)).cast("string").alias("pace"),
        )
        .filter(F.col("last_topic").isNotNull())
        .filter(
            F.col("checkout").isNull() | (F.col("checkout") >= SESSION_PREFIX_LENGTH)
        )
        .withColumn("checked_out", F.col("checkout").isNotNull())
    )


def score_sessions(actions: DataFrame, train_before: datetime) -> DataFrame:
    """Fit a logistic regression on sessions starting before `train_before` and score the rest."""
    sessions = materialize(build_session_prefix_features(actions))
    is_training = F.col("started_at") < F.lit(train_before)
    training = sessions.filter(is_training).withColumn(
        "label", F.col("checked_out").cast("double")
    )
    scored = sessions.filter(~is_training)

    (checkout_rate,) = training.agg(F.avg("label")).first()
    if checkout_rate in (None, 0, 1):
        # Training needs examples of both classes, so fall back to a constant.
        probability = F.lit(0.5 if checkout_rate is None else checkout_rate)
    else:
        examples = training.groupBy(*_FEATURES, "label").count()
        hasher = FeatureHasher(
            numFeatures=4096, inputCols=list(_FEATURES), outputCol="features"
        )
        regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5)
        scored = Pipeline(stages=[hasher, regression]).fit(examples).transform(scored)
        # Round off floating-point noise, which varies with task completion order.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select("session_id", "checked_out", probability.alias("probability"))
