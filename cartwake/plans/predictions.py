"""Model training on historical traffic and inference on later traffic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartwake.models.forecast import forecast_day
from cartwake.models.next_topic import predict_next_topic
from cartwake.models.propensity import score_sessions
from cartwake.models.recommendations import recommend
from cartwake.models.segments import segment_sessions
from cartwake.sources.tables import read_actions, read_messages

TRAIN_BEFORE = datetime(2025, 11, 3, tzinfo=UTC)


def purchase_propensity(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each new session's checkout probability from its first five actions.

    Trains a logistic regression on sessions that started before `train_before`. Eligible sessions
    have at least five actions and no checkout in the first five; `checked_out` is the true label.
    """
    return score_sessions(read_actions(spark, data_dir), train_before)


def next_topic_prediction(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the next topic, or the end of the session, after each action in a new session.

    Trains a Markov model on sessions that started before `train_before`. Predictions use only the
    session history up to the current action; `actual_topic` is the observed next topic.
    """
    return predict_next_topic(read_actions(spark, data_dir), train_before)


def forecast_topic_traffic(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each topic's hourly message volume for the next day, for capacity planning.

    The forecast covers the day starting at `train_before` and uses the preceding three days. Their
    unweighted mean and the actual count are included for comparison.
    """
    return forecast_day(read_messages(spark, data_dir), train_before)


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into five behavioural segments.

    The features are log-scaled action counts per topic. `distance` is a session's distance from
    its segment's centroid.
    """
    return segment_sessions(read_actions(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Recommend ten unseen products to each visitor based on clicks and cart adds.

    Only interactions before `train_before` are used. Each candidate is scored by its popularity and
    its transition frequency to or from the closest product in the visitor's history.
    """
    return recommend(read_actions(spark, data_dir), train_before)
