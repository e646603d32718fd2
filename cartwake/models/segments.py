"""Cluster sessions by their action counts per topic."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.model import TOPICS
from cartwake.storage import materialize

# Inclusive upper bound on a session's action count for each activity band except the last.
ACTIVITY_BANDS = (2, 5, 10, 20)

Centroids = dict[int, list[float]]


def build_session_profiles(actions: DataFrame) -> DataFrame:
    """Return each session's `action_count` and `profile`, a vector of ln(1 + count) per topic."""
    counts = [F.count_if(F.col("topic") == topic) for topic in TOPICS]
    return (
        actions.select("session_id", "action_id", "topic")
        .distinct()
        .groupBy("session_id")
        .agg(
            sum(counts).alias("action_count"),
            F.array(*map(F.log1p, counts)).alias("profile"),
        )
    )


def segment_sessions(actions: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Run k-means and return each session's segment and distance to its centroid.

    Segments are initialised from the activity bands and every iteration improves them, so the
    result is never worse than banding and needs no random seed. MLlib's k-means cannot start from
    given assignments. Iterates over the distinct profiles until the fraction of sessions that would
    be reassigned is at most `tolerance`.
    """
    sessions = materialize(build_session_profiles(actions))
    profiles = materialize(sessions.groupBy("action_count", "profile").count())
    segment = sum(
        (F.col("action_count") > bound).cast("int") for bound in ACTIVITY_BANDS
    )
    means, _ = _update_centroids(profiles, segment, segment)
    while means:
        centroids = _reseed_empty_segment(profiles, means, segment)
        next_means, reassigned_share = _update_centroids(
            profiles, segment, _nearest_segment(centroids)
        )
        if reassigned_share <= tolerance and len(centroids) == len(means):
            break
        segment = _nearest_segment(centroids)
        means = next_means
    segmented = sessions.withColumn("segment", segment)
    return segmented.withColumn(
        "distance", _distance_to_centroid(means, F.col("segment"))
    ).drop("profile")


def _update_centroids(
    profiles: DataFrame, old: Column, new: Column
) -> tuple[Centroids, float]:
    """Return the `new` segments' centroids and the fraction of sessions reassigned from `old`."""
    weight = F.col("count")
    weighted_sums = ", ".join(
        f"sum(count * profile[{index}])" for index in range(len(TOPICS))
    )
    segments = (
        profiles.withColumns({"old": old, "new": new})
        .groupBy("new")
        .agg(
            F.sum(weight).alias("sessions"),
            F.sum(F.when(F.col("old") == F.col("new"), 0).otherwise(weight)).alias(
                "moved"
            ),
            F.expr(f"array({weighted_sums})").alias("totals"),
        )
        .collect()
    )
    means = {
        row.new: (np.array(row.totals) / row.sessions).tolist() for row in segments
    }
    return means, sum(row.moved for row in segments) / max(
        sum(row.sessions for row in segments), 1
    )


def _reseed_empty_segment(
    profiles: DataFrame, means: Centroids, segment: Column
) -> Centroids:
    """Reseed one empty segment, if any, with the profile farthest from its assigned centroid."""
    empty_segments = set(range(len(ACTIVITY_BANDS) + 1)) - set(means)
    if not empty_segments:
        return means
    sort_key = F.struct(
        _distance_to_centroid(means, segment).alias("distance"), "profile"
    )
    (farthest,) = profiles.agg(F.max(sort_key)).first()
    return (
        {**means, min(empty_segments): farthest.profile}
        if farthest.distance > 1e-9
        else means
    )


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared distance from `profile` to each segment's centroid, or null if missing."""
    centroid_list = [
        centroids.get(segment) for segment in range(len(ACTIVITY_BANDS) + 1)
    ]
    centroid_array = F.from_json(
        F.lit(json.dumps(centroid_list)), "array<array<double>>"
    )

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(centroid_array, squared_distance)


def _nearest_segment(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _distance_to_centroid(centroids: Centroids, segment: Column) -> Column:
    return F.sqrt(F.get(_squared_distances(centroids), segment))
