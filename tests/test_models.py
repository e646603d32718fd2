"""Test models against their baselines on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from cartwake.model import TOPICS
from cartwake.models.next_topic import END_OF_SESSION
from cartwake.models.segments import ACTIVITY_BANDS
from cartwake.plans import predictions
from cartwake.plans.predictions import TRAIN_BEFORE
from tests import awkward, plain
from tests.rows import (
    make_action,
    to_multiset,
    item,
    read_rows,
    collect_records,
    write_tables,
)


@pytest.fixture(scope="module")
def shop(stored_tables):
    return stored_tables / "sf0.1"


@pytest.fixture(scope="module")
def actions(shop) -> list[dict]:
    return read_rows(shop, "shopper_actions")


def split(actions: list[dict]) -> tuple[dict, dict]:
    """Split sessions into training and holdout sets by start time."""
    training, holdout = {}, {}
    for session_id, rows in plain.sessions(actions).items():
        if times := [row["acted_at"] for row in rows if row.get("acted_at")]:
            (training if min(times) < TRAIN_BEFORE else holdout)[session_id] = rows
    return training, holdout


def make_edge_case_sessions() -> list[dict]:
    """Return each edge-case action twice, with odd sessions shifted past the training period."""
    rows = {
        row["action_id"]: row for row in awkward.generate_tables()["shopper_actions"]
    }.values()
    for row in rows:
        if row["session_id"] % 2 and row["acted_at"]:
            row["acted_at"] += timedelta(days=5)
    return [*rows, *rows]


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    positives = sum(labels)
    return (
        (ranks.sum() - positives * (positives + 1) / 2)
        / positives
        / (len(scores) - positives)
    )


def summarize_session_openings(sessions: dict) -> dict[int, tuple[int, bool]]:
    """Return (cart adds in the first five actions, checkout label) for each eligible session."""
    topics = {key: [row["topic"] for row in rows] for key, rows in sessions.items()}
    return {
        key: (sequence[:5].count("added_to_cart"), "checking_out" in sequence)
        for key, sequence in topics.items()
        if len(sequence) >= 5 and "checking_out" not in sequence[:5]
    }


def test_propensity_auc_beats_cart_add_baseline(spark, shop, actions):
    expected = summarize_session_openings(split(actions)[1])
    actual = predictions.purchase_propensity(spark, str(shop)).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (k, v[1]) for k, v in expected.items()
    )
    labels = [row.checked_out for row in actual]
    baseline = area_under_curve([expected[row.session_id][0] for row in actual], labels)
    assert area_under_curve([row.probability for row in actual], labels) > baseline


def test_propensity_ignores_holdout_actions_after_feature_window(spark, tmp_path):
    rows = make_edge_case_sessions()
    holdout = summarize_session_openings(split(rows)[1])

    def append_and_score(new_rows):
        data_dir = write_tables(tmp_path, shopper_actions=new_rows)
        return dict(
            predictions.purchase_propensity(spark, data_dir)
            .drop("checked_out")
            .collect()
        )

    before = append_and_score(rows)
    assert before.keys() == holdout.keys() and all(
        0 <= score <= 1 for score in before.values()
    )
    assert (
        append_and_score(
            [make_action(session_id, 10**6, "checking_out") for session_id in holdout]
        )
        == before
    )


def moves(sessions: dict) -> dict[int, tuple[str, str]]:
    """Map each action ID to its (topic, next topic) transition."""
    return {
        row["action_id"]: (row["topic"], next_row["topic"])
        for rows in sessions.values()
        for row, next_row in zip(rows, [*rows[1:], {"topic": END_OF_SESSION}])
    }


def test_next_topic_accuracy_meets_most_frequent_successor_baseline(
    spark, shop, actions
):
    training, holdout = map(moves, split(actions))
    top_successor = dict(
        pair for pair, _ in reversed(Counter(training.values()).most_common())
    )
    baseline = sum(
        top_successor.get(topic, END_OF_SESSION) == label
        for topic, label in holdout.values()
    )
    predicted = predictions.next_topic_prediction(spark, str(shop)).collect()
    assert len(predicted) == len(holdout)
    assert (
        sum(row.predicted_topic == holdout[row.action_id][1] for row in predicted)
        >= baseline
    )


def test_next_topic_prediction_ignores_future_actions(spark, tmp_path, at_scale):
    rows = make_edge_case_sessions()
    holdout = split(rows)[1]
    data_dir = write_tables(tmp_path, shopper_actions=rows)
    before_df = predictions.next_topic_prediction(spark, data_dir)
    expected = [
        (action_id, transition[1]) for action_id, transition in moves(holdout).items()
    ]
    assert to_multiset(before_df, "action_id", "actual_topic") == to_multiset(expected)

    write_tables(
        tmp_path,
        shopper_actions=[make_action(key, 10**6, "added_to_cart") for key in holdout],
    )
    after_df = predictions.next_topic_prediction(spark, data_dir)
    assert to_multiset(before_df.drop("actual_topic")) < to_multiset(
        after_df.drop("actual_topic")
    )


def test_forecast_beats_historical_mean_baseline(spark, shop):
    hours = predictions.forecast_topic_traffic(spark, str(shop)).collect()
    errors = np.abs(
        [(h.forecast - h.actual_count, h.baseline - h.actual_count) for h in hours]
    )
    assert len(hours) == 9 * 24 and errors[:, 0].sum() < errors[:, 1].sum()


def test_forecast_reports_hourly_counts_without_target_day_leakage(spark, tmp_path):
    def append_and_forecast(new_rows):
        data_dir = write_tables(tmp_path, topic_messages=new_rows)
        result_df = predictions.forecast_topic_traffic(spark, data_dir)
        return collect_records(result_df.orderBy("topic", "hour_start"))

    rows = awkward.generate_tables()["topic_messages"]
    without_holdout = append_and_forecast(
        [row for row in rows if row["msg_timestamp"] < TRAIN_BEFORE]
    )
    with_holdout = append_and_forecast(
        [row for row in rows if row["msg_timestamp"] >= TRAIN_BEFORE]
    )
    counts = Counter(
        (row["topic"], row["msg_timestamp"].replace(minute=0, second=0, microsecond=0))
        for row in rows
    )
    for after, before in zip(with_holdout, without_holdout, strict=True):
        lagged_counts = [
            counts[after["topic"], after["hour_start"] - timedelta(lag)]
            for lag in range(4)
        ]
        assert (after["actual_count"], after["baseline"]) == (
            lagged_counts[0],
            sum(lagged_counts[1:]) / 3,
        )
        assert after["forecast"] == before["forecast"] >= 0


@pytest.mark.parametrize("tables", ["stored", "awkward"])
def test_segments_converge_with_inertia_no_worse_than_activity_bands(
    spark, actions, tmp_path, tables
):
    rows = actions if tables == "stored" else make_edge_case_sessions()
    sessions = plain.sessions(rows)
    result_df = predictions.session_segments(
        spark, write_tables(tmp_path, shopper_actions=rows)
    )
    ids, sizes, segments, distances = (
        column.to_numpy() for column in result_df.toArrow().columns
    )
    topic_counters = [Counter(row["topic"] for row in sessions[key]) for key in ids]
    counts = np.array(
        [[counter[topic] for topic in TOPICS] for counter in topic_counters]
    )
    features = np.log1p(counts)

    def get_centroid_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return np.linalg.norm(features[:, None] - centroids, axis=2)

    bands = np.searchsorted(ACTIVITY_BANDS, sizes)
    assert sorted(ids) == sorted(sessions) and list(sizes) == list(counts.sum(axis=1))
    assert distances == pytest.approx(
        np.choose(segments, get_centroid_distances(segments).T), abs=1e-9
    )
    assert np.mean(get_centroid_distances(segments).argmin(axis=1) != segments) <= 0.02
    assert np.sum(distances**2) <= np.sum(
        np.choose(bands, get_centroid_distances(bands).T) ** 2
    )


def split_interactions(actions: list[dict]) -> tuple[dict, dict]:
    """Return the products each visitor interacted with in the training and holdout periods."""
    training = defaultdict(set)
    holdout = defaultdict(set)
    for row in actions:
        visitor = row["visitor_id"]
        acted_at = row["acted_at"]
        product = plain.product(row["url"])
        is_interaction = row["topic"] in ("product_clicked", "added_to_cart")
        if is_interaction and None not in (visitor, acted_at, product):
            (training if acted_at < TRAIN_BEFORE else holdout)[visitor].add(product)
    return training, holdout


def get_validated_recommendations(
    spark, data_dir: str, training: dict
) -> dict[int, set[str]]:
    recommendations = defaultdict(list)
    catalogue = set().union(*training.values())
    for row in sorted(predictions.product_recommendations(spark, data_dir).collect()):
        recommendations[row.visitor_id].append(row)
    assert recommendations.keys() <= training.keys()
    for visitor, products in training.items():
        rows, unseen = recommendations[visitor], catalogue - products
        assert [row.product_rank for row in rows] == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert len({row.product for row in rows} & unseen) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product))
    return {
        visitor: {row.product for row in rows}
        for visitor, rows in recommendations.items()
    }


def test_recommendation_hit_rate_meets_popularity_baseline(spark, shop, actions):
    training, holdout = split_interactions(actions)
    recommended = get_validated_recommendations(spark, str(shop), training)
    visitor_counts = Counter(
        product for products in training.values() for product in products
    )
    popular = sorted(
        visitor_counts, key=lambda product: (-visitor_counts[product], product)
    )
    baseline = sum(
        bool(
            holdout[visitor]
            & set([product for product in popular if product not in seen][:10])
        )
        for visitor, seen in training.items()
    )
    assert (
        sum(bool(holdout[visitor] & recommended[visitor]) for visitor in training)
        >= baseline
    )


def test_recommends_all_unseen_products_when_fewer_than_limit(
    spark, tmp_path, at_scale
):
    train_time = TRAIN_BEFORE - timedelta(hours=1)
    rows = awkward.generate_tables()["shopper_actions"] + [
        make_action(
            999,
            n,
            "product_clicked",
            visitor_id=999,
            acted_at=train_time,
            url=item(f"p{n}"),
        )
        for n in range(27)
    ]
    data_dir = write_tables(tmp_path, shopper_actions=rows)
    assert (
        0
        < len(
            get_validated_recommendations(spark, data_dir, split_interactions(rows)[0])[
                999
            ]
        )
        < 10
    )


def test_recommends_tied_neighbours_of_high_degree_product(spark, tmp_path):
    def make_clicks(visitor_id: int, session_id: int, *products: str) -> list[dict]:
        fields = {
            "visitor_id": visitor_id,
            "acted_at": TRAIN_BEFORE - timedelta(hours=1),
        }
        steps = enumerate(map(item, products))
        return [
            make_action(session_id, n, "product_clicked", url=url, **fields)
            for n, url in steps
        ]

    neighbours = [f"n{number:03}" for number in range(200)]
    rows = [
        row
        for n, name in enumerate(neighbours)
        for row in make_clicks(n, n, "hub", name)
    ]
    rows += [row for n in range(300, 320) for row in make_clicks(n, n, f"a{n}")]
    for session_id, name in enumerate(["hub", *neighbours[:170]], start=1000):
        rows += make_clicks(999, session_id, name)
    result_df = predictions.product_recommendations(
        spark, write_tables(tmp_path, shopper_actions=rows)
    )
    visitor_rows = sorted(result_df.where("visitor_id = 999").collect())
    assert [row.product for row in visitor_rows] == neighbours[170:180]
    assert visitor_rows[0].score == pytest.approx(1 / 221 + 1 / 202)
