"""Small test cases with hand-computed expected results. The malformed payloads are synthetic."""

import json

import pytest

from cartwake.model import MESSAGE_SCHEMA
from cartwake.operators.quality import validate
from cartwake.operators.sequences import SLICE_ROWS_SETTING
from cartwake.plans import broker, counting, journeys, metrics, quality
from cartwake.session import temporary_settings
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.topics import FolderTopics
from tests.rows import (
    NOON,
    make_action,
    make_timestamp,
    to_multiset,
    event,
    make_message,
    make_payload,
    write_tables,
)


def commit(
    commit_id: int, next_offset: int | None, committed_at, group="audit"
) -> dict:
    position = {"topic": "page_loaded", "msg_partition": 0, "next_offset": next_offset}
    return {
        "commit_id": commit_id,
        "group_name": group,
        "committed_at": committed_at,
        **position,
    }


def scrapes(*responses: tuple[float, str]) -> list[dict]:
    """Build successful scrape rows for one exporter from (seconds after noon, body) pairs."""
    common_fields = {"exporter": "a", "http_status": 200}
    return [
        {
            **common_fields,
            "scrape_id": scrape_id,
            "scraped_at": make_timestamp(seconds=seconds),
            "body": body,
        }
        for scrape_id, (seconds, body) in enumerate(responses)
    ]


def test_recovery_repairs_recoverable_messages_and_publishes_idempotently(
    spark, tmp_path
):
    valid_payload = make_payload(make_timestamp(1))
    array_template = (
        b'[%b, 7, %b, {"ACTION_type": "x", "Action_Type": "search", "value": 0.0001}]'
    )
    unrecoverable = [
        None,
        b"[]",
        valid_payload[:-1],
        make_payload(make_timestamp(1), "poke"),
        b"[" + valid_payload + b"] []",
    ]
    unrecoverable.append(json.dumps(json.dumps(valid_payload.decode())).encode())
    rows = [
        make_message(valid_payload, offset=0),
        make_message(valid_payload, " Page_Loaded", offset=1),
        make_message(make_payload(make_timestamp(1), " CLICK "), offset=2),
        make_message(valid_payload.replace(b'"v"', b'"caf\xe9"'), offset=3),
        make_message(json.dumps(valid_payload.decode()).encode(), offset=4),
        make_message(
            array_template
            % (valid_payload, json.dumps(valid_payload.decode()).encode()),
            offset=5,
        ),
        *(
            make_message(value, offset=10 + index)
            for index, value in enumerate(unrecoverable)
        ),
    ]
    data_dir = write_tables(tmp_path, topic_messages=rows * 2)
    work_dir = f"{tmp_path}/work"
    for _ in range(2):
        result_df = quality.recover_rejected_messages(spark, data_dir, work_dir)
    columns = (
        "msg_offset",
        "item_no",
        "shopping_timestamp",
        "time_filled",
        "action_type",
        "value",
    )
    assert to_multiset(result_df, *columns) == to_multiset(
        [(offset, 1, make_timestamp(1), False, "click", "v") for offset in (1, 2, 4, 5)]
        + [
            (3, 1, make_timestamp(1), False, "click", "café"),
            (5, 4, NOON, True, "search", "0.0001"),
        ]
    )
    published_df = FolderTopics(spark, f"{work_dir}/topics").read()
    assert to_multiset(validate(published_df), "topic", "verdict") == to_multiset(
        [("page_loaded", "ok")] * 6
    )
    quarantine_df = Deliveries(spark, f"{work_dir}/quarantine").read(MESSAGE_SCHEMA)
    assert to_multiset(quarantine_df, "msg_value") == to_multiset(
        [(value,) for value in unrecoverable]
    )


def test_commit_latency_uses_first_commit_past_each_message_offset(spark, tmp_path):
    messages = [
        make_message(b"", offset=offset, arrival=make_timestamp(1))
        for offset in (1, 2, 2, 3, 4, 9)
    ]
    commits = [
        commit(1, 2, NOON),
        commit(2, 4, make_timestamp(2)),
        commit(3, 3, make_timestamp(3)),
        commit(4, 9, make_timestamp(5)),
    ]
    commits.append(commit(5, None, make_timestamp(6), "idle"))
    data_dir = write_tables(tmp_path, topic_messages=messages, offset_commits=commits)
    assert to_multiset(
        broker.consumer_commit_latency(spark, data_dir).drop("topic")
    ) == to_multiset(
        [("audit", NOON, 5, 4, 60.0, 240.0), ("idle", NOON, 5, 0, None, None)]
    )


def test_consumer_rewinds_detects_decreased_or_deleted_offsets(spark, tmp_path):
    commits = [
        commit(n, offset, make_timestamp(n))
        for n, offset in enumerate([5, 9, 9, 6, None, 2])
    ]
    result_df = broker.consumer_rewinds(
        spark, write_tables(tmp_path, offset_commits=commits)
    )
    columns = "commit_id", "from_offset", "to_offset", "offsets_rewound"
    assert to_multiset(result_df, *columns) == to_multiset(
        [(3, 9, 6, 3), (4, 6, None, None)]
    )


def test_topic_totals_are_sampled_every_15_seconds(spark, tmp_path):
    messages = [
        make_message(b"", arrival=make_timestamp(seconds=seconds))
        for seconds in (0, 14, 30)
    ]
    result_df = metrics.sample_topic_totals_15s(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    expected = [
        (make_timestamp(seconds=15), 2, 2),
        (make_timestamp(seconds=30), 2, 0),
        (make_timestamp(seconds=45), 3, 1),
    ]
    assert to_multiset(result_df, "sampled_at", "total", "added") == to_multiset(
        expected
    )


def test_downsampling_counts_non_finite_samples_but_excludes_them_from_stats(
    spark, tmp_path
):
    rows = scrapes(
        (0, "m 4\nm 1\n"), (299, "m NaN\n"), (300, "m 10\n"), (600, "m +Inf\n")
    )
    data_dir = write_tables(tmp_path, metric_scrapes=rows * 2)
    work_dir = f"{tmp_path}/work"
    for _ in range(2):
        result_df = metrics.downsample_metric_series(spark, data_dir, work_dir)
    assert to_multiset(
        result_df.drop("exporter", "metric", "label_text")
    ) == to_multiset(
        [
            ("5min", NOON, 3, 2, 1.0, 4.0, 2.5, 1.0),
            ("5min", make_timestamp(5), 1, 1, 10.0, 10.0, 10.0, 10.0),
            ("5min", make_timestamp(10), 1, 0, None, None, None, None),
            ("hour", NOON, 5, 3, 1.0, 10.0, 5.0, 10.0),
        ]
    )


def test_downsampling_handles_scrape_edge_cases(spark, tmp_path):
    first, second, third = scrapes(
        (0, "m 1\nm 2\nm 3\n"), (0, "m 4\nm 5\n"), (1, "m 9\n")
    )
    rows = [first, second, {**second, "body": "m 6\n"}]
    rows += [{**third, "body": body} for body in (None, "", "m 9")]
    rows += [{**third, "http_status": status} for status in (None, 500)]
    rows += [{**third, "exporter": None}, {**third, "scraped_at": None}]
    rows.append({**third, "body": "m{} 7\n"})
    result_df = metrics.downsample_metric_series(
        spark, write_tables(tmp_path, metric_scrapes=rows * 2)
    )
    summaries = [
        (NOON, "a", "m", None, 6, 6, 1.0, 6.0, 3.5, 5.0),
        (NOON, "a", "m", "", 1, 1, 7.0, 7.0, 7.0, 7.0),
        (NOON, None, "m", None, 1, 1, 9.0, 9.0, 9.0, 9.0),
        (None, "a", "m", None, 1, 1, 9.0, 9.0, 9.0, 9.0),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(grain, *row) for grain in ("5min", "hour") for row in summaries]
    )


@pytest.mark.parametrize("slice_rows", [8, 100_000])
def test_downsampling_skewed_hour_is_independent_of_slice_size(
    spark, tmp_path, slice_rows
):
    # Scrape IDs are in reverse time order. Only the earliest 100 of 120 scrapes have a finite sample.
    responses = [
        (5 * step, f"m {step if step < 100 else 'NaN'}\n")
        for step in reversed(range(120))
    ]
    rows = scrapes(*responses, (3600, "m 7\n"))
    data_dir = write_tables(tmp_path, metric_scrapes=rows + rows[50:51] * 60)
    with temporary_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        result_df = metrics.downsample_metric_series(spark, data_dir)
    assert to_multiset(
        result_df.drop("exporter", "metric", "label_text")
    ) == to_multiset(
        [
            ("5min", NOON, 60, 60, 0.0, 59.0, 29.5, 59.0),
            ("5min", make_timestamp(5), 60, 40, 60.0, 99.0, 79.5, 99.0),
            ("hour", NOON, 120, 100, 0.0, 99.0, 49.5, 99.0),
            *(
                (grain, make_timestamp(60), 1, 1, 7.0, 7.0, 7.0, 7.0)
                for grain in ("5min", "hour")
            ),
        ]
    )


def test_request_outcomes(spark, tmp_path):
    common_fields = {"exporter": "a", "started_at": NOON, "received_at": NOON}
    requests = [
        ("GET", "/process_event/x"),
        ("HEAD", "/process_event/y"),
        ("GET", "/metrics"),
    ]
    requests += [
        ("POST", "/process_event/x"),
        ("POST", "/update"),
        (None, None),
        ("GET", "/"),
    ]
    rows = [
        {
            **common_fields,
            "request_id": request_id,
            "http_method": method,
            "url_path": path,
        }
        for request_id, (method, path) in enumerate(requests)
    ]
    data_dir = write_tables(tmp_path, exporter_requests=rows * 2)
    result_df = metrics.exporter_request_outcomes(spark, data_dir)
    other_outcomes = "scraped", "wrong_method", "unknown_route", "unreadable", "greeted"
    expected = [
        ("counted", 2, 2 / 7),
        *((outcome, 1, 1 / 7) for outcome in other_outcomes),
    ]
    assert to_multiset(
        result_df, "outcome", "request_count", "exporter_share"
    ) == to_multiset(expected)


def test_reports_out_of_domain_values(spark, tmp_path):
    messages = [
        event(NOON, action_type)
        for action_type in ("click", "Click", "Click", "", None)
    ]
    messages.append(event(NOON, "poke", "other"))
    result_df = quality.out_of_domain_values(
        spark, write_tables(tmp_path, topic_messages=messages * 2)
    )
    assert to_multiset(
        result_df, "field_name", "found_value", "message_count"
    ) == to_multiset(
        [("action_type", "Click", 2), ("action_type", "", 1), ("topic", "other", 1)]
    )


def test_spike_requires_count_over_four_stddevs_above_trailing_hour_mean(
    spark, tmp_path
):
    # Two events every other minute give a mean of 1 and a standard deviation of 1.
    messages = [
        event(make_timestamp(minute), action_type)
        for minute in range(-60, 0, 2)
        for action_type in ("click", "search")
    ]
    messages = messages * 2 + [event(NOON, "click")] * 5 + [event(NOON, "search")] * 6
    result_df = counting.action_count_spikes(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert to_multiset(result_df) == to_multiset([(NOON, "search", 6, 1.0, 1.0)])


def test_checkout_probability_uses_observed_page_transitions(spark, tmp_path):
    session_paths = [["a", "b", "pay"], ["a"], ["b"], ["b", "pay"], ["b"]]
    rows = [
        make_action(
            session_id,
            step,
            "checking_out" if page == "pay" else "page_loaded",
            url=page,
        )
        for session_id, session_path in enumerate(session_paths)
        for step, page in enumerate(session_path)
    ]
    result_df = journeys.page_checkout_probability(
        spark, write_tables(tmp_path, shopper_actions=rows)
    )
    assert to_multiset(result_df) == to_multiset([("a", 2, 0.25), ("b", 4, 0.5)])


def test_clock_skew_is_reported_and_closes_window_early(spark, tmp_path):
    messages = [
        make_message(
            make_payload(NOON), visitor="punctual", arrival=make_timestamp(seconds=1)
        ),
        make_message(
            make_payload(make_timestamp(2)),
            visitor="fast",
            arrival=make_timestamp(seconds=30),
        ),
    ]
    data_dir = write_tables(tmp_path, topic_messages=messages)
    assert to_multiset(broker.window_closing_times(spark, data_dir)) == to_multiset(
        [
            (NOON, 1, make_timestamp(seconds=30), -30.0),
            (make_timestamp(2), 1, None, None),
        ]
    )
    clock_skew_df = broker.fast_visitor_clocks(spark, data_dir)
    assert to_multiset(
        clock_skew_df, "visitor", "greatest_lead_seconds"
    ) == to_multiset([("fast", 90.0)])


def test_resend_inflation_is_ratio_of_duplicates_to_distinct_events(spark, tmp_path):
    messages = [event(NOON), event(NOON), event(NOON, visitor="another")]
    result_df = broker.resend_count_inflation(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert to_multiset(result_df) == to_multiset([(NOON, "click", 3, 2, 0.5)])


def test_detects_counter_reset_during_scrape_gap(spark, tmp_path):
    samples = [(0, 5), (22, 8), (67, 2), (82, 6)]
    responses = [
        (seconds, f'events_total{{topic="x"}} {total}\n') for seconds, total in samples
    ]
    data_dir = write_tables(tmp_path, metric_scrapes=scrapes(*responses))
    assert to_multiset(
        metrics.counter_increase_per_minute(spark, data_dir)
    ) == to_multiset([("x", NOON, 3.0, 0, 1), ("x", make_timestamp(1), 6.0, 1, 1)])
    expected_gaps = [("a", make_timestamp(seconds=22), make_timestamp(seconds=67), 2)]
    assert to_multiset(metrics.missed_scrapes(spark, data_dir)) == to_multiset(
        expected_gaps
    )
