"""Lifecycle tests for the streaming count jobs: late events, restarts, crashes and shutdown."""

import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartwake.model import COUNT_SCHEMA
from cartwake.operators.documents import to_counts
from cartwake.sinks.collection import FolderCollection
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.metrics import ActionPage, CounterPage, MetricFeed
from cartwake.sinks.topics import FolderTopics
from cartwake.sources.messages import FileLog
from cartwake.streaming import counts
from cartwake.streaming.consumer import await_queries
from cartwake.streaming.counts import drain_action_counts, start_action_counts
from cartwake.streaming.exporter import start_exporter
from cartwake.streaming.progress import progress_logged
from cartwake.streaming.system import Outputs, System
from tests.rows import (
    NOON,
    make_action,
    make_timestamp,
    to_multiset,
    crash_once_after,
    event,
    make_message,
    make_payload,
    write_tables,
)

COUNT_COLUMNS = ("window_start", "action_type", "event_count")


@pytest.fixture
def collection(spark, log):
    return FolderCollection(spark, log.output)


@pytest.fixture
def metrics(spark, tmp_path):
    return MetricFeed(spark, str(tmp_path / "metrics"))


def read_stored_counts(collection):
    return to_multiset(to_counts(collection.read()), *COUNT_COLUMNS)


def test_window_is_emitted_when_watermark_reaches_window_end(log, collection):
    boundary_events = (
        event(NOON),
        event(make_timestamp(1, micros=-1)),
        event(make_timestamp(1)),
        event(make_timestamp(2, micros=-1)),
    )
    log.run(start_action_counts, collection, *boundary_events, event(None))
    assert not read_stored_counts(collection)

    query = log.run(
        start_action_counts, collection, event(make_timestamp(2)), event(NOON, None)
    )
    expected = to_multiset([(NOON, "click", 2), (NOON, None, 1)])
    assert read_stored_counts(collection) == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    log.run(start_action_counts, collection)
    assert read_stored_counts(collection) == expected


def test_restarted_query_updates_open_windows_and_drops_events_for_closed_windows(
    log, collection
):
    log.run(
        start_action_counts,
        collection,
        event(make_timestamp(4)),
        event(make_timestamp(5)),
    )
    late_event = event(make_timestamp(3, 59))
    on_time_event = event(make_timestamp(4))
    query = log.run(
        start_action_counts,
        collection,
        late_event,
        on_time_event,
        event(make_timestamp(9)),
    )
    assert read_stored_counts(collection) == to_multiset(
        [(make_timestamp(4), "click", 2), (make_timestamp(5), "click", 1)]
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_backlog_events_are_counted_regardless_of_age(log, collection):
    old_timestamps = [NOON.replace(year=year) for year in (1901, 1969, 1970, 2012)]
    log.run(start_action_counts, collection, *map(event, (*old_timestamps, NOON)))
    assert read_stored_counts(collection) == to_multiset(
        [(start, "click", 1) for start in old_timestamps]
    )


def test_dropped_events_are_reported(spark, log, collection, caplog):
    log.run(start_action_counts, collection, event(make_timestamp(5)))
    with progress_logged(spark):
        log.run(start_action_counts, collection, event(NOON))
        deadline = time.monotonic() + 30
        while "late events" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    assert "batch 2 dropped at least 1 late events" in caplog.text


def test_late_event_is_counted_in_batch_that_closes_its_window(log, collection):
    log.consumer = replace(log.consumer, live=True)
    pending_batches = [
        [event(make_timestamp(2))],
        [event(make_timestamp(0, 30), "late"), event(make_timestamp(1, 30))],
        [event(make_timestamp(5))],
    ]
    log.add(event(make_timestamp(0, 10)), event(make_timestamp(0, 50)))
    query = start_action_counts(
        log.consumer,
        collection,
        after_batch=lambda: pending_batches and log.add(*pending_batches.pop(0)),
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    expected = [
        (NOON, "click", 2),
        (NOON, "late", 1),
        (make_timestamp(1), "click", 1),
        (make_timestamp(2), "click", 1),
    ]
    assert read_stored_counts(collection) == to_multiset(expected)


def test_crash_between_write_and_commit_produces_no_duplicates(
    log, collection, metrics
):
    start_query = partial(start_action_counts, metrics=metrics)
    crash_once_after(collection, "append", call_no=2)
    with pytest.raises(StreamingQueryException):
        log.run(start_query, collection, event(NOON, None), event(make_timestamp(2)))
    assert read_stored_counts(collection) == to_multiset([(NOON, None, 1)])

    log.run(start_query, collection, event(make_timestamp(4)))
    expected = to_multiset([(NOON, None, 1), (make_timestamp(2), "click", 1)])
    assert (
        read_stored_counts(collection)
        == to_multiset(metrics.read(), *COUNT_COLUMNS)
        == expected
    )


def test_metrics_delivery_failure_is_logged_without_stopping_query(
    log, collection, metrics, caplog
):
    original_append = metrics.append

    def fail_on_first_window(counts_df, batch_id):
        if batch_id == 1:
            assert counts_df.count() == 1
            raise ConnectionError("the feed is down")
        original_append(counts_df, batch_id)

    metrics.append = fail_on_first_window
    start_query = partial(start_action_counts, metrics=metrics)
    log.run(start_query, collection, event(NOON), event(make_timestamp(2)))
    log.run(start_query, collection, event(make_timestamp(4)))
    assert (
        "batch 1 were not delivered" in caplog.text
        and "the feed is down" in caplog.text
    )
    assert read_stored_counts(collection) == to_multiset(
        [(NOON, "click", 1), (make_timestamp(2), "click", 1)]
    )
    assert to_multiset(metrics.read(), *COUNT_COLUMNS) == to_multiset(
        [(make_timestamp(2), "click", 1)]
    )


def test_starting_at_latest_skips_history_and_checkpoint_takes_precedence(
    log, collection
):
    def make_timed_message(arrival_minute, event_minute):
        return make_message(
            make_payload(make_timestamp(event_minute)),
            arrival=make_timestamp(arrival_minute),
        )

    earliest_consumer = log.consumer
    log.consumer = replace(
        earliest_consumer,
        source=FileLog(log.path, now=make_timestamp(10)),
        start="latest",
    )
    log.run(
        start_action_counts,
        collection,
        make_timed_message(9, 0),
        make_timed_message(9, 99),
        make_timed_message(10, 0),
    )
    log.consumer = earliest_consumer
    log.run(
        start_action_counts,
        collection,
        make_timed_message(9, 0),
        make_timed_message(11, 2),
    )
    assert read_stored_counts(collection) == to_multiset([(NOON, "click", 1)])


def test_query_started_at_earliest_skips_no_events_when_restarted_at_latest(
    log, collection
):
    log.run(start_action_counts, collection, event(NOON))
    log.consumer = replace(log.consumer, start="latest")
    log.run(start_action_counts, collection, event(NOON), event(make_timestamp(2)))
    assert read_stored_counts(collection) == to_multiset([(NOON, "click", 2)])


def test_drain_flushes_open_windows_once_and_prevents_restart(log, collection, metrics):
    log.add(event(NOON), event(make_timestamp(2)), event(make_timestamp(2), None))
    expected = to_multiset(
        [
            (NOON, "click", 1),
            (make_timestamp(2), "click", 1),
            (make_timestamp(2), None, 1),
        ]
    )
    for _ in range(2):
        drain_action_counts(log.consumer, collection, metrics)
        assert (
            read_stored_counts(collection)
            == to_multiset(metrics.read(), *COUNT_COLUMNS)
            == expected
        )
    with pytest.raises(RuntimeError, match="drained"):
        start_action_counts(log.consumer, collection)


def test_live_counts_include_open_windows_and_late_events_and_replay_idempotently(
    spark, log
):
    table = counts.live_count_table(spark, log.output)
    log.run(
        counts.start_live_counts, table, event(NOON, None), event(make_timestamp(90))
    )
    assert to_multiset(table.read(), *COUNT_COLUMNS) == to_multiset(
        [(NOON, None, 1), (make_timestamp(90), "click", 1)]
    )

    crash_once_after(table, "upsert")
    with pytest.raises(StreamingQueryException):
        log.run(counts.start_live_counts, table, event(NOON, None))
    log.run(counts.start_live_counts, table, event(NOON, None))
    assert to_multiset(table.read(), *COUNT_COLUMNS) == to_multiset(
        [(NOON, None, 3), (make_timestamp(90), "click", 1)]
    )


def test_sliding_window_counts_persist_across_restarts(spark, log):
    sink = Deliveries(spark, log.output)
    log.run(counts.start_sliding_rates, sink, *[event(NOON, "add_to_cart")] * 2)
    log.run(
        counts.start_sliding_rates,
        sink,
        event(NOON, "purchase"),
        event(make_timestamp(6)),
    )
    rates = to_multiset(
        sink.read(counts.RATE_SCHEMA),
        "window_start",
        "event_count",
        "purchases_per_add",
    )
    assert rates == to_multiset(
        [(make_timestamp(minute), 3, 0.5) for minute in range(-4, 1)]
    )


def test_counter_page_is_overwritten_and_counters_persist_across_restarts(spark, log):
    page = CounterPage(spark, log.output)
    log.run(
        counts.start_topic_counters,
        page,
        make_message(None),
        make_message(b"", "cart_viewed"),
    )
    log.run(
        counts.start_topic_counters,
        page,
        event(NOON),
        make_message(b"", "unsubscribed"),
    )
    assert Path(log.output).read_text() == (
        "# HELP events_total Shop events counted per topic\n"
        "# TYPE events_total counter\n"
        'events_total{topic="cart_viewed"} 1.0\n'
        'events_total{topic="page_loaded"} 2.0\n'
    )


@pytest.fixture
def system(spark, tmp_path) -> System:
    actions_path = f"{write_tables(tmp_path, shopper_actions=[make_action(1, 1)])}/shopper_actions.parquet"
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    outputs = Outputs(spark, f"{tmp_path}/out")
    return System(
        spark, actions_path, topics, outputs, f"{tmp_path}/progress", every_seconds=0
    )


@pytest.mark.parametrize("part", ["publisher", "consumer"])
def test_query_failure_stops_other_queries_and_propagates(spark, system, part):
    if part == "publisher":
        crash_once_after(system.topics, "publish")
    else:
        crash_once_after(system.outputs.event_log, "append")
    with pytest.raises(StreamingQueryException, match="crash before the commit"):
        system.run(live=True)
    assert not spark.streams.active


def test_running_pipeline_processes_new_actions(system, tmp_path):
    with system.started() as queries:
        for expected_count in (1, 2):
            for query in queries:
                query.processAllAvailable()
            assert system.outputs.event_log.entries().count() == expected_count
            if expected_count == 1:
                write_tables(tmp_path, shopper_actions=[make_action(2, 1)])


def test_exporter_deduplicates_windows_and_persists_totals_across_restarts(
    spark, tmp_path
):
    feed = MetricFeed(spark, f"{tmp_path}/feed")
    page = ActionPage(spark, f"{tmp_path}/page.prom")

    def append_and_export(batch_id: int, *window_counts: tuple):
        rows = [
            (make_timestamp(minute), make_timestamp(minute + 1), action_type, count)
            for minute, action_type, count in window_counts
        ]
        feed.append(spark.createDataFrame(rows, COUNT_SCHEMA), batch_id)
        await_queries(start_exporter(feed, page, f"{tmp_path}/progress"))

    special_chars_label = 'a"\\\r\n} 1.0'
    append_and_export(0, (5, None, 1), (5, special_chars_label, 2))
    append_and_export(1, (5, None, 1), (5, "", 10), (3, "", 100))
    assert to_multiset(page.read()) == to_multiset(
        [
            ("", 111, make_timestamp(6), 11),
            (special_chars_label, 2, make_timestamp(6), 2),
        ]
    )
    assert (
        Path(page.path)
        .read_text()
        .startswith(
            "# HELP action_events_total Shop events in closed minutes per action\n"
            "# TYPE action_events_total counter\n"
            'action_events_total{action=""} 111.0\n'
        )
    )
