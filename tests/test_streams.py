"""Test state handling across batches, restarts and crashes for streaming jobs not covered elsewhere."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartwake.sinks.deliveries import Deliveries
from cartwake.streaming import shoppers
from cartwake.streaming.archive import (
    EVENT_SCHEMA,
    Archive,
    start_archive,
    start_distinct_events,
)
from cartwake.streaming.event_log import EventLog, start_event_log
from cartwake.streaming.follow_ups import ABANDONED_CARTS, SEARCH_CLICK_THROUGH
from tests.rows import (
    NOON,
    make_timestamp,
    to_multiset,
    crash_once_after,
    event,
    item,
    make_message,
    make_payload,
)


@pytest.fixture
def sink(spark, log):
    return Deliveries(spark, log.output)


def by(visitor: str, topic: str, time, **fields) -> dict:
    return event(time, topic=topic, visitor=visitor, **fields)


def test_event_log_quarantines_malformed_payloads_and_logs_each_message_once(
    spark, log
):
    event_log = EventLog(spark, log.output)
    # The malformed payload is synthetic test data.
    log.run(
        start_event_log,
        event_log,
        make_message(b"\xff?", offset=7),
        event(NOON, value=None),
    )
    log.run(start_event_log, event_log, make_message(None, offset=8))

    text = "".join(
        path.read_text() for path in Path(log.output, "text").glob("*/part-*")
    )
    assert text == (
        "\n--- Event from topic: page_loaded ---\n"
        "Shopping_Timestamp    : 2025-06-01T12:00:00Z\n"
        "Action_Type  : click\n"
        "Target       : button\n"
        "Value        : None\n"
        "URL          : /\n"
    )
    assert to_multiset(event_log.set_aside(), "msg_offset", "msg_value") == to_multiset(
        [(7, b"\xff?"), (8, None)]
    )


def test_archive_stores_each_message_once_despite_late_arrivals_and_duplicates(
    spark, log
):
    archive = Archive(spark, log.output)
    first = event(NOON)
    missing_timestamp = event(None)
    late = event(make_timestamp(-60 * 24 * 400))
    resent = {**first, "msg_offset": -1}
    log.run(start_archive, archive, first, first, missing_timestamp)
    crash_once_after(archive, "append")
    with pytest.raises(StreamingQueryException):
        log.run(start_archive, archive, first, missing_timestamp, resent, late)
    log.run(start_archive, archive, late)

    offsets = [(row["msg_offset"],) for row in (first, missing_timestamp, resent, late)]
    assert to_multiset(archive.read(), "msg_offset") == to_multiset(offsets)
    assert Path(log.output, "event_date=2025-06-01", "topic=page_loaded").is_dir()


def test_resent_events_are_deduplicated_across_batches_restarts_and_replays(log, sink):
    log.run(
        start_distinct_events, sink, event(NOON), event(NOON), event(NOON, visitor="a")
    )
    crash_once_after(sink, "append")
    with pytest.raises(StreamingQueryException):
        log.run(start_distinct_events, sink, event(NOON), event(make_timestamp(-90)))
    log.run(
        start_distinct_events,
        sink,
        event(make_timestamp(-90)),
        event(NOON, visitor="a"),
    )
    events = to_multiset(sink.read(EVENT_SCHEMA), "visitor", "shopping_timestamp")
    assert events == to_multiset(
        [(None, NOON), ("a", NOON), (None, make_timestamp(-90))]
    )


def test_new_events_are_not_dropped_as_late_regardless_of_event_or_arrival_time(
    log, sink
):
    times = [
        datetime.fromtimestamp(0, UTC),
        NOON.replace(year=2999),
        NOON,
        NOON.replace(year=1950),
    ]
    log.run(start_distinct_events, sink, *map(event, times[:2]))
    log.run(start_distinct_events, sink, *map(event, times[:3]))
    log.run(
        start_distinct_events,
        sink,
        make_message(make_payload(times[3]), arrival=times[0]),
    )
    assert to_multiset(sink.read(EVENT_SCHEMA), "shopping_timestamp") == to_multiset(
        [(time,) for time in times]
    )


def test_deduplication_state_stores_only_digests_and_expires_after_ttl(
    spark, log, sink
):
    start_query = partial(start_distinct_events, remember_seconds=0)
    for minute in (0, 1, 2, 0):
        log.run(start_query, sink, event(make_timestamp(minute), value="long " * 1000))
    assert sink.read(EVENT_SCHEMA).count() == 4
    (state_row,) = (
        spark.read.format("statestore").load(log.consumer.checkpoint).collect()
    )
    assert [len(key_field) for key_field in state_row.key] == [32]


def test_visit_survives_restart_and_splits_only_on_gaps_over_30_minutes(log, sink):
    log.run(shoppers.start_visits, sink, by("a", "added_to_cart", NOON))
    later_events = by("a", "checking_out", make_timestamp(30)), by(
        "a", "page_loaded", make_timestamp(60, micros=1)
    )
    log.run(shoppers.start_visits, sink, *later_events, event(make_timestamp(61)))
    visits_df = sink.read(shoppers.VISIT_SCHEMA).drop("delivery")
    assert to_multiset(visits_df) == to_multiset(
        [("a", NOON, make_timestamp(30), 2, 1, True)]
    )


def test_pending_cart_adds_survive_restarts_and_each_alert_is_emitted_once(
    spark, log, sink
):
    cart_adds = [
        by(visitor, "added_to_cart", NOON)
        for visitor in ("in time", "too late", "too early")
    ]
    log.run(
        ABANDONED_CARTS.start,
        sink,
        *cart_adds,
        by("too early", "checking_out", make_timestamp(micros=-1)),
    )
    checkouts = by("in time", "checking_out", make_timestamp(30)), by(
        "too late", "checking_out", make_timestamp(30, 0, 1)
    )
    log.run(
        ABANDONED_CARTS.start, sink, *cart_adds, *checkouts, event(make_timestamp(31))
    )
    assert sink.read(ABANDONED_CARTS.schema).isEmpty()

    crash_once_after(sink, "append")
    with pytest.raises(StreamingQueryException):
        log.run(ABANDONED_CARTS.start, sink, event(make_timestamp(99)))
    log.run(ABANDONED_CARTS.start, sink, *cart_adds)
    alerts = to_multiset(sink.read(ABANDONED_CARTS.schema), "visitor", "due_at")
    assert alerts == to_multiset(
        [("too late", make_timestamp(30)), ("too early", make_timestamp(30))]
    )


def test_small_batch_does_not_rewrite_pending_state_and_finalized_events_are_evicted(
    log, sink
):
    def process_and_list_state_files(*messages: dict) -> set[Path]:
        log.add(*messages)
        query.processAllAvailable()
        return set(Path(log.consumer.checkpoint, "waiting").rglob("*.parquet"))

    query = ABANDONED_CARTS.start(replace(log.consumer, live=True), sink)
    try:
        files_before = process_and_list_state_files(
            *(by(f"visitor {n}", "added_to_cart", NOON) for n in range(50))
        )
        files_after = process_and_list_state_files(
            by("one more", "added_to_cart", make_timestamp(1))
        )
        assert files_before < files_after
        assert (
            sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
            == 1
        )
        process_and_list_state_files(event(make_timestamp(40)))
        assert not process_and_list_state_files(event(make_timestamp(41)))
    finally:
        query.stop()
    assert sink.read(ABANDONED_CARTS.schema).count() == 51


def test_search_click_through_counts_clicks_across_restart(log, sink):
    make_click = partial(by, "a", "product_clicked")
    searches = by("a", "product_searched", NOON), by("b", "product_searched", NOON)
    log.run(
        SEARCH_CLICK_THROUGH.start,
        sink,
        *searches,
        make_click(NOON),
        make_click(make_timestamp(2)),
    )
    log.run(
        SEARCH_CLICK_THROUGH.start,
        sink,
        make_click(make_timestamp(5)),
        make_click(make_timestamp(5, micros=1)),
        event(make_timestamp(7)),
    )
    actual = to_multiset(
        sink.read(SEARCH_CLICK_THROUGH.schema),
        "visitor",
        "click_count",
        "first_click_at",
    )
    assert actual == to_multiset([("a", 2, make_timestamp(2)), ("b", 0, None)])


def test_hourly_ranking_is_emitted_once_when_an_event_on_any_topic_closes_the_window(
    log, sink
):
    def make_cart_adds(products):
        return [
            by("a", "added_to_cart", NOON, url=item(product)) for product in products
        ]

    start_query = partial(shoppers.start_trending_products, limit=2)
    log.run(start_query, sink, *make_cart_adds("zyx"))
    log.run(start_query, sink, *make_cart_adds("z"), event(make_timestamp(61)))
    ranking_df = sink.read(shoppers.RANKING_SCHEMA).drop("delivery")
    assert to_multiset(ranking_df) == to_multiset(
        [(NOON, 1, "z", 2), (NOON, 2, "x", 1)]
    )


def test_out_of_order_event_does_not_overwrite_newer_availability(spark, log):
    def make_availability_event(product, minute, action_type="product_unavailable"):
        return event(
            make_timestamp(minute),
            action_type,
            "product_availability",
            url=item(product),
        )

    table = shoppers.availability_table(spark, log.output)
    log.run(
        shoppers.start_availability,
        table,
        make_availability_event("x", 9, "click"),
        make_availability_event("y", 9, "click"),
    )
    log.run(
        shoppers.start_availability,
        table,
        make_availability_event("x", 1),
        make_availability_event("y", 9),
    )
    assert to_multiset(table.read()) == to_multiset(
        [
            ("x", True, make_timestamp(9), make_timestamp(1)),
            ("y", False, make_timestamp(9), make_timestamp(9)),
        ]
    )
