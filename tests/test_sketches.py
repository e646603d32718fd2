"""Test that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cartwake.operators import sketches
from cartwake.session import temporary_settings
from cartwake.sources.tables import read_messages
from tests import awkward, plain
from tests.rows import (
    make_timestamp,
    to_multiset,
    item,
    make_message,
    make_payload,
    collect_records,
    write_tables,
)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate visitors and pages beyond sketch capacity, with page counts near the threshold."""
    rng = random.Random(9)
    products = ["hot"] * 20_000 + ["over"] * 320 + ["under"] * 240 + list(range(39_440))
    return awkward.generate_tables()["topic_messages"] + [
        make_message(
            make_payload(
                make_timestamp(seconds=5 - rng.lognormvariate(0, 3)), url=item(product)
            ),
            rng.choice(["page_loaded", "product_clicked"]),
            rng.choice(["robot", str(rng.random()), str(rng.randrange(5000))]),
            arrival=make_timestamp(60 * rng.choice([0, 1, 12])),
        )
        for product in rng.sample(products, len(products))
    ]


@pytest.fixture(scope="module")
def messages(spark, rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sketches")
    for start in range(3):
        write_tables(data_dir, topic_messages=rows[start::3])
    return read_messages(spark, str(data_dir))


def test_distinct_visitor_estimates_are_within_five_percent_and_ignore_duplicates(
    rows, messages
):
    keys_by_group = defaultdict(list)
    for row in plain.events(rows):
        hour = row["msg_timestamp"].replace(minute=0, second=0, microsecond=0)
        for period in ("hour", hour), ("day", hour.replace(hour=0)), ("all", None):
            for topic in (row["topic"], None) if row["msg_key"] else ():
                keys_by_group[*period, topic].append(row["msg_key"])

    estimates = to_multiset(sketches.estimate_distinct_visitors(messages))
    assert Counter(row[:3] for row in estimates.elements()) == Counter(
        keys_by_group.keys()
    )
    for *group, row_count, estimate in estimates:
        visitor_keys = keys_by_group[tuple(group)]
        assert row_count == len(visitor_keys)
        assert estimate == pytest.approx(len(set(visitor_keys)), rel=0.05, abs=2)

    estimates_with_duplicates = sketches.estimate_distinct_visitors(
        messages.union(messages).repartition(5)
    )
    assert to_multiset(estimates_with_duplicates.drop("row_count")) == to_multiset(
        [(*row[:3], row[4]) for row in estimates]
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(rows, messages):
    delays_by_group = defaultdict(list)
    for event in plain.events(rows):
        arrival_time = event["msg_timestamp"]
        event_time = event["shopping_timestamp"]
        if event_time:
            delays_by_group[event["topic"], arrival_time.date()].append(
                (arrival_time - event_time) // timedelta.resolution
            )

    actual = collect_records(sketches.estimate_delay_quantiles(messages))
    assert len(actual) == len(delays_by_group)
    for row in actual:
        delays = delays_by_group[row["topic"], row["arrival_date"]]
        assert row["event_count"] == len(delays)
        assert (row["min_micros"], row["max_micros"]) == (min(delays), max(delays))
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_micros"]
            assert (
                sum(delay < estimate for delay in delays) / len(delays)
                <= percentile / 100 + 0.005
            )
            assert (
                sum(delay <= estimate for delay in delays) / len(delays)
                >= percentile / 100 - 0.005
            )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_frequent_pages_include_all_heavy_hitters_and_exclude_rare_pages(
    spark, rows, messages, adaptive
):
    counts = Counter(
        filter(None, (plain.page(event["url"]) for event in plain.events(rows)))
    )
    total = counts.total()
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        actual = sketches.estimate_frequent_pages(messages).collect()

    heavy_hitters = {page for page, count in counts.items() if count >= 0.005 * total}
    assert item("over") in heavy_hitters and heavy_hitters <= {
        row.page for row in actual
    }
    for page, estimate, total_events in actual:
        assert counts[page] >= 0.004 * total and total_events == total
        assert estimate == pytest.approx(counts[page], abs=0.001 * total)
