"""Test the skew-handling operators against brute-force reference results."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from cartwake.model import POSITION_COLUMNS
from cartwake.operators import sequences
from cartwake.operators.positions import (
    deduplicate_messages,
    find_offset_runs,
    build_offset_bitmaps,
)
from cartwake.operators.ranking import compute_exact_median
from cartwake.operators.sequences import Sequences
from cartwake.operators.visitors import aggregate_forward_window
from cartwake.session import temporary_settings
from cartwake.storage import BROADCAST_ROWS_SETTING
from tests.rows import to_multiset, make_message, make_table_df


@pytest.mark.parametrize("slice_rows", [3, 40, 100_000])
def test_scan_results_are_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(2)
    groups = {
        key: [rng.choice([None, None, None, rng.randrange(99)]) for _ in range(size)]
        for key, size in {"hot": 300, "small": 5, "single": 1}.items()
    }
    rows, expected = [], []
    for key, values in groups.items():
        for position, value in enumerate(values):
            before, after, non_null_values = (
                [number for number in part if number is not None]
                for part in (values[:position], values[position + 1 :], values)
            )
            neighbors = next(reversed(before), None), next(iter(after), None)
            minimums = min(after, default=None), min(non_null_values, default=None)
            aggregates = *neighbors, sum(before), position, *minimums
            rows += [(key, position, value)] * rng.choice([1, 1, 3])
            expected.append((key, position, value, *aggregates))

    input_df = spark.createDataFrame(rows, "key string, place int, value int")
    with temporary_settings(spark, {sequences.SLICE_ROWS_SETTING: str(slice_rows)}):
        result_df = Sequences.of_distinct(input_df, "key", ["place"]).scan(
            previous=sequences.last_before("value"),
            following=sequences.first_after("value"),
            total=sequences.sum_before("value"),
            position=sequences.count_before(),
            least_to_come=sequences.min_after("value"),
            least=sequences.min_over_group("value"),
        )
    assert to_multiset(result_df) == to_multiset(expected)


def test_hot_key_is_sliced_evenly_despite_ties_in_first_sort_column(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS key", "0 AS step", "id"
    )
    with temporary_settings(spark, {sequences.SLICE_ROWS_SETTING: "3000"}):
        sliced = Sequences.of_distinct(skewed_df, "key", ["step", "id"])
    (largest_slice_size,) = (
        sliced.rows.groupBy(*sliced.parts).count().agg(F.max("count")).first()
    )
    assert largest_slice_size < 2 * 3000


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_copy_of_each_message(spark, broadcast_rows):
    copy_count_combinations = itertools.product(range(5), repeat=3)
    rows = [
        make_message(b"same", partition=partition, offset=offset)
        for partition, copy_counts in enumerate(copy_count_combinations)
        for offset, count in zip((0, 63, 64), copy_counts)
        for _ in range(count)
    ]
    with temporary_settings(spark, {BROADCAST_ROWS_SETTING: str(broadcast_rows)}):
        deduplicated_df = deduplicate_messages(
            make_table_df(spark, "topic_messages", rows)
        )
    assert to_multiset(deduplicated_df, *POSITION_COLUMNS) == to_multiset(
        list({tuple(map(row.get, POSITION_COLUMNS)) for row in rows})
    )


def test_bitmap_runs_cover_exactly_the_input_offsets(spark):
    offsets = {
        -1,
        *range(60, 200),
        *random.Random(3).sample(range(2**40, 2**40 + 500), 300),
    }
    messages_df = make_table_df(
        spark, "topic_messages", [make_message(b"", offset=n) for n in offsets] * 2
    )
    offsets_df = find_offset_runs(build_offset_bitmaps(messages_df)).select(
        F.explode(F.sequence("first", "last"))
    )
    assert to_multiset(offsets_df) == to_multiset([(offset,) for offset in offsets])


def test_median_is_exact(spark):
    rng = random.Random(4)
    groups = {
        size: rng.choices([0, 7, -7, -(10**9), *range(10**9, 10**9 + 4)], k=size)
        for size in range(1, 60)
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    value_counts_df = (
        spark.createDataFrame(rows, "key int, value bigint")
        .groupBy("key", "value")
        .count()
    )
    medians = dict(
        compute_exact_median(value_counts_df, "key", "value", "count").collect()
    )
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_forward_window_aggregation_matches_brute_force(spark):
    rng, window_size = random.Random(5), 10
    rows = [
        (visitor_id, rng.randrange(-99, 99), rng.randrange(2))
        for visitor_id in "ab" * 50
    ]
    marked_events = [
        (visitor_id, timestamp) for visitor_id, timestamp, marks in rows if marks
    ]
    expected = set()
    for visitor, window_start, _ in rows:
        window_timestamps = [
            timestamp
            for visitor_id, timestamp in marked_events
            if visitor_id == visitor and 0 <= timestamp - window_start < window_size
        ]
        expected.add(
            (
                visitor,
                window_start,
                len(window_timestamps),
                min(window_timestamps, default=None),
            )
        )
    result_df = aggregate_forward_window(
        spark.createDataFrame(rows, "visitor string, at bigint, marks int"), window_size
    )
    assert to_multiset(result_df.drop("marks")) == to_multiset(list(expected))
