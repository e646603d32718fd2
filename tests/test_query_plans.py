"""Test physical plan properties that results and timings on small tables would not reveal."""

import re

import pytest

from cartwake.operators.offsets import build_replay_messages
from cartwake.operators.scrapes import downsample
from cartwake.plans.catalogue import JOBS
from cartwake.sources.tables import read_messages, read_table
from cartwake.streaming.archive import to_archive_schema, deduplicate_for_write


@pytest.fixture
def plan_of(spark, stored_tables, capsys):
    def explain(job_name: str) -> str:
        JOBS[job_name](spark, str(stored_tables / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan: str) -> list[str]:
    """Return the operator names in a physical plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_windowed_counts_push_down_filters_parse_once_and_aggregate_before_shuffle(
    plan_of,
):
    plan = plan_of("windowed_action_counts")
    assert "ReadSchema: struct<topic:string,msg_value:binary>" in plan
    assert "PushedFilters: [In(topic" in plan
    assert plan.count("from_json(StructField") == 1
    assert get_operator_names(plan).count("Exchange") == 1
    assert get_operator_names(plan).index("HashAggregate") < get_operator_names(
        plan
    ).index("Exchange")


def test_decoding_uses_no_shuffle_or_python_udf(plan_of):
    allowed_operators = {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}
    assert set(get_operator_names(plan_of("decode_events"))) <= allowed_operators


@pytest.mark.parametrize(
    "name", ["topic_silences", "offset_gaps", "approx_distinct_visitors"]
)
def test_unused_payload_column_is_pruned(plan_of, name):
    assert "msg_value" not in plan_of(name)


def test_ranking_applies_window_group_limit_before_final_shuffle(plan_of):
    operators_top_down = get_operator_names(plan_of("top_search_terms"))[::-1]
    assert (
        operators_top_down[operators_top_down.index("Exchange") + 1]
        == "WindowGroupLimit"
    )


def count_shuffles_with_column(column: str, df, capsys) -> int:
    df.explain("formatted")
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", capsys.readouterr().out, re.MULTILINE
    )
    return sum(f" {column}#" in line for line in inputs)


def test_replay_shuffles_payloads_once(spark, stored_tables, at_scale, capsys):
    messages = read_messages(spark, stored_tables / "sf0.001")
    assert (
        count_shuffles_with_column("msg_value", build_replay_messages(messages), capsys)
        == 1
    )


def test_archive_shuffles_payloads_once(spark, stored_tables, at_scale, capsys):
    events = to_archive_schema(read_messages(spark, stored_tables / "sf0.001"))
    assert (
        count_shuffles_with_column(
            "value",
            deduplicate_for_write(events, events.filter("msg_offset < 9")),
            capsys,
        )
        == 1
    )


def test_downsampling_shuffles_scrapes_once_and_does_not_sort_samples(
    spark, stored_tables, capsys
):
    downsample(read_table(spark, stored_tables / "sf0.001", "metric_scrapes")).explain(
        "formatted"
    )
    operators = get_operator_names(capsys.readouterr().out)
    assert operators.count("Exchange") == 1
    assert not {"Exchange", "Sort"} & set(operators[operators.index("Generate") :])
