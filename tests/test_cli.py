"""End-to-end CLI tests, from argument parsing to written output."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from cartwake import cli
from cartwake.model import TOPICS
from cartwake.operators.sessions import SHOPPING_SCRIPT
from cartwake.streaming.system import Outputs
from tests import stand_ins
from tests.rows import (
    NOON,
    make_action,
    make_timestamp,
    to_multiset,
    event,
    item,
    make_message,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def actions(spark, tmp_path) -> str:
    """Write one scripted session with an action every ten seconds and return its CLI option."""
    rows = [
        make_action(
            1,
            step,
            topic,
            acted_at=make_timestamp(seconds=10 * step),
            action_type="click",
        )
        for step, topic in enumerate(SHOPPING_SCRIPT)
    ]
    write_tables(tmp_path, shopper_actions=rows)
    return "--actions @shopper_actions.parquet"


@pytest.fixture
def connectors(spark, monkeypatch):
    cloudpickle.register_pickle_by_value(stand_ins)
    spark.dataSource.register(stand_ins.FolderKafka)
    spark.dataSource.register(stand_ins.FolderMongo)
    connector_by_class = {
        "Broker": "FolderKafka",
        "BrokerTopics": "FolderKafka",
        "DocumentStore": "FolderMongo",
    }
    for class_name, connector in connector_by_class.items():
        monkeypatch.setattr(
            cli, class_name, partial(getattr(cli, class_name), connector=connector)
        )


def test_pipeline_publishes_counts_and_logs_session_exactly_once(
    spark, run, actions, tmp_path
):
    for _ in range(2):
        run(
            f"system {actions} --files @topics --checkpoint @progress --output @out --backlog"
        )
    outputs = Outputs(spark, f"{tmp_path}/out")
    window_counts = to_multiset(
        outputs.collection.read(), "time_window.start_time", "event_count"
    )
    assert window_counts == to_multiset([(NOON, 6), (make_timestamp(1), 6)])
    assert dict(outputs.counters.read().drop("line").collect()) == Counter(
        SHOPPING_SCRIPT
    )
    assert outputs.event_log.entries().count() == 23


def test_events_flow_through_kafka_to_mongodb(
    run, actions, connectors, tmp_path, monkeypatch
):
    monkeypatch.setenv(cli.MONGODB_URI_ENV_VAR, f"{tmp_path}/store")
    run(f"publish {actions} --broker @broker --kafka security.protocol=SSL")
    # The fake source yields one micro-batch per run, and a window is emitted one batch after its events.
    for _ in range(2):
        run(
            "count --broker @broker --store shop.counts --checkpoint @progress --backlog"
        )
        run("probe --broker @broker --kafka security.protocol=SSL")

    producer_options = {
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.retry.backoff.ms": "1000",
        "kafka.max.block.ms": "120000",
        "kafka.request.timeout.ms": "30000",
        "kafka.security.protocol": "SSL",
    }
    consumer_options = {"subscribe": ",".join(TOPICS), "startingoffsets": "latest"}
    mongo_options = {
        "database": "shop",
        "collection": "counts",
        "operationtype": "replace",
    }
    assert (
        producer_options.items()
        <= stand_ins.read_recorded_options(tmp_path / "broker", "writer").items()
    )
    assert (
        consumer_options.items()
        <= stand_ins.read_recorded_options(tmp_path / "broker", "reader").items()
    )
    assert (
        mongo_options.items()
        <= stand_ins.read_recorded_options(tmp_path / "store", "writer").items()
    )
    documents = stand_ins.read_written_rows(tmp_path / "store")
    assert [(len(doc["_id"]), doc["event_count"]) for doc in documents] == [
        (24, 6),
        (24, 6),
    ]


def test_pipeline_restart_sends_no_duplicates(
    run, actions, connectors, tmp_path, monkeypatch
):
    monkeypatch.setenv(cli.MONGODB_URI_ENV_VAR, f"{tmp_path}/store")
    sink_args = "--output @out --store shop.counts --shape spark --metrics @feed"
    for _ in range(2):
        run(
            f"system {actions} --broker @broker --checkpoint @progress {sink_args} --backlog"
        )
        write_tables(
            tmp_path, shopper_actions=[make_action(2, 1, acted_at=make_timestamp(3))]
        )
    run(
        "export --metrics @feed --checkpoint @exporter --output @actions.prom --backlog"
    )

    assert len(stand_ins.read_written_rows(tmp_path / "broker")) == 24
    documents = stand_ins.read_written_rows(tmp_path / "store")
    assert [(list(doc["window"]), doc["count"]) for doc in documents] == [
        (["start", "end"], 6)
    ] * 2
    assert (
        'action_events_total{action="click"} 12.0'
        in (tmp_path / "actions.prom").read_text()
    )


def test_probe_sends_raw_messages_and_raises_on_send_failure(run, connectors, tmp_path):
    run("probe --broker @broker")
    expected_message = {"topic": "Test_message", "key": None, "value": b"Hello World!"}
    assert stand_ins.read_written_rows(tmp_path / "broker") == [expected_message] * 50
    with pytest.raises(Exception, match="the broker refused the send"):
        run("probe --broker @broker --topic refused")


def test_streaming_publisher_sends_each_file_once_per_checkpoint(
    spark, run, actions, tmp_path
):
    def publish_and_count(checkpoint: str) -> int:
        run(f"publish {actions} --files @topics --checkpoint @{checkpoint} --backlog")
        return spark.read.parquet(f"{tmp_path}/topics").count()

    assert publish_and_count("one") == 23
    write_tables(tmp_path, shopper_actions=[make_action(2, 1)])
    assert publish_and_count("one") == 24
    assert publish_and_count("another") == 48


def test_log_prints_entries_and_fails_on_malformed_payload_in_strict_mode(
    run, log, capsys
):
    command = f"log --files {log.path} --checkpoint @progress --output @out --backlog --strict"
    log.add(*(event(NOON) for _ in range(23)))
    run(command)
    stdout = capsys.readouterr().out
    assert stdout.count("--- Event from topic: page_loaded ---") == 20
    assert "and 3 more in" in stdout
    log.add(make_message(b""))
    with pytest.raises(StreamingQueryException, match="unreadable payload"):
        run(command)


@pytest.mark.parametrize(
    "job", ["deduplicate", *(f"stream {name}" for name in cli.STREAMS)]
)
def test_each_streaming_job_starts_and_writes_its_output(spark, run, log, job):
    log.add(*(event(NOON, "click", topic, "a", url=item("x")) for topic in TOPICS))
    log.add(
        event(NOON, topic="added_to_cart", visitor="who never buys"),
        event(make_timestamp(99)),
    )
    run(
        f"{job} --files {log.path} --checkpoint @progress --output {log.output} --backlog"
    )
    reader = spark.read.option("recursiveFileLookup", True)
    assert reader.load(
        log.output, "text" if Path(log.output).is_file() else "parquet"
    ).count()


def test_batch_job_accepts_parameters_as_cli_options(spark, run, tmp_path):
    write_tables(tmp_path, shopper_actions=[make_action(1, 1)])
    run(
        "run publish_shopper_events --data @ --send-time 2030-01-02T03:04 --output @out"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().time_text
        == "2030-01-02T03:04:00Z"
    )


@pytest.mark.parametrize(
    "line",
    [
        "count --files @log --checkpoint @progress",
        "count --files @log --checkpoint @progress --store shop.counts",
        "probe --files @log --broker @broker",
        "probe --broker @broker --kafka acks",
        "run no_such_job --data @",
    ],
)
def test_rejects_incomplete_or_conflicting_arguments(run, line, monkeypatch):
    monkeypatch.delenv(cli.MONGODB_URI_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        run(line)
