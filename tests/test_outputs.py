"""Test that output writes are atomic and idempotent."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartwake.functions.exposition import EXPOSITION_HEADER
from cartwake.model import DOCUMENT_SCHEMA
from cartwake.operators.documents import compact_documents
from cartwake.plans import consuming, metrics, publishing, quality, repair
from cartwake.sinks import deliveries
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.keyed import KeyedTable
from cartwake.sinks.topics import FolderTopics
from cartwake.storage import (
    HadoopFileSystem,
    materialize,
    scratch_space,
    allocate_work_dir,
)
from tests import awkward
from tests.rows import (
    NOON,
    make_action,
    make_timestamp,
    to_multiset,
    event,
    make_message,
    make_table_df,
    write_tables,
)


@pytest.fixture
def data(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")


def fail_unless(df, condition):
    return df.filter(F.assert_true(condition, "task lost").isNull())


def test_publish_is_atomic_and_idempotent(spark, work):
    topics = FolderTopics(spark, work)
    rows = [make_message(b"", offset=offset) for offset in range(8)]
    messages = materialize(make_table_df(spark, "topic_messages", rows))
    with pytest.raises(Exception, match="task lost"):
        topics.publish(fail_unless(messages, F.col("msg_offset") < 7), "first")
    assert not list(Path(work).iterdir())

    for _ in range(2):
        topics.publish(messages, "first")
        assert to_multiset(topics.read()) == to_multiset(messages)


def test_arbitrary_topic_names_round_trip(spark, work):
    names = ["", "..", "a/b=c", "007", "_hidden", "x" * 500, "é\n"]
    topics = FolderTopics(spark, work)
    topics.publish(
        make_table_df(
            spark, "topic_messages", [make_message(b"", name) for name in names]
        )
    )
    assert to_multiset(topics.read(), "topic") == to_multiset(
        [(name,) for name in names]
    )


def test_keyed_table_retains_latest_rows_across_snapshots_and_failures(spark, work):
    schema, expected = "key string, value int", {}
    keyed_table = KeyedTable(spark, work, schema, ["key"], snapshot_every=2)
    for version, key in enumerate(["old", None, "a", None, "a", "b"]):
        keyed_table.upsert(
            spark.sql("SELECT string(?) AS key, ? AS value", [key, version]), version
        )
        expected[key] = version
    with pytest.raises(Exception, match="task lost"):
        keyed_table.upsert(
            fail_unless(keyed_table.read(), F.col("value") < 5),
            keyed_table.next_version(),
        )

    assert to_multiset(keyed_table.read()) == to_multiset(list(expected.items()))
    assert Deliveries(spark, f"{work}/changes").names() == ["2", "3", "4", "5"]


def test_keyed_table_shuffles_only_when_merging_versions(spark, work, capsys):
    schema = "key string, value int"
    initial_rows = [("a", 1), (None, 2), ("", None)]
    keyed_table = KeyedTable(spark, work, schema, ["key"])
    keyed_table.upsert(spark.createDataFrame(initial_rows, schema), 0)
    initial_df = keyed_table.read()
    initial_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    keyed_table.upsert(spark.createDataFrame([(None, 3)], schema), 1)
    assert (
        to_multiset(initial_df) == to_multiset(initial_rows)
        and initial_df.schema == keyed_table.read().schema
    )
    assert to_multiset(keyed_table.read()) == to_multiset(
        [("a", 1), (None, 3), ("", None)]
    )


def test_cleanup_preserves_deliveries_from_previous_runs(spark, work):
    Deliveries(spark, work).append(spark.range(1), 0)
    restarted_store = Deliveries(spark, work)
    restarted_store.append(spark.range(1), 1)
    restarted_store.retire_before(2)
    assert restarted_store.names() == ["0"]


def test_daily_compaction_merges_completed_days_and_keeps_replays_idempotent(
    spark, work, monkeypatch
):
    store = Deliveries(spark, work, merge_daily=True)
    for batch_id, day in enumerate([1, 1, 1, 2, 2]):
        monkeypatch.setattr(deliveries, "today", partial(date, 2025, 6, day))
        store.append(spark.range(batch_id, batch_id + 1), batch_id)
    merged_dir = "delivery=merged-2025-06-01-from-0"
    assert {path.name for path in Path(work).iterdir()} == {
        "delivery=3",
        "delivery=4",
        merged_dir,
    }
    assert len(list(Path(work, merged_dir).glob("*.parquet"))) == 1

    restarted_store = Deliveries(spark, work)
    restarted_store.append(spark.range(1, 2), 1)
    assert to_multiset(restarted_store.read("id bigint"), "id") == to_multiset(
        spark.range(5)
    )


def test_interrupted_compaction_is_retryable_without_data_loss_or_duplicates(
    spark, work, monkeypatch
):
    def raise_storage_error(*_):
        raise ConnectionError("storage is down")

    store = Deliveries(spark, work)
    for batch_id in range(3):
        store.append(spark.range(batch_id, batch_id + 1), batch_id)
    delivery_dates = {
        "0": date(2025, 6, 1),
        "1": date(2025, 6, 1),
        "2": date(2025, 6, 2),
    }
    for failure_point, expected_count in (
        ((HadoopFileSystem, "move"), 3),
        ((Deliveries, "_remove_own"), 2),
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(*failure_point, raise_storage_error)
            store.merge_finished_days("id bigint", delivery_dates.get)
        assert len(store.names()) == expected_count
        assert to_multiset(
            Deliveries(spark, work).read("id bigint"), "id"
        ) == to_multiset(spark.range(3))


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert outer_df.count() == 3


def test_cluster_work_dir_requires_shared_storage():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        allocate_work_dir(cluster_session, "table")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert allocate_work_dir(cluster_session, "table").startswith("hdfs:///shared/")


def make_scrape(scrape_id: int) -> dict:
    return {"scrape_id": scrape_id, "exporter": "a:1", "scraped_at": NOON}


@pytest.mark.parametrize(
    ("job", "name", "old", "new"),
    [
        (
            quality.validate_and_quarantine_messages,
            "topic_messages",
            make_message(b""),
            event(NOON),
        ),
        (publishing.normalize_payloads, "topic_messages", event(NOON), event(NOON)),
        (
            publishing.publish_shopper_events,
            "shopper_actions",
            make_action(1, 1),
            make_action(1, 2),
        ),
        (
            metrics.ingest_metric_scrapes,
            "metric_scrapes",
            make_scrape(1),
            make_scrape(2),
        ),
    ],
)
def test_rerun_appends_new_input_without_duplicates(
    spark, data, work, job, name, old, new
):
    assert job(spark, write_tables(data, **{name: [old]}), work).count() == 1
    result_df = job(spark, write_tables(data, **{name: [new]}), work)
    assert result_df.count() == result_df.distinct().count() == 2


def test_duplicate_action_in_new_file_is_published_and_rerun_is_noop(spark, data, work):
    row = make_action(1, 1)
    publishing.publish_shopper_events(
        spark, write_tables(data, shopper_actions=[row]), work
    )
    data_dir = write_tables(data, shopper_actions=[row])
    for _ in range(2):
        assert publishing.publish_shopper_events(spark, data_dir, work).count() == 2


def test_accepted_events_are_typed_and_quarantined_messages_keep_raw_bytes(
    spark, data, work
):
    # The corrupt payload is synthetic.
    data_dir = write_tables(data, topic_messages=[event(NOON), make_message(b"\xff{")])
    quality.validate_and_quarantine_messages(spark, data_dir, work)
    accepted_df = spark.read.parquet(f"{work}/*/destination=accepted")
    quarantine_df = spark.read.parquet(f"{work}/*/destination=quarantine")
    assert to_multiset(accepted_df, "shopping_timestamp", "action_type") == to_multiset(
        [(NOON, "click")]
    )
    assert to_multiset(quarantine_df, "msg_value", "verdict") == to_multiset(
        [(b"\xff{", "bad_encoding")]
    )


def test_resumed_consumer_group_reads_each_message_once(spark, data, work):
    def append_and_consume(*offsets: int):
        data_dir = write_tables(
            data, topic_messages=[make_message(b"", offset=n) for n in offsets]
        )
        return to_multiset(
            consuming.resume_from_committed_offsets(spark, data_dir, work), "msg_offset"
        )

    position = {"topic": "page_loaded", "msg_partition": 0, "next_offset": 5}
    commit = {
        "commit_id": 1,
        "group_name": "event_log",
        "committed_at": NOON,
        **position,
    }
    write_tables(data, offset_commits=[commit])
    assert append_and_consume(4, 6, 6) == to_multiset([(6,)])
    assert not append_and_consume()
    assert append_and_consume(7) == to_multiset([(7,)])


def test_writes_one_metrics_page_per_exporter_with_escaped_labels(spark, data, work):
    request = {"started_at": NOON, "received_at": NOON, "http_method": "GET"}
    requests = [
        {
            **request,
            "request_id": n,
            "exporter": exporter,
            "url_path": f"/process_event/{topic}",
        }
        for n, (exporter, topic) in enumerate([("a", "x"), ("b", "x"), ("b", '"\\\n')])
    ]
    metrics.exporter_request_counters(
        spark, write_tables(data, exporter_requests=requests), work
    )
    (page,) = Path(work).glob("*/exporter=b/part-*")
    assert page.read_text().splitlines()[1:] == [
        "# TYPE events_total counter",
        r'events_total{topic="\"\\\n"} 1.0',
        'events_total{topic="x"} 1.0',
    ]


def test_writes_header_only_page_for_exporter_with_no_events_since_restart(
    spark, data, work
):
    request = {"exporter": "a", "received_at": NOON, "http_method": "GET"}
    requests = [
        {
            **request,
            "request_id": 1,
            "started_at": make_timestamp(-9),
            "url_path": "/process_event/x",
        },
        {**request, "request_id": 2, "started_at": NOON, "url_path": "/metrics"},
    ]
    metrics.exporter_request_counters(
        spark, write_tables(data, exporter_requests=requests), work
    )
    (page,) = Path(work).glob("*/exporter=a/part-*")
    assert page.read_text().splitlines() == list(EXPOSITION_HEADER)


def test_document_compaction_is_idempotent(spark, data, work):
    compacted_df = repair.compact_count_documents(
        spark, write_tables(data, **awkward.generate_tables()), work
    )
    recompacted_df = compact_documents(Deliveries(spark, work).read(DOCUMENT_SCHEMA))
    assert to_multiset(recompacted_df, "doc_id", "copies") == to_multiset(
        compacted_df.select("doc_id", F.lit(1))
    )


def test_backfill_merge_is_idempotent(spark, data, work):
    data_dir = write_tables(data, **awkward.generate_tables())
    key_cols = ("window_start", "action_type")
    initial_counts = to_multiset(
        repair.backfill_counts_merge(spark, data_dir, work), *key_cols, "event_count"
    )
    rerun_df = repair.backfill_counts_merge(spark, data_dir, work)
    assert (
        to_multiset(rerun_df, *key_cols, "event_count")
        == to_multiset(rerun_df, *key_cols, "previous_count")
        == initial_counts
    )
