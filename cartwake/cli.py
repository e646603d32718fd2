"""Publish, count, audit and analyse a web shop's event stream on Spark."""

import inspect
import logging
import os
import uuid
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwake.model import TABLE_SCHEMAS
from cartwake.operators.codec import encode_actions, build_probe_messages
from cartwake.plans.catalogue import JOBS
from cartwake.session import build_session
from cartwake.sinks.collection import (
    DOCUMENT_SCHEMAS,
    CountSink,
    DocumentStore,
    FolderCollection,
)
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.metrics import ActionPage, CounterPage, MetricFeed
from cartwake.sinks.topics import BrokerTopics, FolderTopics, TopicSink
from cartwake.sources.messages import START_POSITIONS, Broker, FileLog
from cartwake.storage import scratch_space
from cartwake.streaming import archive, counts, follow_ups, shoppers
from cartwake.streaming.consumer import Consumer, await_queries
from cartwake.streaming.event_log import EventLog, start_event_log
from cartwake.streaming.exporter import start_exporter
from cartwake.streaming.progress import progress_logged
from cartwake.streaming.publisher import start_publisher
from cartwake.streaming.system import Outputs, System

# The connection string holds a password, so it comes from the environment and not an argument.
MONGODB_URI_ENV_VAR = "MONGODB_URI"

_batch_folder_sink = partial(Deliveries, merge_daily=True)

# The jobs of the `stream` command: how each one starts, and the kind of output that it writes.
STREAMS = {
    "counters": (counts.start_topic_counters, CounterPage),
    "live-counts": (counts.start_live_counts, counts.live_count_table),
    "sliding-rates": (counts.start_sliding_rates, _batch_folder_sink),
    "archive": (archive.start_archive, archive.Archive),
    "visits": (shoppers.start_visits, _batch_folder_sink),
    "trending": (shoppers.start_trending_products, _batch_folder_sink),
    "availability": (shoppers.start_availability, shoppers.availability_table),
    "abandoned-carts": (follow_ups.ABANDONED_CARTS.start, _batch_folder_sink),
    "click-through": (follow_ups.SEARCH_CLICK_THROUGH.start, _batch_folder_sink),
}


def publish(spark: SparkSession, options: Namespace) -> None:
    """Encode browser actions as JSON events and send each to its topic."""
    topics = _build_topic_sink(spark, options)
    path = options.actions
    send_time = options.send_time
    if options.checkpoint:
        await_queries(
            start_publisher(
                spark, path, topics, options.checkpoint, options.live, send_time
            )
        )
    else:
        topics.publish(encode_actions(_read_actions(spark, options), send_time))


def probe(spark: SparkSession, options: Namespace) -> None:
    """Send a few raw messages, to see whether publishing works."""
    messages = build_probe_messages(spark, options.topic, options.text, options.copies)
    _build_topic_sink(spark, options).publish(messages, f"probe-{uuid.uuid4().hex}")


def count(spark: SparkSession, options: Namespace) -> None:
    """Count events per minute and action, and append each closed window to the collection."""
    collection = _build_count_sink(spark, options, options.collection)
    metrics = _build_metrics_sink(spark, options)
    if options.drain:
        counts.drain_action_counts(_build_consumer(spark, options), collection, metrics)
    else:
        await_queries(
            counts.start_action_counts(
                _build_consumer(spark, options), collection, metrics
            )
        )


def log(spark: SparkSession, options: Namespace) -> None:
    """Write every event as a readable entry."""
    event_log = EventLog(spark, options.output, options.show)
    await_queries(
        start_event_log(_build_consumer(spark, options), event_log, options.strict)
    )


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Pass on each event once, however often it was sent."""
    consumer = _build_consumer(spark, options)
    sink = _batch_folder_sink(spark, options.output)
    await_queries(archive.start_distinct_events(consumer, sink, options.remember))


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run one of the other streaming jobs."""
    start, output = STREAMS[options.job]
    await_queries(start(_build_consumer(spark, options), output(spark, options.output)))


def export(spark: SparkSession, options: Namespace) -> None:
    """Follow the counting job's metric records, and show them per action on a metrics page."""
    feed = MetricFeed(spark, options.metrics)
    page = ActionPage(spark, options.output)
    await_queries(start_exporter(feed, page, options.checkpoint, options.live))


def system(spark: SparkSession, options: Namespace) -> None:
    """Run the publisher, window counts, topic counters and the log side by side."""
    collection = _build_count_sink(
        spark, options, options.collection or f"{options.output}/collection"
    )
    outputs = Outputs(
        spark, options.output, collection, _build_metrics_sink(spark, options)
    )
    topics = _build_topic_sink(spark, options)
    progress = options.checkpoint
    System(spark, options.actions, topics, outputs, progress, options.send_time).run(
        options.live
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made job over a folder of stored tables."""
    job = JOBS[options.job]
    settings = {
        setting.name: getattr(options, setting.name)
        for setting in _get_job_parameters(job)
    }
    with scratch_space(spark):
        result = job(spark, options.data, **settings)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=60)


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartwake").setLevel(logging.INFO)
    spark = build_session(options.master)
    with progress_logged(spark):
        options.command(spark, options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartwake", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(command=action)
        for add_group in groups:
            add_group(own)
        return own

    command(publish, _add_topics, _add_actions, partial(_add_progress, required=False))

    own = command(probe, _add_topics)
    own.add_argument("--topic", default="Test_message")
    own.add_argument("--text", default="Hello World!")
    own.add_argument("--copies", type=int, default=50)

    own = command(count, partial(_add_consumer, start="latest"), _add_count_sinks)
    own.add_argument(
        "--drain", action="store_true", help="flush open windows and end for good"
    )

    own = command(log, _add_consumer, _add_output)
    own.add_argument(
        "--show", type=int, default=20, help="entries to print of each batch"
    )
    own.add_argument(
        "--strict", action="store_true", help="fail on an unreadable payload"
    )

    own = command(deduplicate, _add_consumer, _add_output)
    own.add_argument(
        "--remember",
        type=int,
        default=archive.DEDUP_RETENTION_SECONDS,
        metavar="SECONDS",
    )

    command(stream, _add_consumer, _add_output).add_argument("job", choices=STREAMS)

    own = command(export, _add_progress, _add_output)
    own.add_argument(
        "--metrics", required=True, metavar="FOLDER", help="the records to follow"
    )

    count_sinks = partial(_add_count_sinks, required=False)
    command(system, _add_topics, _add_actions, _add_progress, _add_output, count_sinks)
    command(run, _add_jobs)
    return parser


def _add_topics(parser: ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--broker", metavar="HOST:PORT", help="the topics are on a Kafka cluster"
    )
    place.add_argument(
        "--files", metavar="PATH", help="the topics are in Parquet files"
    )
    parser.add_argument(
        "--kafka",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a setting of the Kafka client; may be repeated",
    )


def _add_actions(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--actions", required=True, metavar="PATH", help="browser actions"
    )
    parser.add_argument(
        "--send-time", type=_instant, help="for actions without a time (now)"
    )


def _add_progress(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--checkpoint",
        required=required,
        metavar="FOLDER",
        help="where the stream keeps its place",
    )
    parser.add_argument(
        "--backlog",
        dest="live",
        action="store_false",
        help="end when all that waits is done",
    )


def _add_consumer(parser: ArgumentParser, start: str = "earliest") -> None:
    _add_topics(parser)
    _add_progress(parser)
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default=start,
        help=f"on the first run ({start})",
    )
    parser.add_argument(
        "--delay", type=int, default=60, help="seconds of watermark delay (60)"
    )
    parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="time between batches"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most messages, or files, in a batch"
    )


def _add_count_sinks(parser: ArgumentParser, required: bool = True) -> None:
    target = parser.add_mutually_exclusive_group(required=required)
    target.add_argument(
        "--collection", metavar="FOLDER", help="keep the collection as Parquet"
    )
    target.add_argument(
        "--store",
        type=_document_store,
        metavar="DATABASE.COLLECTION",
        help=f"keep it in the MongoDB that ${MONGODB_URI_ENV_VAR} names",
    )
    parser.add_argument(
        "--shape",
        choices=DOCUMENT_SCHEMAS,
        default="standard",
        help="store time_window and event_count (standard), or window and count (spark)",
    )
    parser.add_argument(
        "--metrics", metavar="FOLDER", help="also write JSON metric records"
    )


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, metavar="PATH")


def _add_jobs(parser: ArgumentParser) -> None:
    """One subcommand per job, with an option for each of its keyword parameters."""
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        own = jobs.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        own.add_argument(
            "--data", required=True, metavar="FOLDER", help="the stored tables"
        )
        own.add_argument(
            "--output", metavar="PATH", help="write the result instead of showing it"
        )
        for setting in _get_job_parameters(job):
            own.add_argument(
                "--" + setting.name.replace("_", "-"),
                type={datetime: _instant, int: int}.get(setting.annotation, str),
                default=setting.default,
                help="default: %(default)s",
            )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_topic_sink(spark: SparkSession, options: Namespace) -> TopicSink:
    if options.broker:
        return BrokerTopics(options.broker, dict(options.kafka))
    return FolderTopics(spark, options.files)


def _build_count_sink(
    spark: SparkSession, options: Namespace, folder: str
) -> CountSink:
    if options.store:
        return replace(options.store, shape=options.shape)
    return FolderCollection(spark, folder, options.shape)


def _build_metrics_sink(spark: SparkSession, options: Namespace) -> MetricFeed | None:
    return MetricFeed(spark, options.metrics) if options.metrics else None


def _build_consumer(spark: SparkSession, options: Namespace) -> Consumer:
    if options.broker:
        source = Broker(options.broker, dict(options.kafka), options.batch_limit)
    else:
        source = FileLog(options.files, options.batch_limit)
    return Consumer(
        spark,
        source,
        options.checkpoint,
        options.start,
        options.live,
        options.delay,
        options.every,
    )


def _read_actions(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["shopper_actions"]).parquet(options.actions)


def _document_store(name: str) -> DocumentStore:
    database, _, collection = name.partition(".")
    if not (database and collection):
        raise ArgumentTypeError("expected DATABASE.COLLECTION")
    if not os.environ.get(MONGODB_URI_ENV_VAR):
        raise ArgumentTypeError(
            f"set {MONGODB_URI_ENV_VAR} to the store's connection string"
        )
    return DocumentStore(os.environ[MONGODB_URI_ENV_VAR], database, collection)


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _instant(text: str) -> datetime:
    """An ISO-8601 date or time, in UTC unless it names a zone."""
    try:
        time = datetime.fromisoformat(text)
    except ValueError as error:
        raise ArgumentTypeError("expected an ISO-8601 date or time") from error
    return time if time.tzinfo else time.replace(tzinfo=UTC)
