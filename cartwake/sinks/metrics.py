"""Monitoring sinks: a JSON Lines feed and metrics pages in Prometheus text format."""

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.exposition import (
    EXPOSITION_HEADER,
    is_valid_sample,
    parse_label_value,
    format_sample_line,
    parse_metric_name,
    parse_integer_value,
)
from cartwake.model import COUNT_SCHEMA
from cartwake.session import get_shuffle_partitions
from cartwake.sinks.deliveries import Deliveries
from cartwake.storage import HadoopFileSystem

_RECORD_FORMAT = {"ignoreNullFields": "false", "timeZone": "UTC"}

# Per-action metrics: name -> (type, help text).
_ACTION_METRICS = {
    "action_events_total": ("counter", "Shop events in closed minutes per action"),
    "action_last_window_end_seconds": (
        "gauge",
        "End of an action's latest closed minute",
    ),
    "action_last_window_events": (
        "gauge",
        "Shop events in an action's latest closed minute",
    ),
}


class MetricFeed:
    """Stores window counts as JSON Lines, with one record per row and one delivery per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._deliveries = Deliveries(spark, path, "text")

    def append(self, counts: DataFrame, batch_id: int) -> None:
        self._deliveries.append(
            counts.select(F.to_json(F.struct("*"), _RECORD_FORMAT)), batch_id
        )

    def read(self) -> DataFrame:
        """Read all records, each with the `batch_id` that wrote it."""
        batch_id = F.col("delivery").cast("bigint").alias("batch_id")
        return _parse_records(self._deliveries.read("value string"), batch_id)

    def follow(self) -> DataFrame:
        """Read the records as a streaming DataFrame."""
        reader = self._deliveries.spark.readStream.option("recursiveFileLookup", True)
        return _parse_records(reader.text(self._deliveries.path))


def _parse_records(lines: DataFrame, *extra_cols: Column) -> DataFrame:
    record = F.from_json("value", COUNT_SCHEMA, _RECORD_FORMAT)
    return lines.withColumn("record", record).select("record.*", *extra_cols)


class CounterPage:
    """A text file of current counter values, for a textfile collector or a static web server."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        if not HadoopFileSystem(spark).exists(path):
            self._show([])

    def replace(self, counters: DataFrame) -> None:
        """Overwrite the page. `counters` is safe to collect: it has one row per subscribed topic."""
        self._show(sorted(row.line for row in counters.select("line").collect()))

    def _show(self, lines: list[str]) -> None:
        HadoopFileSystem(self.spark).write_text(
            self.path, "\n".join((*EXPOSITION_HEADER, *lines, ""))
        )

    def read(self) -> DataFrame:
        line = F.col("value")
        return (
            self.spark.read.text(self.path)
            .filter(is_valid_sample(line))
            .select(
                parse_label_value(line, "topic").alias("topic"),
                parse_integer_value(line).alias("total"),
                line.alias("line"),
            )
        )


class ActionPage:
    """A text file of per-action metrics, written by an executor as cardinality is unbounded."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark)
        if not self._files.exists(path):
            self._files.write_text(
                path,
                "".join(f"{_format_metric_header(name)}\n" for name in _ACTION_METRICS),
            )

    def replace(self, metrics: DataFrame) -> None:
        """Overwrite the page from (label, total, last window end in seconds, last count) rows."""
        label, *value_cols = map(F.col, metrics.columns)
        lines = [
            format_sample_line(name, "action", label, col)
            for name, col in zip(_ACTION_METRICS, value_cols)
        ]
        headers = self.spark.tvf.posexplode(
            F.lit(list(map(_format_metric_header, _ACTION_METRICS)))
        )
        page = headers.union(metrics.select(F.posexplode(F.array(*lines)))).toDF(
            "metric", "line"
        )
        staging_dir = posixpath.join(
            posixpath.dirname(self.path), f"_draft-{uuid.uuid4().hex}"
        )
        try:
            page.repartition(1).sortWithinPartitions(page.columns).select(
                "line"
            ).write.text(staging_dir)
            (part_file,) = (
                name
                for name in self._files.names(staging_dir)
                if name.startswith("part-")
            )
            self._files.replace(f"{staging_dir}/{part_file}", self.path)
        finally:
            self._files.remove(staging_dir)

    def read(self) -> DataFrame:
        line = F.col("value")
        total, last_window_end, last_count = (
            F.max(F.when(parse_metric_name(line) == name, parse_integer_value(line)))
            for name in _ACTION_METRICS
        )
        return (
            self.spark.read.text(self.path, lineSep="\n")
            .filter(is_valid_sample(line))
            .groupBy(parse_label_value(line, "action"))
            .agg(total, F.timestamp_seconds(last_window_end), last_count)
            .toDF("action_label", "total", "last_window_end", "last_count")
        )


def _format_metric_header(metric: str) -> str:
    metric_type, help_text = _ACTION_METRICS[metric]
    return f"# HELP {metric} {help_text}\n# TYPE {metric} {metric_type}"


def write_exporter_pages(exporters: DataFrame, counters: DataFrame, path: str) -> None:
    """Write one file per exporter under `path`/exporter=NAME, with the header and any samples."""
    header = F.posexplode(F.lit(list(EXPOSITION_HEADER))).alias("section", "line")
    headers = exporters.select("exporter").distinct().select("exporter", header)
    samples = counters.select(
        "exporter", F.lit(len(EXPOSITION_HEADER)).alias("section"), "line"
    )
    (
        headers.unionByName(samples)
        .repartition(get_shuffle_partitions(counters.sparkSession), "exporter")
        .sortWithinPartitions("exporter", "section", "line")
        .drop("section")
        .write.partitionBy("exporter")
        .text(path)
    )
