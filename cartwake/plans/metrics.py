"""Topic counter monitoring: metric exposition, scrape ingestion and analysis."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import counters, scrapes
from cartwake.plans.backlog import Backlog
from cartwake.sinks.deliveries import Deliveries
from cartwake.sinks.keyed import KeyedTable
from cartwake.sinks.metrics import (
    ActionPage,
    CounterPage,
    MetricFeed,
    write_exporter_pages,
)
from cartwake.sources.tables import read_messages, read_table
from cartwake.storage import materialize, allocate_work_dir
from cartwake.streaming.consumer import await_queries
from cartwake.streaming.counts import start_action_counts, start_topic_counters
from cartwake.streaming.exporter import start_exporter


def stream_topic_totals_exposition(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a running counter per topic from the stream and return the metrics page.

    Every row from a subscribed topic is counted, regardless of payload. The page uses the
    Prometheus text format and is overwritten after each batch.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    page = CounterPage(spark, f"{backlog.output}/counters.prom")
    await_queries(start_topic_counters(backlog.consumer(), page))
    return page.read()


def pushed_counts_to_metrics_page(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Push closed windows to an exporter and return its metrics page as a scraper would parse it.

    The action count job writes JSON records to a feed, which the exporter consumes with its own
    checkpoint. The page exposes each action's total and latest closed minute; null and empty
    actions share the empty label.
    """
    backlog = Backlog(spark, data_dir, work_dir)
    feed = MetricFeed(spark, f"{backlog.work}/metrics")
    page = ActionPage(spark, f"{backlog.output}/actions.prom")
    await_queries(start_action_counts(backlog.consumer(), feed))
    await_queries(start_exporter(feed, page, f"{backlog.work}/exporter"))
    return page.read()


def exporter_request_counters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild each exporter's current counters from its requests and write its metrics page.

    A GET or HEAD request to /process_event/TOPIC counts as one event. Counters reset on restart, so
    only requests to an exporter's latest process are counted, after deduplication. Each run commits
    all pages, including those without counters, as the next delivery in `work_dir`.
    """
    requests = read_table(spark, data_dir, "exporter_requests")
    current_counters = materialize(counters.compute_exporter_counters(requests))
    page_store = Deliveries(
        spark, work_dir or allocate_work_dir(spark, "exporter-pages")
    )
    page_store.commit(
        page_store.next_number(),
        partial(write_exporter_pages, requests, current_counters),
    )
    return current_counters


def exporter_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each exporter's requests by outcome to find events that were never counted.

    Requests with the wrong route or method are not counted and often fail silently. The outcomes
    are `counted`, `scraped`, `greeted`, `wrong_method`, `unknown_route` and `unreadable`.
    """
    return counters.summarize_request_outcomes(
        read_table(spark, data_dir, "exporter_requests")
    )


def sample_topic_totals_15s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each topic's counter at 15-second intervals over the log's history.

    This backfills dashboards for periods without scrapes. `total` counts the rows that arrived
    before the sample time, and `added` counts those since the previous sample. Intervals without
    new rows are included.
    """
    return counters.sample_counter_totals(
        read_messages(spark, data_dir), every_seconds=15
    )


def ingest_metric_scrapes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse scraped metrics pages into a table of samples, adding an `up` sample per scrape.

    Comments, malformed or truncated lines and the bodies of failed scrapes are skipped. The `up`
    sample has line number 0, and its value is 1 if the HTTP status was 200. A rerun in the same
    `work_dir` appends only new scrapes.
    """
    table = Deliveries(spark, work_dir or allocate_work_dir(spark, "samples"))
    new_scrapes = table.undelivered(
        read_table(spark, data_dir, "metric_scrapes"), ["scrape_id"]
    )
    samples = scrapes.parse_samples(new_scrapes)
    table.append(samples, table.next_number())
    return table.read(samples.schema.toDDL()).drop("delivery")


def downsample_metric_series(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Downsample each scraped series to five-minute and hourly summaries for long-term storage.

    A series is keyed by exporter, metric and raw label text. Values are not interpolated or
    adjusted for counter resets. Each grain has its own table in `work_dir`; a rerun upserts the
    periods it has samples for and leaves the rest unchanged.
    """
    output_dir = work_dir or allocate_work_dir(spark, "summaries")
    summaries = materialize(
        scrapes.downsample(read_table(spark, data_dir, "metric_scrapes"))
    )
    grain_dfs = []
    for grain in scrapes.GRAINS:
        table = KeyedTable(
            spark,
            f"{output_dir}/{grain}",
            summaries.schema.toDDL(),
            scrapes.SUMMARY_KEY,
        )
        table.upsert(summaries.filter(summaries.grain == grain), table.next_version())
        grain_dfs.append(table.read())
    return reduce(DataFrame.union, grain_dfs)


def counter_increase_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in scraped counters per topic and minute, accounting for resets.

    Deltas between each exporter's consecutive samples are summed in the minute of the later sample,
    without interpolation. A decrease indicates a counter reset, so the new value is the delta.
    """
    return scrapes.compute_counter_increase(
        read_table(spark, data_dir, "metric_scrapes")
    )


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each exporter's scrape outages and their recovery times.

    An outage is a run of consecutive scrapes with no response or an HTTP status other than 200.
    The recovery time and duration are null for ongoing outages.
    """
    return scrapes.find_outages(read_table(spark, data_dir, "metric_scrapes"))


def missed_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the 15-second scrape schedule where no attempt, even a failed one, was recorded.

    Gaps indicate a problem with the scraper rather than the exporter. Returns one row per gap of at
    least 1.5 scrape intervals between consecutive attempts on an exporter.
    """
    return scrapes.find_missed_scrapes(read_table(spark, data_dir, "metric_scrapes"))
