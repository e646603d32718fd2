"""Metric scrape processing: sample parsing, downsampling, counter rates and outage detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions import exposition
from cartwake.functions.columns import with_pushdown_barrier
from cartwake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_divide,
    micros_between,
    period_start,
    seconds_between,
)
from cartwake.operators.sequences import SLICE_COLUMN, Sequences, last_before

SCRAPE_ORDER = ("scraped_at", "scrape_id")

# Ordered from finest to coarsest; each duration evenly divides the next.
GRAINS = {"5min": 5 * MINUTE, "hour": HOUR}
SUMMARY_KEY = ("period_start", "exporter", "metric", "label_text")

# Line numbers are 32-bit integers.
_MAX_LINES = 2**31


def parse_samples(
    scrapes: DataFrame, *passthrough_cols: str, has_copies: bool = True
) -> DataFrame:
    """Return one row per sample line, plus a synthetic `up` sample at line 0 for scrape success.

    `passthrough_cols` are appended to the output. Set `has_copies` to False to skip deduplication
    when `scrapes` has no duplicate rows.
    """
    line = F.col("line")
    return _extract_sample_lines(scrapes.distinct() if has_copies else scrapes).select(
        "scrape_id",
        "line_no",
        "exporter",
        "scraped_at",
        exposition.parse_metric_name(line).alias("metric"),
        exposition.extract_raw_labels(line).alias("label_text"),
        exposition.parse_label_value(line, "topic").alias("topic"),
        exposition.parse_sample_value(line).alias("sample_value"),
        *passthrough_cols,
    )


def downsample(scrapes: DataFrame) -> DataFrame:
    """Aggregate each scraped time series per period at each granularity in `GRAINS`.

    NaN and infinite samples are included in `sample_count` but excluded from all other statistics.

    Scrapes are batched by exporter and coarsest period. No aggregate spans batches, so all steps
    share a single shuffle by batch, unless a batch is so large that it must be sliced.
    """
    batch_key = F.xxhash64("exporter", period_start("scraped_at", max(GRAINS.values())))
    successful_scrapes = scrapes.filter(_is_successful_scrape()).withColumn(
        "batch", batch_key
    )
    batches = Sequences.of(successful_scrapes, "batch", SCRAPE_ORDER)
    finite_value = F.when(F.abs("sample_value") < float("inf"), F.col("sample_value"))
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("scraped_at", duration).alias("period_start"),
        )
        for grain, duration in GRAINS.items()
    ]
    # A struct sort key would make Spark sort all samples instead of using hash aggregation.
    sort_key = F.when(
        finite_value.isNotNull(), F.col("page_no") * _MAX_LINES + F.col("line_no")
    )
    totals = (
        parse_samples(
            _deduplicate_and_number_pages(batches),
            *batches.parts,
            "page_no",
            has_copies=False,
        )
        .filter("line_no > 0")
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*batches.parts, "grain", *SUMMARY_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.sum(finite_value).alias("total"),
            F.max_by(finite_value, sort_key).alias("last_value"),
        )
    )
    if SLICE_COLUMN in batches.parts:
        totals = _merge_slice_totals(totals)
    return totals.select(
        "grain",
        *SUMMARY_KEY,
        "sample_count",
        "finite_count",
        "min_value",
        "max_value",
        F.try_divide("total", "finite_count").alias("mean_value"),
        "last_value",
    )


def compute_counter_increase(scrapes: DataFrame) -> DataFrame:
    """Count events per topic and minute by summing counter deltas across all exporters.

    A decrease means the counter was reset to zero, so its whole value counts as the increase.
    """
    successful_scrapes = Sequences.of_distinct(
        scrapes.filter(_is_successful_scrape()), "exporter", SCRAPE_ORDER
    )
    line = F.col("line")
    current_value = F.col("reading")
    previous_value = F.col("previous")
    parsed = with_pushdown_barrier(
        exposition.parse_label_value(line, "topic").alias("topic"),
        exposition.parse_sample_value(line).alias("reading"),
    )
    samples = (
        _extract_sample_lines(
            successful_scrapes.rows, starting=f"{exposition.COUNTER_NAME}{{"
        )
        .select(*successful_scrapes.parts, *SCRAPE_ORDER, "line_no", parsed)
        .filter(F.col("topic").isNotNull() & (F.abs(current_value) < float("inf")))
    )
    series = Sequences(samples, ("exporter", "topic"), (*SCRAPE_ORDER, "line_no"))
    was_reset = current_value < previous_value
    return (
        series.scan(previous=last_before(current_value))
        .filter(previous_value.isNotNull())
        .groupBy("topic", period_start("scraped_at", MINUTE).alias("minute_start"))
        .agg(
            F.sum(
                F.when(was_reset, current_value).otherwise(
                    current_value - previous_value
                )
            ).alias("increase"),
            F.count_if(was_reset).alias("reset_count"),
            F.count_distinct("exporter").alias("exporter_count"),
        )
    )


def find_outages(scrapes: DataFrame) -> DataFrame:
    """Find each run of consecutive failed scrapes per exporter, with its recovery time."""
    is_failed = F.col("failed")
    attempts = scrapes.select(
        "exporter", *SCRAPE_ORDER, (~_is_successful_scrape()).alias("failed")
    )
    runs = Sequences.of_distinct(attempts, "exporter", SCRAPE_ORDER).runs(
        is_failed,
        F.min(F.struct(*SCRAPE_ORDER)).alias("first"),
        F.min(F.when(~is_failed, F.col("scraped_at"))).alias("recovered_at"),
    )
    return runs.select(
        "exporter",
        F.col("first.scrape_id").alias("first_scrape_id"),
        F.col("first.scraped_at").alias("down_at"),
        F.col("run_length").alias("failed_count"),
        "recovered_at",
        seconds_between("first.scraped_at", "recovered_at").alias("down_seconds"),
    )


def find_missed_scrapes(scrapes: DataFrame, interval_seconds: int = 15) -> DataFrame:
    """Find gaps with no scrape attempts for an exporter, and count the scrapes missed in each.

    Gaps are rounded to whole intervals, so jitter of less than half an interval is ignored.
    """
    interval = interval_seconds * SECOND
    elapsed_intervals = floor_divide(
        micros_between("paused_at", "scraped_at") + interval // 2, interval
    )
    return (
        Sequences.of_distinct(
            scrapes.select("exporter", "scraped_at"), "exporter", ["scraped_at"]
        )
        .scan(paused_at=last_before("scraped_at"))
        .filter(elapsed_intervals > 1)
        .select(
            "exporter",
            "paused_at",
            F.col("scraped_at").alias("resumed_at"),
            (elapsed_intervals - 1).alias("missed_count"),
        )
    )


def _is_successful_scrape() -> Column:
    return F.col("http_status").eqNullSafe(200)


def _deduplicate_and_number_pages(batches: Sequences) -> DataFrame:
    """Deduplicate scrapes and assign `page_no` in scrape order within each batch or slice.

    Both windows share one sort, whereas `distinct` would buffer all bodies two more times.
    """
    other_cols = batches.rows.drop(*batches.parts, *SCRAPE_ORDER).columns
    dedup_window = Window.partitionBy(
        *batches.parts, *SCRAPE_ORDER, *other_cols
    ).orderBy("scrape_id")
    order_window = Window.partitionBy(*batches.parts).orderBy(*SCRAPE_ORDER)
    # A large batch may be duplicates of one row, which slicing cannot split, so deduplicate first.
    scrapes = batches.rows.distinct() if SLICE_COLUMN in batches.parts else batches.rows
    return (
        scrapes.repartition(*batches.parts)
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter("copy_no = 1")
        .withColumn("page_no", F.rank().over(order_window).cast("bigint"))
    )


def _merge_slice_totals(totals: DataFrame) -> DataFrame:
    """Merge per-slice partial aggregates into one row per series and period."""
    sort_key = F.when(F.col("finite_count") > 0, F.zeroifnull(SLICE_COLUMN))
    return totals.groupBy("grain", *SUMMARY_KEY).agg(
        F.sum("sample_count").alias("sample_count"),
        F.sum("finite_count").alias("finite_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
        F.max_by("last_value", sort_key).alias("last_value"),
    )


def _extract_sample_lines(scrapes: DataFrame, starting: str = "") -> DataFrame:
    """Explode scrapes into newline-terminated sample lines, adding `line_no` and `line`."""
    body = F.concat_ws("\n", F.lit("up 1"), F.coalesce("body", F.lit("")))
    lines = F.split(F.when(_is_successful_scrape(), body).otherwise("up 0\n"), "\n")
    complete_lines = F.slice("lines", 1, F.size("lines") - 1)
    return (
        scrapes.withColumn("lines", lines)
        .select(*scrapes.columns, F.posexplode(complete_lines).alias("line_no", "line"))
        .filter(
            F.col("line").startswith(starting)
            & exposition.is_valid_sample(F.col("line"))
        )
    )
