"""Exporter that aggregates the records pushed by the action count job into a metrics page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwake.operators.documents import COUNT_KEY
from cartwake.sinks.metrics import ActionPage, MetricFeed
from cartwake.streaming.consumer import LARGE_STATE_SETTINGS, launch


def start_exporter(
    feed: MetricFeed, page: ActionPage, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Stream `feed` and write each action's total and latest window to `page` after every batch.

    Records are deduplicated by window and action, so repeated or out-of-order pushes count once.
    Label values cannot be null, so null and empty actions are merged under the empty label.
    """

    def refresh_page(batch_df: DataFrame, _: int) -> None:
        latest = F.max(F.struct("window_end", "count"))
        page.replace(
            batch_df.groupBy(
                F.coalesce("action_type", F.lit("")).alias("label"), "last.window_end"
            )
            .agg(
                F.sum("total").alias("total"), F.sum("last.event_count").alias("count")
            )
            .groupBy("label")
            .agg(F.sum("total"), F.unix_seconds(latest["window_end"]), latest["count"])
            .toDF("label", "total", "last_end", "last_count")
        )

    last_window = F.max(F.struct("window_end", "event_count"))
    counts_by_action = (
        feed.follow().dropDuplicates(list(COUNT_KEY)).groupBy("action_type")
    )
    totals = counts_by_action.agg(
        F.sum("event_count").alias("total"), last_window.alias("last")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(refresh_page)
    return launch(page.spark, writer, checkpoint, live, LARGE_STATE_SETTINGS)
