"""Per-batch logging for monitoring a streaming job's progress, lag and dropped late events."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

log = logging.getLogger(__name__)


class _ProgressListener(StreamingQueryListener):
    def onQueryStarted(self, event) -> None:
        log.info("%s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        batch_label = f"{progress.id} batch {progress.batchId}"
        log.info(
            "%s: %d messages in %d ms",
            batch_label,
            progress.numInputRows,
            progress.batchDuration,
        )
        # Spark counts dropped rows after partial aggregation, so this is a lower bound.
        late_count = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if late_count:
            log.warning("%s dropped at least %d late events", batch_label, late_count)

    def onQueryTerminated(self, event) -> None:
        log.info("%s ended", event.id)


@contextmanager
def progress_logged(spark: SparkSession) -> Iterator[None]:
    """Log batch progress for all streaming queries in the session while the context is active."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
