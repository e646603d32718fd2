"""Per-group order statistics that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.storage import materialize

_BINS_PER_DOUBLING = 1024


def get_top_n_per_group(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.select(
        group_col, row_number.alias(rank_col), *df.drop(group_col).columns
    ).filter(F.col(rank_col) <= limit)


def compute_exact_median(
    frequencies: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact `median` from a frequency table of integer values.

    Spark's built-in median buffers a group's values in one task's memory. This instead uses a
    log-scale histogram to find the bins containing the two middle ranks, and sorts only those bins.
    """
    bin_id = F.floor(
        F.signum(value_col) * F.log2(F.abs(value_col) + 1) * _BINS_PER_DOUBLING
    )
    binned = frequencies.filter(F.col(value_col).isNotNull()).withColumn("bin", bin_id)
    cumulative_count = F.col("through")
    total = F.col("total")

    def contains_median_rank(size_col: str) -> Column:
        return (2 * cumulative_count >= total) & (
            2 * (cumulative_count - F.col(size_col)) <= total
        )

    group_window = Window.partitionBy(group_col)
    median_bins = materialize(
        binned.groupBy(group_col, "bin")
        .agg(F.sum(count_col).alias("size"))
        .withColumn("through", F.sum("size").over(group_window.orderBy("bin")))
        .withColumn("total", F.sum("size").over(group_window))
        .filter(contains_median_rank("size"))
        .select(
            group_col, "bin", "total", (cumulative_count - F.col("size")).alias("below")
        )
    )
    bin_window = Window.partitionBy(group_col, "bin").orderBy(value_col)
    return (
        binned.join(median_bins, [group_col, "bin"])
        .withColumn("through", F.col("below") + F.sum(count_col).over(bin_window))
        .filter(contains_median_rank(count_col))
        .groupBy(group_col)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )
