"""Window functions for groups that may be too large for one task.

A window sorts each group in a single task, which fails on skewed data, such as a crawler session
or broker partition holding a large share of a table. Such groups are split into ordered slices.
One window runs within each slice, and a second, over one partial aggregate per slice, adds the
contribution of the other slices. Slice boundaries affect only parallelism, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartwake.session import get_shuffle_partitions

SLICE_COLUMN = "slice_no"

# Spark config key and default for the lower bound on the target slice size, in rows.
SLICE_ROWS_SETTING = "spark.cartwake.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` over the rows "before" or "after" a row, or "all" rows in its group.

    `merge` combines the result within the row's slice with that of the other slices. If
    `aggregate` is None, the result is the nearest non-null value.
    """

    value: Column | str
    side: str
    aggregate: Callable[[Column], Column] | None = None
    merge: Callable[[Column, Column], Column] = F.coalesce

    def over(self, name: str, group: Sequence[str], order: Sequence[str]) -> Column:
        value = F.col(name)
        agg_expr = (
            self.aggregate(value) if self.aggregate else F.last(value, ignorenulls=True)
        )
        return agg_expr.over(self._frame(group, order))

    def summary(self, name: str, order: Sequence[str]) -> Column:
        value = F.col(name)
        if self.aggregate:
            return self.aggregate(value)
        boundary_agg = F.max_by if self.side == "before" else F.min_by
        return boundary_agg(value, F.when(value.isNotNull(), _build_sort_key(order)))

    def _frame(self, group: Sequence[str], order: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*group)
        if self.side == "all":
            return window
        direction = F.asc if self.side == "before" else F.desc
        return window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


def last_before(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, "before")


def first_after(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, "after")


def sum_before(value: Column | str) -> WindowAggregate:
    return WindowAggregate(
        value,
        "before",
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def count_before() -> WindowAggregate:
    return sum_before(F.lit(1))


def min_after(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, "after", F.min, F.least)


def min_over_group(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, "all", F.min, F.least)


@dataclass(frozen=True)
class Sequences:
    """Rows that form one sequence per `group`, sorted by `order`. These columns must be non-null.

    If `rows` has a slice column, it is non-decreasing within each sequence, or null throughout an
    unsliced sequence.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def sliced(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str], slice_no: Column
    ) -> "Sequences":
        """Slice by `slice_no`, for sort keys that bound the slice size, such as distinct offsets."""
        return cls(df.withColumn(SLICE_COLUMN, slice_no), group, order)

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Build one sequence per `key`, slicing large ones evenly. `order` must have no ties."""
        slice_no = _assign_quantile_slices(df, key, order)
        return cls(
            df if slice_no is None else df.withColumn(SLICE_COLUMN, slice_no),
            (key,),
            order,
        )

    @classmethod
    def whole(cls, df: DataFrame, order: Sequence[str]) -> "Sequences":
        """Build a single, evenly sliced sequence from all rows of `df`."""
        return cls.of(df.withColumn("_whole", F.lit(0)), "_whole", order)

    @classmethod
    def of_distinct(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Like `of`, but also drop duplicate rows."""
        slice_no = _assign_quantile_slices(df, key, order)
        if slice_no is None:
            # No key is skewed, so the distinct and the windows can share one shuffle.
            return cls(df.repartition(key).distinct(), (key,), order)
        return cls.sliced(df.distinct(), (key,), order, slice_no)

    @property
    def parts(self) -> list[str]:
        """The window partition columns, which identify a slice small enough for one task."""
        return (
            [*self.group, SLICE_COLUMN]
            if SLICE_COLUMN in self.rows.columns
            else list(self.group)
        )

    def scan(self, **aggregates: WindowAggregate) -> DataFrame:
        """Return the rows with one column added per window aggregate."""
        partition_cols = self.parts
        cross_slice_cols = {name: f"_rest_{name}" for name in aggregates}
        df = self.rows.withColumns(
            {name: _to_column(agg.value) for name, agg in aggregates.items()}
        )
        windowed = df.withColumns(
            {
                name: agg.over(name, partition_cols, self.order)
                for name, agg in aggregates.items()
            }
        )
        if SLICE_COLUMN not in partition_cols:
            return windowed.withColumns(
                {
                    name: agg.merge(F.col(name), F.lit(None))
                    for name, agg in aggregates.items()
                }
            )

        cross_slice_exprs = {
            name: agg.over(name, self.group, [SLICE_COLUMN])
            for name, agg in aggregates.items()
        }
        other_slices = (
            df.filter(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*partition_cols)
            .agg(
                *(
                    agg.summary(name, self.order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumns(cross_slice_exprs)
            .withColumnsRenamed(cross_slice_cols)
        )
        merged = {
            name: agg.merge(F.col(name), F.col(cross_slice_cols[name]))
            for name, agg in aggregates.items()
        }
        joined = windowed.join(other_slices, partition_cols, "left")
        return joined.withColumns(merged).drop(SLICE_COLUMN, *cross_slice_cols.values())

    def runs(self, condition: Column, *aggregates: Column) -> DataFrame:
        """Return `run_length` and `aggregates` for each maximal run of rows matching `condition`.

        The aggregates cover the run's rows and the non-matching row that ends it, if any.
        """
        return (
            self.scan(
                run_no=sum_before((~condition).cast("int")),
                in_run=last_before(condition),
            )
            .filter(condition | F.col("in_run"))
            .groupBy(*self.group, "run_no")
            .agg(F.count_if(condition).alias("run_length"), *aggregates)
            .drop("run_no")
        )


def slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows per key in a single task, for a table of `total_rows` rows."""
    configured_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    return max(
        configured_rows,
        total_rows // (get_shuffle_partitions(spark) * _SLICES_PER_TASK),
    )


def _assign_quantile_slices(
    df: DataFrame, key: str, order: Sequence[str]
) -> Column | None:
    """Return a slice number that splits skewed keys at sampled quantiles, or None if none is skewed.

    There are at most a few boundaries per shuffle partition, regardless of table size. They are
    embedded in the plan as literals, so slicing is deterministic across task retries.
    """
    total_rows = df.count()
    max_slice_rows = slice_rows(df.sparkSession, total_rows)
    if total_rows <= max_slice_rows:
        return None

    stride = min(_SAMPLES_PER_SLICE, max_slice_rows)
    sort_key = F.struct(key, *order)
    boundary_rows = (
        df.select(key, *order)
        .sample(stride / max_slice_rows, seed=0)
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))
        )
        .filter(F.col("rank") % stride == 0)
        .select(key, F.to_json(sort_key).alias("place"))
        .collect()
    )
    if not boundary_rows:
        return None

    boundaries_json = F.lit("[" + ",".join(row.place for row in boundary_rows) + "]")
    boundaries = F.sort_array(
        F.from_json(boundaries_json, ArrayType(df.select(key, *order).schema))
    )
    is_skewed = F.col(key).isin(*{row[key] for row in boundary_rows})
    return F.when(is_skewed, _count_at_most(boundaries, len(boundary_rows), sort_key))


def _count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    steps = F.lit([2**bit for bit in reversed(range(size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _build_sort_key(order: Sequence[str]) -> Column:
    return F.struct(*order) if len(order) > 1 else F.col(order[0])


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
