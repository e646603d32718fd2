"""Expressions that prevent repeated evaluation and unwanted predicate pushdown."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.model import WINDOW_TIME


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap named `columns` for a `select` so that downstream filters cannot re-evaluate them.

    Spark pushes a filter through a projection by duplicating its expressions, regardless of their
    cost. It does not push filters through a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func`. Inside a lambda, Spark would re-evaluate it per use."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def post_watermark_condition(condition: Column) -> Column:
    """Wrap `condition` so that the events it filters out still advance the watermark.

    Spark pushes a filter below the watermark unless it references the watermark column.
    """
    return F.when(condition, F.col(WINDOW_TIME)).isNotNull()
