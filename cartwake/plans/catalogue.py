"""Registry of the predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartwake.plans import (
    broker,
    consuming,
    counting,
    journeys,
    metrics,
    predictions,
    products,
    publishing,
    quality,
    repair,
    visitors,
)

JOB_MODULES = (
    counting,
    publishing,
    consuming,
    metrics,
    quality,
    repair,
    broker,
    visitors,
    products,
    journeys,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
