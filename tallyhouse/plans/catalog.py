"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    complaints,
    detection,
    end_to_end,
    feed,
    fraud,
    ingest,
    macro,
    models,
    quality,
    recovery,
    service,
    streams,
    transactions,
    warehouse,
)

AREAS = (
    end_to_end,
    ingest,
    warehouse,
    quality,
    recovery,
    service,
    feed,
    transactions,
    fraud,
    macro,
    complaints,
    detection,
    models,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
