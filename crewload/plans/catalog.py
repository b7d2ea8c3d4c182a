"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewload.plans import (
    days,
    edits,
    people,
    predictions,
    publishing,
    quality,
    report,
    staffing,
    streams,
    uploads,
)

_JOB_MODULES = (
    report,
    publishing,
    days,
    uploads,
    quality,
    edits,
    people,
    staffing,
    predictions,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
