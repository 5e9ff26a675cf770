"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorebook.plans import documents, graph, loads, models, reports, streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loads, documents, reports, graph, models, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
