"""Registry of all named jobs, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from transitlake.plans import (
    estimates,
    feeds,
    ingestion,
    live,
    network,
    publishing,
    quality,
    repairs,
    service,
    tables,
    topics,
)

_PIPELINE_MODULES = (publishing, ingestion, tables, repairs, live)
_REPORT_MODULES = (feeds, topics, quality, service, network, estimates)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _PIPELINE_MODULES + _REPORT_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
