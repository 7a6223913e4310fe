"""Registry of all runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chatpulse.plans import (
    backfill,
    consumers,
    corrections,
    dedup,
    estimates,
    groups,
    ingest,
    lateness,
    live_metrics,
    live_tables,
    metrics,
    traffic,
)

_MODULES = (
    live_metrics,
    live_tables,
    metrics,
    ingest,
    dedup,
    lateness,
    consumers,
    backfill,
    corrections,
    traffic,
    groups,
    estimates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
