"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duecast.plans import (
    daily,
    drift,
    ingest,
    layers,
    monitoring,
    profiles,
    quality,
    refresh,
    release,
    risk_reports,
    scoring,
    streams,
    training,
    warehouse,
)

_MODULES = (
    daily,
    ingest,
    layers,
    refresh,
    warehouse,
    profiles,
    risk_reports,
    quality,
    training,
    release,
    scoring,
    drift,
    monitoring,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in _MODULES for job in module.JOBS
}
