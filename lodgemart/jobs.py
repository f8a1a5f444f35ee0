"""Registry of all jobs, keyed by name. Each package lists its jobs in ``__all__``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lodgemart import loads, marts, models, plans, quality, streaming
from lodgemart.reports import accounts, activation, churn, engines, flow, sales, usage

_REPORT_PACKAGES = (accounts, activation, churn, engines, flow, sales, usage)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, marts, loads, streaming, quality, *_REPORT_PACKAGES, models)
    for name in package.__all__
}
