"""Registry of all jobs by name, for the CLI and external schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shopstrata.plans import (
    audits,
    campaigns,
    dashboards,
    end_to_end,
    history,
    ingestion,
    prediction,
    reporting,
    retention,
    scoring,
    segmentation,
    warehouse,
)
from shopstrata.streaming import delivery_streams, order_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    end_to_end,
    segmentation,
    scoring,
    reporting,
    retention,
    dashboards,
    campaigns,
    history,
    prediction,
    audits,
    ingestion,
    warehouse,
    order_streams,
    delivery_streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's functions whose first two parameters are ``spark`` and ``data_dir``, in definition order."""
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: function
        for name, function in functions.items()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS: dict[str, Job] = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
