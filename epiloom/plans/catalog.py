"""Registry of the jobs that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from epiloom.plans import (
    boundaries,
    dashboard,
    incidence,
    matrix,
    mobility,
    modelling,
    municipal,
    network,
    publishing,
    quality,
    revisions,
    steps,
    updates,
)

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


JOBS = _discover_jobs(
    incidence,
    matrix,
    municipal,
    dashboard,
    quality,
    mobility,
    updates,
    revisions,
    boundaries,
    network,
    modelling,
    publishing,
)
STEPS = _discover_jobs(steps)
