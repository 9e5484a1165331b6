"""Discover the jobs in `tallyward.plans` and inspect their parameters."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tallyward import plans

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions defined in the `plans` modules, keyed by name, skipping `*_sql` modules."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.name.endswith("_sql")
    ]
    return {
        name: job
        for module in (
            import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def writes_to_database(job: Job) -> bool:
    """Return whether a job writes to a database folder."""
    return "out_dir" in inspect.signature(job).parameters


def get_job_options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only options and their defaults."""
    return inspect.getfullargspec(job).kwonlydefaults or {}
