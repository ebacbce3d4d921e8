"""Job registration and discovery."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

JOB_PACKAGES = ("riskloom.plans", "riskloom.streaming")

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, input_dir, ...)`` function as a CLI job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all registered jobs, keyed by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
