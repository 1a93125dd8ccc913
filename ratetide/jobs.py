"""Job discovery. A job is a public function taking ``(spark, data_dir, ...)`` in a job package."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from ratetide import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(module: ModuleType) -> Iterator[Job]:
    for name, func in inspect.getmembers(module, inspect.isfunction):
        is_public_definition = (
            func.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_public_definition and list(inspect.signature(func).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            yield func


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by package and module."""
    return {
        job.__name__: job
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for job in _discover_jobs(importlib.import_module(module.name))
    }
