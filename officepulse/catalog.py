"""Discovery of the library's reports and jobs, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from officepulse import plans, streaming
from officepulse.streaming.job import LiveJob

Report = Callable[..., DataFrame]


def reports() -> dict[str, Report]:
    """Return all public functions whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for name, function in _iter_public_members(inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def live_jobs() -> dict[str, type[LiveJob]]:
    """Return all concrete streaming job classes."""
    return {
        name: job_class
        for name, job_class in _iter_public_members(inspect.isclass)
        if issubclass(job_class, LiveJob) and not inspect.isabstract(job_class)
    }


def _iter_public_members(
    predicate: Callable[[object], bool],
) -> Iterator[tuple[str, Any]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in inspect.getmembers(
                import_module(module_info.name), predicate
            ):
                if member.__module__ == module_info.name and not name.startswith("_"):
                    yield name, member
