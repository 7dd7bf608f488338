"""Discover the library's jobs and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "quality", "maintenance", "reports", "models", "streaming")

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters.values())
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "input_dir"] and not function.__name__.startswith("_")


def find_jobs() -> dict[str, Job]:
    """Return the public functions that require exactly `spark` and `input_dir`, keyed by name."""
    jobs = {}
    for package in (import_module(f"tillhouse.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if module.name.endswith(".plain_sql"):
                continue
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            jobs.update(
                (name, function) for name, function in functions if _is_job(function)
            )
    return jobs
