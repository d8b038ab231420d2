"""Discovery of runnable jobs and reports: public functions whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("jobs", "reports", "models", "streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports keyed by name, in module order."""
    jobs = {}
    for package in (
        importlib.import_module(f"epipanel.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(func)
                    and func.__module__ == module_info.name
                    and _is_runnable(func)
                ):
                    jobs[name] = func
    return jobs


def _is_runnable(func: Callable[..., DataFrame]) -> bool:
    leading_params = list(inspect.signature(func).parameters)[:2]
    return not func.__name__.startswith("_") and leading_params == ["spark", "data_dir"]
