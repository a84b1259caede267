"""Discovery of the jobs that can be run by name on a set of tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("namesieve.plans", "namesieve.streaming", "namesieve.learning")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    modules = [
        import_module(module.name)
        for package in _PACKAGES
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
