"""Job discovery: finds the library's `run_<name>(spark, data_dir)` functions."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("warehouse", "plans", "analytics", "quality", "geo", "models", "streaming")


def discover_jobs() -> dict[str, Job]:
    """Return jobs keyed by name, in package order. Each job's docstring describes its output."""
    jobs = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"farelake.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for attribute, value in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    attribute.startswith("run_")
                    and value.__module__ == module_info.name
                ):
                    jobs[attribute.removeprefix("run_")] = value
    return jobs
