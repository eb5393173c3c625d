"""Predefined queries, each taking a Spark session and the directory of raw tables.

Queries that run a job write to a new folder under `spark.checkpoint.dir` and return that output. Queries that
can be expressed in SQL have a DuckDB statement of the same name alongside them, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Discover the public query functions in all subpackages and return them keyed by name."""
    package_names = [
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module.ispkg
    ]
    return {
        name: query
        for package in map(importlib.import_module, package_names)
        for name, query in inspect.getmembers(package, inspect.isfunction)
        if query.__module__ == package.__name__ and not name.startswith("_")
    }
