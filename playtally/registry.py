"""Registry for looking up the built-in queries by name."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The packages that have a ``queries`` module.
PACKAGES = (
    "reports",
    "ingest",
    "plans",
    "streaming",
    "maintenance",
    "quality",
    "analytics",
    "models",
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the functions defined in ``module`` that take a session and a folder path."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(function.__annotations__.values())[:2] == [SparkSession, str]
    }


def all_queries() -> dict[str, Query]:
    """Return every query in the library, keyed by name."""
    modules = (
        importlib.import_module(f"playtally.{package}.queries") for package in PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
