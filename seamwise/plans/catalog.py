"""Discovery of named queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "requests",
    "files",
    "bundles",
    "readings",
    "series",
    "quality",
    "modelling",
    "comparison",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
