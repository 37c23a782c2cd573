"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data accept an ``output`` directory, which defaults to a new one under the shared directory.
Queries that train tree models accept ``settings`` and default to the full 800 trees. Where a query can be expressed
in SQL, the adjacent ``*_SQL`` constant is a simple DuckDB reference implementation that the tests compare against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "jobs",
    "loading",
    "audits",
    "statistics",
    "features",
    "collaborative",
    "similarity",
    "evaluation",
    "graph",
    "estimates",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
