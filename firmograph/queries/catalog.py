"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmograph.queries import (
    companies,
    feed,
    increments,
    metrics,
    reports,
    search,
    similarity,
    streams,
    transfers,
)

_QUERY_MODULES = (
    companies,
    feed,
    increments,
    metrics,
    reports,
    search,
    similarity,
    streams,
    transfers,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
