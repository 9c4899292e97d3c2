"""Catalog of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    batches,
    exports,
    files,
    flows,
    loading,
    models,
    quality,
    reports,
    staging,
    streams,
)

_JOB_MODULES = (
    staging,
    files,
    loading,
    flows,
    batches,
    exports,
    quality,
    reports,
    streams,
    models,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
