"""Registry of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from snapdiff.backup import queries as backup
from snapdiff.data import queries as data
from snapdiff.dependencies import queries as dependencies
from snapdiff.drift import queries as drift
from snapdiff.plans import queries as plans
from snapdiff.runs import queries as runs
from snapdiff.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the `queries` modules' public functions by name. Each takes a SparkSession and a metastore directory."""
    return {
        name: function
        for module in (backup, plans, drift, data, dependencies, runs, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
