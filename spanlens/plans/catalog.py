"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanlens.plans import (
    calls,
    clocks,
    files,
    fleet,
    frames,
    learning,
    profiles,
    sheets,
    streams,
    texts,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            profiles,
            texts,
            calls,
            clocks,
            frames,
            fleet,
            files,
            sheets,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
