"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    bars,
    feed,
    jobs,
    learning,
    live,
    logs,
    operations,
    quotes,
    storage,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            quotes,
            bars,
            logs,
            storage,
            jobs,
            live,
            operations,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
