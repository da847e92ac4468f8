"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadflow.plans import (
    congestion,
    estimates,
    exploration,
    forecasts,
    geometry,
    loads,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            congestion,
            exploration,
            quality,
            geometry,
            loads,
            forecasts,
            estimates,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
