"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kindred.queries import (
    changes,
    clusters,
    discovery,
    fitting,
    graph,
    loading,
    recommendations,
    timing,
    users,
)

MODULES = (
    loading,
    graph,
    recommendations,
    clusters,
    fitting,
    discovery,
    users,
    changes,
    timing,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
