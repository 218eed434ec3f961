"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cupcast.queries import (
    audits,
    databases,
    history,
    loading,
    models,
    panels,
    scores,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    warehouse,
    models,
    databases,
    panels,
    scores,
    history,
    audits,
    streams,
)


def get_queries_by_name() -> dict[str, Query]:
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
