"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpace.plans import (
    cameras,
    detection,
    intake,
    live,
    models,
    offenders,
    registry,
    storage,
    summaries,
    telemetry,
    traffic,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    registry,
    detection,
    trends,
    offenders,
    summaries,
    telemetry,
    cameras,
    traffic,
    models,
    live,
    storage,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
