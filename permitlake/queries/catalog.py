"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from permitlake.queries import (
    alerts,
    compliance,
    dashboard,
    fraud,
    incremental,
    ingestion,
    quality,
    runs,
    streaming,
    tables,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        runs,
        ingestion,
        tables,
        compliance,
        alerts,
        fraud,
        dashboard,
        quality,
        incremental,
        streaming,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
