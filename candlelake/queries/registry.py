"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlelake.queries import (
    archives,
    catalog,
    downloads,
    indicators,
    lake,
    market,
    research,
    serving,
    snapshots,
    storage,
    streams,
)

QUERY_MODULES = (
    downloads,
    archives,
    snapshots,
    lake,
    indicators,
    catalog,
    serving,
    storage,
    streams,
    market,
    research,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
