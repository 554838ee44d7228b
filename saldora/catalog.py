"""Query and table lookup by name. A query is a function that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from saldora import tables
from saldora.schema import Table
from saldora.streaming import tables as streaming_tables

PACKAGES = ("plans", "marts", "controls", "reports", "loans", "analytics", "streaming")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"saldora.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_tables() -> dict[str, Table]:
    """Return all warehouse table definitions, keyed by name."""
    definitions = [*vars(streaming_tables).values(), *vars(tables).values()]
    return {table.name: table for table in definitions if isinstance(table, Table)}
