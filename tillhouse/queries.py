"""Named query discovery. A named query is a public function in a package's ``queries`` module.

Each query takes a session and a data directory, and returns a DataFrame. Intermediate results go to the
query's own scratch warehouse, so existing tables are not modified. Queries that publish a reusable table
or model accept an optional ``warehouse`` to write it to.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "models",
    "plans",
    "loading",
    "quality",
    "history",
    "reports",
    "customers",
    "learning",
    "streaming",
    "crew",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries keyed by name, in package order."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
