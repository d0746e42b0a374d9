"""Registry of named queries, which take a session and a data directory and return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("airledger.plans", "airledger.streaming")
_queries: dict[str, Query] = {}


def query(func: Query) -> Query:
    """Register a function as a query under its own name."""
    _queries[func.__name__] = func
    return func


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed and sorted by name."""
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))
