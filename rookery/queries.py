"""Discover the queries over game tables by name.

A query is a function ``query_<name>(spark, data_dir)`` defined alongside the code it runs. It reads the
tables in a data directory and never modifies them: any job that writes uses a scratch warehouse.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_PREFIX = "query_"
_PACKAGES = ("audits", "models", "network", "openings", "operators", "plans", "reports")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name without the ``query_`` prefix."""
    queries = {}
    for package in (
        importlib.import_module(f"{__package__}.{name}") for name in _PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removeprefix(_QUERY_PREFIX): query
                for name, query in members.items()
                if name.startswith(_QUERY_PREFIX)
            }
    return queries
