"""The named queries that ``python -m cinelake run`` offers.

A query takes a session and the folder that holds the catalogue's Parquet tables, and returns a
DataFrame. It only opens tables and hands them to the DataFrame functions defined beside it.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "cinelake.plans",
    "cinelake.streaming",
    "cinelake.graph",
    "cinelake.models",
)
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Offer ``function`` on the command line under its own name. It is returned unchanged."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Every query of the library, by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))
