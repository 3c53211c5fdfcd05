"""Named queries over an archive folder. Each takes `(spark, archive)` and returns a DataFrame.

Queries that need file or streaming input replay the archived tables into scratch folders and run the production
jobs on them; the archive itself is never modified. Companion `_sql` modules define the equivalent DuckDB SQL,
which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingestion",
    "cleaning",
    "storage",
    "reports",
    "quality",
    "candles",
    "market",
    "execution",
    "live",
    "estimates",
    "learning",
)


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
