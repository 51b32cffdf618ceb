"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

They apply the library's operators and jobs to the tables described in ``tables``. Queries that need
to write use scratch space and never modify the input tables.

Where a query can be expressed in SQL, the adjacent ``NAME_SQL`` constant is a DuckDB reference
implementation, written for clarity rather than scale. The tests compare each query with its reference SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowproof.queries import (
    dashboard,
    faults,
    files,
    jobs,
    models,
    reconciliation,
    rules,
    snapshots,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    rules,
    files,
    jobs,
    reconciliation,
    faults,
    dashboard,
    snapshots,
    streams,
    models,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
