"""Registry of the built-in queries available from the command line."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import (
    estimates,
    handover,
    maintenance,
    predictions,
    products,
    quality,
    repairs,
    runs,
    sessions,
    streams,
    traffic,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    runs,
    maintenance,
    handover,
    quality,
    repairs,
    sessions,
    users,
    traffic,
    products,
    streams,
    estimates,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in :data:`QUERY_MODULES`, keyed by name."""
    return {
        query.__name__: query
        for module in QUERY_MODULES
        for query in _get_module_queries(module)
    }


def describe_queries() -> str:
    """Return help text listing each query's name and summary, grouped by module."""
    lines = []
    for module in QUERY_MODULES:
        lines += ["", _get_docstring_summary(module)]
        lines += [
            f"  {query.__name__:<32}{_get_docstring_summary(query)}"
            for query in _get_module_queries(module)
        ]
    return "\n".join(lines)


def _get_module_queries(module: ModuleType) -> list[Query]:
    functions = filter(inspect.isfunction, vars(module).values())
    return [
        f for f in functions if f.__module__ == module.__name__ and f.__name__[0] != "_"
    ]


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
