"""Discovery and lookup of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from difflib import get_close_matches

from pyspark.sql import DataFrame, SparkSession

from inventally.plans.settings import ConfigError
from inventally.queries import (
    audits,
    indicators,
    learning,
    networks,
    reports,
    runs,
    sector_design,
    stages,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    runs,
    reports,
    stages,
    upkeep,
    sector_design,
    audits,
    indicators,
    networks,
    streams,
    learning,
    steps,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summaries() -> dict[str, str]:
    """Return the first line of each query's docstring, keyed by query name."""
    return {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_all_queries().items()
    }


def find_query(name: str) -> Query:
    """Look up a query by name, raising ``ConfigError`` with the closest matches if it is unknown."""
    queries = get_all_queries()
    if name not in queries:
        suggestions = get_close_matches(name, queries, cutoff=0)
        raise ConfigError(
            f"Unknown query '{name}'; the closest are {', '.join(suggestions)}"
        )
    return queries[name]
