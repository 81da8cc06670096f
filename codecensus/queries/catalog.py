"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from codecensus.queries import (
    duplication,
    graphs,
    intake,
    libraries,
    lines,
    metrics,
    models,
    reports,
    summaries,
)

_MODULES = (
    reports,
    intake,
    lines,
    metrics,
    summaries,
    libraries,
    duplication,
    graphs,
    models,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run)


def all_queries() -> dict[str, Query]:
    """Return every public query function by name, with its DuckDB reference SQL if defined."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
