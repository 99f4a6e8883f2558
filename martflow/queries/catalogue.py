"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martflow.queries import (
    ingest,
    marts,
    predictions,
    quality,
    reports,
    streams,
    upkeep,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    validation,
    marts,
    upkeep,
    reports,
    quality,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function of the query modules, keyed by name and in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
