"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barbwatch.queries import (
    evaluation,
    features,
    files,
    labels,
    maintenance,
    moderation,
    scoring,
    streams,
    text,
    training,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    text,
    labels,
    features,
    words,
    training,
    evaluation,
    scoring,
    moderation,
    maintenance,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
