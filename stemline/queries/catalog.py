"""Catalog of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stemline.queries import (
    archives,
    chains,
    exports,
    files,
    history,
    kinship,
    predictions,
    registry,
    replays,
)

_MODULES = (
    exports,
    registry,
    chains,
    kinship,
    history,
    replays,
    archives,
    files,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
