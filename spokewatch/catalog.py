"""All queries by name: the public functions in each area's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "plans",
    "streaming",
    "reports",
    "dashboard",
    "quality",
    "geo",
    "linking",
    "sketches",
    "models",
)


class Query(NamedTuple):
    """A function from a session and a data folder to a result."""

    area: str
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def summary(self) -> str:
        """What the query returns, in one line."""
        return inspect.getdoc(self.run).partition("\n")[0]


def all_queries() -> dict[str, Query]:
    """The queries by name, area by area."""
    found = {}
    for area in AREAS:
        module = import_module(f"spokewatch.{area}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = Query(area, function)
    return found
