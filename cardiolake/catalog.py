"""Registry of named jobs that run on a data directory. Each job is a function of ``(spark, data_dir)``."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "intake",
    "messages",
    "risk",
    "text",
    "streaming",
    "plans",
    "reports",
    "dashboard",
    "store",
    "monitoring",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's ``queries`` module, in definition order."""
    module = importlib.import_module(f"cardiolake.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all jobs, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
