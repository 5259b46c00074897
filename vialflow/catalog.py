"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "ingest",
    "quality",
    "orders",
    "demand",
    "spikes",
    "forecast",
    "expiry",
    "supply",
    "geo",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in the area's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"vialflow.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query`` with default arguments, or None if there is none."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
