"""Discover the named queries and load their independent DuckDB SQL reference implementations."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from bayledger.plans import (
    car_parks,
    estimates,
    forecasts,
    ingestion,
    live,
    maintenance,
    monitoring,
    regions,
)

Query = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingestion,
    regions,
    maintenance,
    monitoring,
    car_parks,
    forecasts,
    estimates,
    live,
)
_SQL_DIR = files("bayledger.plans") / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the shared subquery ``sql/shared/<name>.sql``."""

    def load_subquery(match: re.Match) -> str:
        return f"({expand_sql((_SQL_DIR / 'shared' / f'{match[1]}.sql').read_text())})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)


def load_duckdb_sql() -> dict[str, str]:
    """Load the reference SQL for each query that can be expressed in SQL, keyed by query name.

    The SQL expects views named after the input tables.
    """
    return {
        file.name.removesuffix(".sql"): expand_sql(file.read_text())
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
