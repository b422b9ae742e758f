"""Registry of the queries and their SQL definitions, keyed by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from viatico.queries import (
    analyses,
    deliveries,
    estimates,
    history,
    integration,
    learning,
    quality,
    streams,
)

TOPICS = (
    deliveries,
    integration,
    analyses,
    quality,
    history,
    streams,
    estimates,
    learning,
)

_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in ``TOPICS`` order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB SQL for each query that has one. The statements read views named after the datasets."""
    return {
        path.stem: expand_sql(path.read_text("utf-8"))
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each ``${name}`` with the query definition or shared SQL fragment of that name."""

    def resolve_include(match: re.Match) -> str:
        (path,) = _SQL_DIR.rglob(f"{match[1]}.sql")
        return expand_sql(path.read_text("utf-8")).strip()

    return _INCLUDE_PATTERN.sub(resolve_include, sql)
