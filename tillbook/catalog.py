"""Registry of built-in queries and their equivalent reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "reports",
    "sources",
    "quality",
    "incremental",
    "streaming",
    "identity",
    "analytics",
    "models",
)

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def queries(*areas: str) -> dict[str, Query]:
    """Map names to the ``(spark, data_dir)`` functions in each area's ``queries`` module (default: all areas)."""
    modules = (
        import_module(f"{__package__}.{area}.queries") for area in areas or AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return a DuckDB statement equivalent to ``query``, or None if it has no SQL equivalent.

    The statement is written for clarity, not speed, and is stored in the ``sql`` directory next to the query's module.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references, loaded from the package-level ``sql`` directory."""
    cte_sql = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_shared_ctes(statement).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement references, in dependency order."""
    ctes = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        path = _SHARED_SQL_DIR / f"{name}.sql"
        if path.exists():
            sql = path.read_text(encoding="utf-8")
            ctes |= _resolve_shared_ctes(sql) | {name: sql}
    return ctes
