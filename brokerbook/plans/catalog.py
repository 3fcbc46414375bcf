"""Discover the named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PREFIX = "-- Uses:"


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    subpackages = sorted(path.parent.name for path in _PLANS_DIR.glob("*/queries.py"))
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by file name without the extension."""
    return {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Load the named DuckDB statement with its dependencies. It expects views named after the input tables."""
    return prepend_dependency_ctes(
        discover_sql_files()[name].read_text(encoding="utf-8")
    )


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the statements listed in ``-- Uses:`` lines, and their transitive dependencies, as CTEs."""
    sql_files = discover_sql_files()
    sql_by_name = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        sql_by_name[name] = sql_files[name].read_text(encoding="utf-8")
        pending += [
            dependency
            for dependency in _parse_dependencies(sql_by_name[name])
            if dependency not in sql_by_name
        ]
    sorted_names = TopologicalSorter(
        {name: _parse_dependencies(text) for name, text in sql_by_name.items()}
    ).static_order()
    ctes = ",\n".join(f"{name} AS (\n{sql_by_name[name]})" for name in sorted_names)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
        for name in line.removeprefix(_USES_PREFIX).split()
    ]
