"""Discovery of the predefined queries and their equivalent SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fairsky.queries import (
    advice,
    archive,
    history,
    ingest,
    interpolation,
    models,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    archive,
    quality,
    history,
    models,
    reports,
    interpolation,
    advice,
    streams,
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql() -> dict[str, str]:
    """Return a self-contained DuckDB statement over the input tables for each query that has a SQL file.

    A file declares its dependencies with a `-- uses: a, b` line, and they are prepended as CTEs.
    """
    files = (
        file
        for pkg in _QUERY_MODULES
        for file in resources.files(pkg).iterdir()
        if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }

    def resolve_cte_order(name: str) -> list[str]:
        dependencies = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [*(cte for dep in dependencies for cte in resolve_cte_order(dep)), name]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_cte_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_statement(name) for name in get_all_queries() if name in sql_by_name
    }
