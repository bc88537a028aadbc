"""Registry of the predefined jobs and the reference SQL that defines their results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from signalsieve.queries import (
    evaluate,
    ingest,
    prepare,
    profile,
    runs,
    score,
    streams,
    train,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (ingest, profile, prepare, train, score, evaluate, runs, streams)


def all_queries() -> dict[str, Query]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_sql(*path_parts: str) -> dict[str, str]:
    files = resources.files(__package__).joinpath("/".join(path_parts)).iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB query for each job that has an exact expected result.

    The queries are written for clarity, not for scale; the tests compare job output against them.
    Any ``sql/shared`` views that a query depends on are prepended as CTEs.
    """
    shared_views = _read_sql("sql", "shared")

    def resolve_dependencies(statement: str) -> list[str]:
        referenced = [
            name for name in shared_views if re.search(rf"\b{name}\b", statement)
        ]
        return [
            view
            for name in referenced
            for view in (*resolve_dependencies(shared_views[name]), name)
        ]

    def prepend_ctes(statement: str) -> str:
        ctes = [
            f"{name} AS (\n{shared_views[name]})"
            for name in dict.fromkeys(resolve_dependencies(statement))
        ]
        return (
            f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"
            if ctes
            else statement
        )

    return {
        name: prepend_ctes(statement) for name, statement in _read_sql("sql").items()
    }
