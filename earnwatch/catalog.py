"""Look up jobs and their reference SQL definitions by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from earnwatch.plans import (
    analysis,
    assurance,
    audit,
    earners,
    ledger,
    modelling,
    results,
    views,
    workings,
)
from earnwatch.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    audit,
    views,
    workings,
    ledger,
    results,
    analysis,
    assurance,
    earners,
    modelling,
    streams,
)
_SQL_PACKAGES = ("earnwatch.plans", "earnwatch.streaming")


def get_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. A job is any public function defined in a job module."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(name: str) -> str | None:
    """Return a job's reference DuckDB query over the input tables, or None if it has none.

    The queries favour readability over speed, and tests validate job output against them. In the
    SQL files, a ``$name`` placeholder expands to the named definition as a subquery.
    """
    for package in _SQL_PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$(\w+)",
                lambda match: f"(\n{get_sql_definition(match[1])})",
                template,
            )
    return None
