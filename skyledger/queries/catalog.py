"""Discovery of named queries for the CLI and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.queries import (
    checks,
    climate,
    ingest,
    learning,
    marts,
    monitoring,
    planning,
    regions,
    reports,
    runs,
    series,
    spatial,
    streams,
    upkeep,
    views,
)

_CORE = (runs, marts, views, checks, reports, ingest, upkeep)
_ANALYTICS = (
    monitoring,
    series,
    climate,
    regions,
    spatial,
    planning,
    streams,
    learning,
)


@dataclass(frozen=True)
class NamedQuery:
    """A query function with its description and, if available, the equivalent DuckDB SQL."""

    area: str
    run: Callable[..., DataFrame]
    purpose: str
    sql: str | None


def discover_queries() -> dict[str, NamedQuery]:
    """Return the query modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: NamedQuery(
            area=module.__name__.rpartition(".")[2],
            run=function,
            purpose=function.__doc__.splitlines()[0],
            sql=getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in (*_CORE, *_ANALYTICS)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
