"""Job registry and lookup of each job's equivalent SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from auscult import plans, streaming

_JOBS: dict[str, Callable] = {}


def job[Function: Callable](function: Function) -> Function:
    """Register a function as a job under its own name. Its first parameter must be the SparkSession."""
    _JOBS[function.__name__] = function
    return function


def jobs() -> dict[str, Callable]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_JOBS)


def get_equivalent_sql(function: Callable) -> str | None:
    """Return the DuckDB SQL stored next to a job, or None if the job has no SQL equivalent.

    The query reads from views named after the tables. Any shared views it needs from ``plans/views`` are
    included as CTEs, so the statement is self-contained.
    """
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS NOT MATERIALIZED (\n{body})"
        for name, body in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Recursively collect the shared views a statement references, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        path = Path(plans.__file__).with_name("views") / f"{name}.sql"
        if path.exists():
            body = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(body) | {name: body}
    return views
