"""Job registry.

A job is a function that takes a SparkSession and the input data directory and returns a DataFrame.
Any additional parameters must have defaults.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGES = ("analytics", "graph", "ml", "parsing", "plans", "similarity", "sources")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a job so that the CLI can run it by name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for name in _PACKAGES:
        package = importlib.import_module(f"martkit.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def format_job_list() -> str:
    """Format a one-line summary of each job, grouped by package."""
    lines = defaultdict(list)
    for name, function in all_jobs().items():
        package = function.__module__.split(".")[1]
        lines[package].append(f"  {name:33}{inspect.getdoc(function).splitlines()[0]}")
    return "\n\n".join(
        "\n".join([package, *lines[package]]) for package in sorted(lines)
    )


def describe(name: str) -> str:
    """Return a job's qualified name, parameter defaults and full docstring."""
    function = all_jobs()[name]
    _, _, *parameters = inspect.signature(function).parameters.values()
    parameter_lines = [
        f"  {parameter.name} = {parameter.default}" for parameter in parameters
    ]
    return "\n".join(
        [
            f"{function.__module__}.{name}",
            *parameter_lines,
            "",
            inspect.getdoc(function),
        ]
    )


def read_reference_sql(function: Callable[..., DataFrame]) -> str | None:
    """Return a job's DuckDB reference query over the input tables, or None if it has none.

    Queries live in the ``sql`` directory next to the job's module. Tests use them to verify output.
    """
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
