"""Job registry and lookup of each job's reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "tallyhouse.plans.bank",
    "tallyhouse.plans.staff",
    "tallyhouse.plans.shop",
    "tallyhouse.plans.campus",
    "tallyhouse.plans.access",
    "tallyhouse.streaming",
)

Job = Callable[..., DataFrame]

_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with signature `(spark, input_dir, ...)` as a CLI job and return it unwrapped."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))


def get_job_summary(function: Job) -> str:
    return inspect.getdoc(function).splitlines()[0]


def options(function: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    return function.__kwdefaults__ or {}


def writes_tables(function: Job) -> bool:
    return "output_dir" in inspect.signature(function).parameters


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query that reproduces a job's output with default options, or None if there is none.

    The queries read the input tables and are written for clarity, not scale; tests compare each job against its
    query. They live in the `sql` directory of the job's package. A `{other}` placeholder expands to the query
    named `other` as a subquery.
    """
    if name not in _load_sql_statements():
        return None
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: "(\n" + get_reference_sql(match[1]) + "\n)",
        _load_sql_statements()[name],
    )


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8").strip()
        for file in Path(__file__).parent.rglob("*.sql")
    }
