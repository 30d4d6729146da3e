"""Discover jobs and build their reference SQL queries."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("inputs", "features", "models", "runs")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INPUT_PATTERN = re.compile(r"^-- input: (\w+) is (\w+)$", re.MULTILINE)


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of the job subpackages), keyed by name."""
    jobs = {}
    for subpackage in _JOB_PACKAGES:
        package = import_module(f"{__package__}.{subpackage}")
        for module_info in pkgutil.iter_modules(package.__path__):
            jobs |= get_module_jobs(
                import_module(f"{package.__name__}.{module_info.name}")
            )
    return jobs


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the job subpackages, keyed by file stem."""
    files = (
        file
        for subpackage in _JOB_PACKAGES
        for file in resources.files(f"{__package__}.{subpackage}").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def build_duckdb_query(name: str) -> str:
    """Build a single DuckDB query that computes the job or step ``name`` from the input tables.

    Each file declares its dependencies in a ``-- uses:`` line; these are prepended as CTEs. An
    ``-- input: TABLE is STEP`` line overrides an input table with another step's result in all of those CTEs.
    """
    sql_by_name = sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        step = pending.pop()
        dependencies[step] = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[step])
            for dep in line.split(", ")
        ]
        pending.extend(dep for dep in dependencies[step] if dep not in dependencies)
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql_by_name[step]})"
        for step in TopologicalSorter(dependencies).static_order()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    if overrides := _INPUT_PATTERN.findall(sql_by_name[name]):
        input_ctes = ",\n".join(
            f"new_{table} AS MATERIALIZED (\n{build_duckdb_query(step)})"
            for table, step in overrides
        )
        alias_ctes = ", ".join(
            f"{table} AS (FROM new_{table})" for table, _ in overrides
        )
        return f"WITH {input_ctes}\nSELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"
    return query
