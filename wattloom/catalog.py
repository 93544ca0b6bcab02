"""Job discovery and loading of the reference SQL that defines each job's expected result."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from wattloom import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]

_USES_DIRECTIVE = "-- uses:"


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in `module` whose first parameters are `spark` and `input_dir`."""
    functions = (
        member
        for member in inspect.getmembers(module, inspect.isfunction)
        if member[1].__module__ == module.__name__
    )
    return {
        name: function
        for name, function in functions
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


@cache
def jobs() -> Jobs:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return registry


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_reference_sql(name: str) -> str:
    """Build a single DuckDB query from `<name>.sql`, to run against views named after the input tables.

    A `-- uses: a, b` line in a file includes those files as CTEs, recursively.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
