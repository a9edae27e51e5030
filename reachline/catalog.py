"""Job registry, with reference SQL queries for the jobs that return exact results."""

import inspect
from collections.abc import Callable, Sequence
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = ("sources", "plans", "quality", "reports", "estimates", "streaming")

_USES_PREFIX = "-- uses:"


def jobs(packages: Sequence[str] = PACKAGES) -> dict[str, Callable[..., DataFrame]]:
    """Return public ``jobs`` module functions by name. Each takes a session and data directory."""
    modules = [import_module(f"reachline.{package}.jobs") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_sql_query(name: str) -> str:
    """Build a DuckDB query over the raw tables from ``<package>/sql/<name>.sql``.

    A file declares its dependencies on its first line as ``-- uses: a, b``. These are prepended
    as common table expressions.
    """
    ctes = [
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def load_job_queries() -> dict[str, str]:
    """Return the reference query for each job that has one. These favour clarity over speed."""
    return {name: build_sql_query(name) for name in jobs() if name in _read_sql_files()}


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for package in PACKAGES
        for file in (resources.files("reachline") / package / "sql").iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    header = _read_sql_files()[name].splitlines()[0]
    direct_deps = (
        header.removeprefix(_USES_PREFIX).split(",")
        if header.startswith(_USES_PREFIX)
        else []
    )
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep.strip())
        ),
        name,
    ]
