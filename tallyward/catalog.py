"""Registry of the jobs that run on a directory of tables, and their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "staging",
    "quality",
    "reports",
    "accounts",
    "changes",
    "streaming",
    "models",
)

USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, source)`` functions defined in a package's ``queries`` module."""
    module = import_module(f"tallyward.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def _load_sql_statements() -> dict[str, str]:
    sql_dirs = (resources.files(f"tallyward.{package}") / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def has_reference_sql(name: str) -> bool:
    return name in _load_sql_statements()


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query equivalent to running a job with its default parameters.

    The queries are stored in each package's ``sql`` directory. They favour readability over
    performance and provide the expected results in the Spark job tests. Dependencies declared in
    a ``-- Uses:`` line are prepended as common table expressions.
    """
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        for line in USES_PATTERN.findall(statements[query_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(query_name, f"{query_name} AS (\n{statements[query_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
