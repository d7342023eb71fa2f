"""Discover the built-in queries by name and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "operators",
    "sinks",
    "plans",
    "streaming",
    "reports",
    "audits",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"fieldtally.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the packages' SQL file paths by name, covering both full queries and included fragments."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_reference_sql(name: str, *template_args: str) -> str:
    """Load the DuckDB SQL that defines a query's expected result, using views named after the tables.

    ``${other a b}`` inlines the file ``other`` in parentheses, substituting a and b for its $1 and $2.
    """
    sql = sql_files()[name].read_text(encoding="utf-8")
    sql = re.sub(r"\$(\d)", lambda match: template_args[int(match[1]) - 1], sql)
    return re.sub(
        r"\$\{(.+?)\}",
        lambda match: f"(\n{load_reference_sql(*match[1].split())})",
        sql,
    )
