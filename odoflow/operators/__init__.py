"""Metric operators: pure DataFrame -> DataFrame functions.

Some operators have reference SQL stored beside them (``<query>.sql``): DuckDB
SQL over the raw tables, used by the tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries with stored reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The stored reference SQL of a query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
