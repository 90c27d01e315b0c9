"""Each query with stored reference SQL matches it on the sf0.01 tables.

The reference SQL runs in DuckDB over the same Parquet files; rows are
compared as multisets with a relative tolerance on floating-point values.
Each query is checked on the sf0.01 tables and on the small odd tables, which
hold nulls, re-sent copies and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from odoflow.operators import reference_sql, reference_sql_names
from tests.conftest import data_root
from tests.frames import compare, duckdb_rows, spark_rows

JOB_MODULES = ["activity", "accounts", "builds", "expenses", "leaderboards", "places", "quality", "reports",
               "retention", "revenue", "scoring", "signals", "streams", "trips"]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(f"odoflow.jobs.{module}"), name, None)
        if job is not None:
            return job
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    exp_cols, expected = duckdb_rows(reference_sql(name), path)
    act_cols, actual = spark_rows(find_job(name)(spark, path))
    assert act_cols == exp_cols
    problems = compare(expected, actual)
    assert not problems, "\n".join(problems)
