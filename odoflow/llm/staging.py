"""Names for helper columns, and the stored intermediate tables of the library."""

from __future__ import annotations

from pyspark.sql import DataFrame

from odoflow.plans.staging import staged

__all__ = ["staged", "unused_name"]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, led by as many underscores as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
