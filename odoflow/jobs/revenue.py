"""Jobs: recurring revenue and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.operators import revenue as ops
from odoflow.sources import open_source


def revenue_kpis(spark: SparkSession, source_dir: str, prices: dict | None = None) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.revenue_kpis(src.profiles, prices)


def revenue_by_tier(spark: SparkSession, source_dir: str, prices: dict | None = None) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.revenue_by_tier(src.profiles, prices)


def period_growth(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.period_growth(src.profiles, src.trips, as_of)
