"""Jobs: shared saved places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.operators import destinations as ops
from odoflow.sources import open_source


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.destinations_clean(open_source(spark, source_dir).global_destinations)


def destinations_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir)


def destination_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.destination_kpis(_clean(spark, source_dir))


def destination_usage_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.destination_usage_bins(_clean(spark, source_dir))


def destination_hemispheres(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.destination_hemispheres(_clean(spark, source_dir))


def destination_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.destination_extremes(_clean(spark, source_dir))


def top_destinations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return ops.top_destinations(_clean(spark, source_dir), k)
