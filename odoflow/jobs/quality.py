"""Jobs: data quality, constraint checks, call logs and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.operators import profiling, quality
from odoflow.sources import TableSource, open_source
from odoflow.sources.schemas import APP_TABLES


def existing_tables(src: TableSource, names=None) -> dict[str, DataFrame]:
    """The app tables present in the export, by name, in report order."""
    found = {}
    for name in names or APP_TABLES:
        df = src.read_optional(name)
        if df is not None:
            found[name] = df
    return found


def completeness_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.completeness_score(open_source(spark, source_dir).trips)


def field_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.field_completeness(open_source(spark, source_dir).trips)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(open_source(spark, source_dir).trips)


def quality_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_recommendations(open_source(spark, source_dir).trips)


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return quality.constraint_check(src.profiles, src.trips, src.auth_users)


def query_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.query_log_summary(open_source(spark, source_dir).query_log)


def table_inventory(spark: SparkSession, source_dir: str, candidates=None) -> DataFrame:
    src = open_source(spark, source_dir)
    names = candidates or profiling.DEFAULT_CANDIDATES
    return profiling.table_inventory(spark, existing_tables(src, names), names)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_profile(existing_tables(open_source(spark, source_dir)))


def numeric_profile(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return profiling.numeric_profile(open_source(spark, source_dir).trips, columns)


def date_range_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.date_range_profile(existing_tables(open_source(spark, source_dir)))


def signup_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return profiling.signup_profile(open_source(spark, source_dir).profiles, as_of)


def relationship_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.relationship_inference(existing_tables(open_source(spark, source_dir)))
