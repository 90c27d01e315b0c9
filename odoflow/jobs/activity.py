"""Jobs: user activity and trip usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.operators import activity as ops
from odoflow.sources import open_source


def user_summary_stats(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.user_summary_stats(src.profiles, src.trips, as_of)


def user_lifecycle_counts(spark: SparkSession, source_dir: str, as_of=None, days_back: float = 30) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.user_lifecycle_counts(src.profiles, src.trips, as_of, days_back)


def trip_statistics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return ops.trip_statistics(open_source(spark, source_dir).trips, as_of)


def engagement_kpis(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.engagement_kpis(src.profiles, src.trips, as_of, days)


def user_trip_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.user_trip_stats(src.profiles, src.trips)


def user_mileage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.user_mileage_totals(src.profiles, src.trips)


def daily_active_users(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    return ops.daily_active_users(open_source(spark, source_dir).trips, as_of, days)


def daily_activity_summary(spark: SparkSession, source_dir: str, as_of=None, days: float = 7) -> DataFrame:
    return ops.daily_activity_summary(open_source(spark, source_dir).trips, as_of, days)


def usage_heatmap(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    return ops.usage_heatmap(open_source(spark, source_dir).trips, as_of, days)


def trips_by_weekday_and_hour(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    return ops.trips_by_weekday_and_hour(open_source(spark, source_dir).trips, as_of, days)


def pattern_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.pattern_hourly(open_source(spark, source_dir).trips)


def pattern_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.pattern_weekday(open_source(spark, source_dir).trips)


def pattern_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.pattern_monthly(open_source(spark, source_dir).trips)


def cumulative_signups(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    return ops.cumulative_signups(open_source(spark, source_dir).profiles, n)


def never_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.never_active_users(src.profiles, src.trips)


def active_users_approx(spark: SparkSession, source_dir: str, as_of=None, days: float = 365) -> DataFrame:
    return ops.active_users_approx(open_source(spark, source_dir).trips, as_of, days)


def pattern_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.user_pattern(open_source(spark, source_dir).user_history)
