"""Jobs: leaderboards and the live trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.operators import leaderboards as ops
from odoflow.sources import open_source


def top_active_users(spark: SparkSession, source_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.top_active_users(src.user_history, src.profiles, src.auth_users, as_of, limit)


def top_profiles_by_trips(spark: SparkSession, source_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.top_profiles_by_trips(src.profiles, src.trips, as_of, limit)


def top_users_by_mileage(spark: SparkSession, source_dir: str, limit: int = 5) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.top_users_by_mileage(src.profiles, src.trips, limit)


def recent_trips(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.recent_trips(src.trips, src.profiles, limit)


def live_feed_kpis(spark: SparkSession, source_dir: str, as_of=None, limit: int = 20) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.live_feed_kpis(src.trips, src.profiles, as_of, limit)


def live_feed_timeline(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.live_feed_timeline(src.trips, limit)
