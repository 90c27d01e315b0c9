"""Jobs: trip purpose, fuel, trip logs and trip cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.operators import audits, fuel, logs, purpose, routes
from odoflow.sources import open_source


def purpose_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    return purpose.purpose_classify(open_source(spark, source_dir).trips)


def purpose_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return purpose.purpose_kpis(purpose.purpose_classify(open_source(spark, source_dir).trips))


def purpose_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return purpose.purpose_category_summary(purpose.purpose_classify(open_source(spark, source_dir).trips))


def top_purposes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return purpose.top_purposes(purpose.purpose_classify(open_source(spark, source_dir).trips), k)


def fuel_efficiency(spark: SparkSession, source_dir: str, price: float = fuel.DEFAULT_FUEL_PRICE) -> DataFrame:
    return fuel.fuel_efficiency(open_source(spark, source_dir).trips, price)


def fuel_kpis(spark: SparkSession, source_dir: str, price: float = fuel.DEFAULT_FUEL_PRICE) -> DataFrame:
    return fuel.fuel_kpis(fuel.fuel_efficiency(open_source(spark, source_dir).trips, price))


def mpg_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    return fuel.mpg_histogram(fuel.fuel_efficiency(open_source(spark, source_dir).trips), bins)


def fuel_cost_trend(spark: SparkSession, source_dir: str, price: float = fuel.DEFAULT_FUEL_PRICE) -> DataFrame:
    return fuel.fuel_cost_trend(fuel.fuel_efficiency(open_source(spark, source_dir).trips, price))


def fuel_trip_rankings(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return fuel.fuel_trip_rankings(fuel.fuel_efficiency(open_source(spark, source_dir).trips), k)


def trip_logs(spark: SparkSession, source_dir: str, as_of=None, days: float = 90) -> DataFrame:
    src = open_source(spark, source_dir)
    return logs.trip_logs(src.trips, src.profiles, src.auth_users, as_of, days)


def trip_period_summary(spark: SparkSession, source_dir: str, as_of=None, days: float = 90,
                        period: str = "day") -> DataFrame:
    return logs.trip_period_summary(logs.log_trips(open_source(spark, source_dir).trips, as_of, days), period)


def trip_log_kpis(spark: SparkSession, source_dir: str, as_of=None, days: float = 90,
                  period: str = "day") -> DataFrame:
    return logs.trip_log_kpis(logs.log_trips(open_source(spark, source_dir).trips, as_of, days), period)


def trip_log_details(spark: SparkSession, source_dir: str, as_of=None, days: float = 90, period: str = "day",
                     period_label: str = "all", limit: int = 100) -> DataFrame:
    src = open_source(spark, source_dir)
    newest = logs.newest_logs(logs.log_trips(src.trips, as_of, days), period, period_label, limit)
    owners = newest.select(F.col("user_id").alias("_owner"))
    profiles = src.profiles.join(owners, src.profiles["id"] == owners["_owner"], "left_semi")
    accounts = src.auth_users.join(owners, src.auth_users["id"] == owners["_owner"], "left_semi")
    return logs.trip_log_details(logs.with_contacts(newest, profiles, accounts), limit=limit)


def trips_clean(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return logs.trips_clean(open_source(spark, source_dir).trips, as_of)


def trip_purpose_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and miles per owner and purpose category, for reimbursement statements."""
    return purpose.trip_purpose_by_user(purpose.purpose_classify(open_source(spark, source_dir).trips))


def route_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driven against planned routes: lengths, and how far the driver strayed from the plan."""
    return routes.route_accuracy(open_source(spark, source_dir).trips)


def overlapping_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that one user logged for the same time, to audit reimbursement claims."""
    return audits.overlapping_trips(open_source(spark, source_dir).trips)
