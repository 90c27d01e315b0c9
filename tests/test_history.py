"""All-time user figures from stored months, and time windows that leave out stored months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from odoflow.jobs import activity, builds, leaderboards, revenue, scoring, trips
from odoflow.sources import TableSource
from tests.frames import compare, spark_rows
from tests.test_plans import plan_text

USER_JOBS = [activity.pattern_user, scoring.user_lifetime_value, scoring.user_engagement_score, scoring.churn_probability,
             leaderboards.top_active_users]


def test_figures_from_refreshed_months_equal_those_from_all_trips(spark, sf001, scratch_dir):
    middle = dt.datetime(2025, 3, 17, 9, tzinfo=dt.timezone.utc)
    early = TableSource(spark, sf001, overrides={"trips": TableSource(spark, sf001).trips.where(F.col("created_at") < middle)})
    store = f"{scratch_dir}/months"
    builds.user_months_refresh(spark, early, middle, store)
    months = builds.user_months_refresh(spark, sf001, out_dir=store)
    stored = TableSource(spark, sf001, overrides={"user_months": months})
    for job in USER_JOBS:
        assert not compare(spark_rows(job(spark, sf001))[1], spark_rows(job(spark, stored))[1]), job.__name__
        assert "notes" not in plan_text(job(spark, stored)) and "trips.parquet" not in plan_text(job(spark, stored))


def test_a_refresh_reads_and_replaces_only_open_months(spark, sf001, scratch_dir):
    store = f"{scratch_dir}/months"
    builds.user_months_refresh(spark, sf001, "2025-06-10T00:00:00Z", store)
    one_mile = TableSource(spark, sf001).trips.withColumn("mileage", F.lit(1.0)).withColumn("actual_distance", F.lit(1.0))
    changed = TableSource(spark, sf001, overrides={"trips": one_mile})
    months = builds.user_months_refresh(spark, changed, out_dir=store)
    flat = months.groupBy("trip_month").agg((F.sum("distance") == F.sum("month_trips")).alias("flat")).collect()
    assert {r.flat for r in flat if r.trip_month >= dt.date(2025, 6, 1)} == {True}
    assert {r.flat for r in flat if r.trip_month < dt.date(2025, 6, 1)} == {False}


def test_time_windows_leave_out_stored_months(spark, sf001, scratch_dir):
    builds.trips_ingest(spark, sf001, f"{scratch_dir}/trips")
    stored = TableSource(spark, sf001, overrides={"trips": f"{scratch_dir}/trips"})
    for job in (activity.daily_active_users, activity.usage_heatmap, activity.user_summary_stats, activity.daily_activity_summary,
                activity.trips_by_weekday_and_hour, scoring.lapsed_users, scoring.predictive_metrics, revenue.period_growth,
                trips.trip_logs):
        scans = [line for line in plan_text(job(spark, stored)).splitlines() if line.startswith("PartitionFilters")]
        assert scans and all("trip_month" in line and ">=" in line for line in scans), job.__name__
        assert not compare(spark_rows(job(spark, sf001))[1], spark_rows(job(spark, stored))[1]), job.__name__
