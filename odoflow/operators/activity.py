"""User activity and trip usage metrics.

Headline figures are single aggregates over one scan; figures that come from
another table join as scalar subqueries of one-row aggregates. Lookback
filters compare stored timestamps with literals, so they reach the Parquet
scan. Metrics that only count distinct users skip the copy removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.trips import distinct_trips, lookback_filter, user_totals

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def profile_count(profiles: DataFrame):
    """Number of profiles, as a scalar subquery column."""
    return profiles.agg(F.count(F.lit(1))).scalar()


def total_users(profiles: DataFrame) -> DataFrame:
    return profiles.agg(F.count(F.lit(1)).alias("total_users"))


def active_users(trips: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Distinct trip owners in the last ``days``, with or without a profile."""
    return lookback_filter(trips, "created_at", as_of, days).agg(F.count_distinct("user_id").alias("active_users"))


def user_summary_stats(profiles: DataFrame, trips: DataFrame, as_of=None) -> DataFrame:
    """All profiles, and distinct trip owners in the last 24 hours, 7 and 30 days."""
    recent = lookback_filter(trips, "created_at", as_of, 30).select("user_id", "created_at")

    def owners_since(days):
        return F.count_distinct(F.when(C.since("created_at", as_of, days), F.col("user_id")))

    return recent.agg(
        owners_since(1).alias("active_users_today"),
        owners_since(7).alias("active_users_7d"),
        owners_since(30).alias("active_users_30d"),
    ).select(
        profile_count(profiles).alias("total_users"),
        "active_users_today", "active_users_7d", "active_users_30d",
    )


def user_lifecycle_counts(profiles: DataFrame, trips: DataFrame, as_of=None, days_back: float = 30) -> DataFrame:
    """Active, new and churned profiles for a lookback window (trips without a profile ignored)."""
    start = C.days_before(as_of, days_back)
    last = trips.groupBy("user_id").agg(F.max("created_at").alias("_last"))
    joined = profiles.select("id", "created_at").join(last, profiles["id"] == last["user_id"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("_last") >= start).alias("active_users"),
        F.count_if(F.col("created_at") >= start).alias("new_users"),
        F.count_if(F.col("_last").isNull() | (F.col("_last") < start)).alias("churned_users"),
    )


def trip_statistics(trips: DataFrame, as_of=None) -> DataFrame:
    """Overall trip totals, means, recent counts and rate figures, in one pass."""
    t = distinct_trips(trips, "created_at", "actual_distance", "mileage", "start_time", "end_time")
    today = F.to_date(C.ts_lit(as_of))
    agg = t.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.coalesce(F.sum(C.trip_distance()), F.lit(0.0)).alias("total_distance"),
        F.coalesce(F.avg(C.trip_distance()), F.lit(0.0)).alias("avg_distance"),
        F.coalesce(F.sum(C.trip_duration()), F.lit(0.0)).alias("total_duration_min"),
        F.coalesce(F.avg(C.trip_duration()), F.lit(0.0)).alias("avg_duration_min"),
        F.count_if(F.to_date("created_at") == today).alias("trips_today"),
        F.count_if(C.since("created_at", as_of, 7)).alias("trips_this_week"),
        F.count_if(C.since("created_at", as_of, 30)).alias("trips_this_month"),
    )
    return agg.select(
        "*",
        (F.col("total_duration_min") / 60.0).alias("total_hours"),
        (F.col("total_trips") / 30.0).alias("trips_per_day"),
        (F.col("trips_this_month") / 30.0).alias("trips_per_day_30d"),
        F.when(F.col("avg_duration_min") == 0, F.lit(0.0))
        .otherwise(F.col("avg_distance") / (F.col("avg_duration_min") / 60.0)).alias("avg_speed_mph"),
    )


def trip_rate_kpis(trips: DataFrame, as_of=None) -> DataFrame:
    """Hours driven, trips per day (all-time / 30 and 30-day / 30) and average speed."""
    return trip_statistics(trips, as_of).select("total_hours", "trips_per_day", "trips_per_day_30d", "avg_speed_mph")


def engagement_kpis(profiles: DataFrame, trips: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Active share of users, trips per user, power users and a capped activity score.

    ``power_users`` counts owners with more than 10 trips; ``power_users_top10``
    counts them among the 10 owners with most trips only.
    """
    t = distinct_trips(trips, "user_id", "created_at")
    per_user = t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.count_if(C.since("created_at", as_of, days)).alias("_window_trips"),
    )
    top10 = per_user.orderBy(F.col("_trips").desc(), F.col("user_id").asc()).limit(10)
    users = profile_count(profiles)
    agg = per_user.agg(
        F.coalesce(F.sum("_trips"), F.lit(0)).alias("_all_trips"),
        F.coalesce(F.sum("_window_trips"), F.lit(0)).alias("_window_trips"),
        F.count_if(F.col("_window_trips") > 0).alias("active_users"),
        F.count_if(F.col("_trips") > 10).alias("power_users"),
    ).select(
        users.alias("total_users"), "*",
        top10.agg(F.count_if(F.col("_trips") > 10)).scalar().alias("power_users_top10"),
    )
    rate = C.safe_pct("active_users", "total_users")
    return agg.select(
        "total_users", "active_users", rate.alias("engagement_rate"),
        C.safe_ratio("_all_trips", "total_users").alias("trips_per_user"),
        C.safe_ratio("_window_trips", "active_users").alias("trips_per_active_user"),
        "power_users", "power_users_top10",
        F.least(F.lit(100), F.floor(rate * 1.5)).cast("bigint").alias("activity_score"),
    )


def user_trip_stats(profiles: DataFrame, trips: DataFrame) -> DataFrame:
    """Every profile with trip count, distance and duration totals and means, last trip time."""
    t = distinct_trips(trips, "user_id", "created_at", "actual_distance", "mileage", "start_time", "end_time")
    per_user = t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(C.trip_distance()).alias("total_distance"),
        F.avg(C.trip_distance()).alias("avg_distance"),
        F.sum(C.trip_duration()).alias("total_duration_min"),
        F.avg(C.trip_duration()).alias("avg_duration_min"),
        F.max("created_at").alias("last_trip_date"),
    )
    prof = profiles.select(F.col("id").alias("user_id"), "full_name", "phone_number", "subscription_tier")
    joined = prof.join(per_user, "user_id", "left")
    return joined.select(
        "user_id", "full_name", "phone_number", "subscription_tier",
        F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in
          ("total_distance", "avg_distance", "total_duration_min", "avg_duration_min")],
        "last_trip_date",
    )


def user_mileage_totals(profiles: DataFrame, trips: DataFrame) -> DataFrame:
    """Per profile: SQL sums of miles, fuel and reimbursement (null when no value)."""
    t = distinct_trips(trips, "user_id", "actual_distance", "mileage", "fuel_used", "reimbursement")
    per_user = t.groupBy("user_id").agg(
        F.sum(C.trip_distance("stored")).alias("total_miles"),
        F.sum("fuel_used").alias("total_fuel"),
        F.sum("reimbursement").alias("total_reimbursement"),
    )
    prof = profiles.select(F.col("id").alias("user_id"), "full_name")
    return prof.join(per_user, "user_id", "left").select(
        "user_id", "full_name", "total_miles", "total_fuel", "total_reimbursement"
    )


def daily_active_users(trips: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Distinct trip owners per UTC day of the window; days without trips are absent."""
    return (
        lookback_filter(trips, "created_at", as_of, days)
        .groupBy(C.utc_date("created_at").alias("date"))
        .agg(F.count_distinct("user_id").alias("active_users"))
        .orderBy("date")
    )


def daily_activity_summary(trips: DataFrame, as_of=None, days: float = 7) -> DataFrame:
    """Users, trips and miles per UTC day of the last week, newest first."""
    t = distinct_trips(lookback_filter(trips, "created_at", as_of, days), "user_id", "created_at", "actual_distance", "mileage")
    return (
        t.groupBy(C.utc_date("created_at").alias("trip_date"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("trips"),
            F.sum(C.trip_distance("stored")).alias("total_miles"),
        )
        .orderBy(F.col("trip_date").desc())
    )


def usage_heatmap(trips: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Trips per hour of day (rows) and weekday (columns Monday to Sunday), gaps 0."""
    t = distinct_trips(lookback_filter(trips, "created_at", as_of, days), "created_at")
    day = C.weekday_name("created_at")
    return (
        t.groupBy(F.hour("created_at").alias("hour"))
        .agg(*[F.count_if(day == d).alias(d.lower()) for d in WEEKDAYS])
        .orderBy("hour")
    )


def trips_by_weekday_and_hour(trips: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Trips per weekday and per hour of day over the window, as two dimensions of one table.

    One grouping-sets aggregate computes both dimensions in a single pass.
    """
    t = distinct_trips(lookback_filter(trips, "created_at", as_of, days), "created_at").select(
        C.weekday_name("created_at").alias("_weekday"),
        C.weekday_number("created_at").alias("_weekday_number"),
        F.hour("created_at").alias("_hour"),
    )
    grouped = t.groupingSets(
        [["_weekday", "_weekday_number"], ["_hour"]], "_weekday", "_weekday_number", "_hour"
    ).agg(F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("_gid"))
    by_hour = F.col("_hour").isNotNull()
    return grouped.select(
        F.when(by_hour, F.lit("hour")).otherwise(F.lit("weekday")).alias("dimension"),
        F.when(by_hour, F.col("_hour").cast("string")).otherwise(F.col("_weekday")).alias("bucket"),
        F.when(by_hour, F.col("_hour")).otherwise(F.col("_weekday_number")).cast("int").alias("sort_key"),
        "trips",
    ).orderBy("dimension", "sort_key")


def trips_by_weekday(trips: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Trips per UTC weekday of the window, Monday first."""
    return trips_by_weekday_and_hour(trips, as_of, days).where(F.col("dimension") == "weekday").select(
        F.col("bucket").alias("weekday"), F.col("sort_key").alias("weekday_number"), "trips").orderBy("weekday_number")


def trips_by_hour(trips: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Trips per UTC hour of day of the window."""
    return trips_by_weekday_and_hour(trips, as_of, days).where(F.col("dimension") == "hour").select(
        F.col("sort_key").alias("hour"), "trips").orderBy("hour")


def pattern_hourly(trips: DataFrame) -> DataFrame:
    """All-time trips, mean distance and mean positive duration per UTC hour of day."""
    t = distinct_trips(trips, "created_at", "actual_distance", "mileage", "start_time", "end_time")
    return (
        t.groupBy(F.hour("created_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(C.trip_distance()).alias("avg_distance"),
            F.avg(C.trip_duration()).alias("avg_duration_min"),
        )
        .orderBy("hour")
    )


def pattern_weekday(trips: DataFrame) -> DataFrame:
    """All-time trips, distance, duration and distinct users per UTC weekday."""
    t = distinct_trips(trips, "user_id", "created_at", "actual_distance", "mileage", "start_time", "end_time")
    return (
        t.groupBy(C.weekday_name("created_at").alias("weekday"), C.weekday_number("created_at").alias("weekday_number"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(C.trip_distance()).alias("total_distance"),
            F.coalesce(F.sum(C.trip_duration()), F.lit(0.0)).alias("total_duration_min"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .orderBy("weekday_number")
    )


def pattern_monthly(trips: DataFrame) -> DataFrame:
    """All-time trips, distance and distinct users per UTC calendar month."""
    t = distinct_trips(trips, "user_id", "created_at", "actual_distance", "mileage")
    return (
        t.groupBy(C.month_start("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(C.trip_distance()).alias("total_distance"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .orderBy("month")
    )


def user_pattern(history: DataFrame) -> DataFrame:
    """Per user: trips, total distance and duration, first and last trip."""
    return user_totals(history)


def cumulative_signups(profiles: DataFrame, n: int = 30) -> DataFrame:
    """Signups per UTC date with the running all-time total, for the ``n`` latest signup dates.

    The running total is a window over daily rows (one per signup date), not
    over profiles.
    """
    daily = profiles.groupBy(C.utc_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("signups"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.select("date", "signups", F.sum("signups").over(running).alias("cumulative"))
        .orderBy(F.col("date").desc())
        .limit(n)
        .orderBy("date")
    )


def never_active_users(profiles: DataFrame, trips: DataFrame) -> DataFrame:
    """Profiles whose id matches no trip owner (owners are made distinct first)."""
    owners = trips.select(F.col("user_id").alias("_owner")).distinct()
    return profiles.join(owners, profiles["id"] == owners["_owner"], "left_anti").select(
        "id", "full_name", "subscription_tier", "created_at"
    )


def active_users_approx(trips: DataFrame, as_of=None, days: float = 365, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day and for the whole window (date null).

    HyperLogLog++ sketches merge across partitions without shuffling user ids;
    ``trips`` is the exact trip count after copy removal.
    """
    t = distinct_trips(lookback_filter(trips, "created_at", as_of, days), "user_id", "created_at")
    return (
        t.rollup(C.utc_date("created_at").alias("date"))
        .agg(
            F.approx_count_distinct("user_id", rsd).alias("approx_active_users"),
            F.count(F.lit(1)).alias("trips"),
        )
        .orderBy(F.col("date").asc_nulls_last())
    )
