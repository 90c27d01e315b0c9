"""Leaderboards and the live trip feed.

Each ranking aggregates per user first, keeps its top k with a total order
(ties by id), and only then attaches contact details: a semi-join with the k
ids cuts profiles and accounts down before the lookup joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.accounts import auth_users_normalize
from odoflow.plans.trips import NORMALIZED_MARKER, distinct_trips, user_totals



def _bounded_ids(top: DataFrame, column: str) -> DataFrame:
    """The ids of a top-k frame: at most k rows, which Spark broadcasts while they are small."""
    return top.select(F.col(column).alias("_top_id"))


def top_active_users(trips: DataFrame, profiles: DataFrame, auth_raw: DataFrame, as_of=None,
                     limit: int = 10) -> DataFrame:
    """The ``limit`` trip owners with most trips, with contact details and rates.

    ``trips_per_week`` is trips / max(1, days since the first trip / 7). Email
    comes from the owner's login account when the owner has a profile; owners
    without a profile stay, with null contact fields.
    """
    per_user = user_totals(trips).select(
        "user_id", "trip_count", "total_distance", "total_duration_min",
        C.elapsed_days("last_trip_at", as_of).alias("days_since_last_trip"),
        C.elapsed_days("first_trip_at", as_of).alias("_days_since_first"),
    )
    top = per_user.orderBy(F.col("trip_count").desc(), F.col("user_id").asc()).limit(limit)
    ids = _bounded_ids(top, "user_id")
    prof = profiles.join(ids, profiles["id"] == ids["_top_id"], "left_semi").select(
        F.col("id").alias("_pid"), "full_name", "phone_number", "subscription_tier"
    )
    emails = auth_users_normalize(
        auth_raw.join(ids, auth_raw["id"] == ids["_top_id"], "left_semi")
    ).select(F.col("id").alias("_aid"), "email")
    joined = top.join(prof, top["user_id"] == prof["_pid"], "left").join(
        emails, F.col("_pid") == emails["_aid"], "left"
    )
    per_week = F.col("trip_count") / F.greatest(F.lit(1.0), F.col("_days_since_first") / 7.0)
    return joined.select(
        "user_id", "full_name", "email", "phone_number", "subscription_tier", "trip_count",
        per_week.alias("trips_per_week"), "total_distance", "total_duration_min", "days_since_last_trip",
    ).orderBy(F.col("trip_count").desc(), F.col("user_id").asc())


def top_profiles_by_trips(profiles: DataFrame, trips: DataFrame, as_of=None, limit: int = 10) -> DataFrame:
    """Leaderboard that starts from profiles, so users without trips can qualify.

    Weeks are whole: trips / max(1, floor(days since first trip / 7)); 0 with
    no trips.
    """
    per_user = user_totals(trips)
    prof = profiles.select(F.col("id").alias("user_id"), "full_name", "phone_number", "subscription_tier")
    joined = prof.join(per_user, "user_id", "left")
    count = F.coalesce("trip_count", F.lit(0)).cast("bigint")
    weeks = F.greatest(F.lit(1), F.floor(C.elapsed_days("first_trip_at", as_of) / 7))
    ranked = joined.select(
        "user_id", "full_name", "phone_number", "subscription_tier",
        count.alias("trip_count"),
        F.coalesce("total_distance", F.lit(0.0)).alias("total_distance"),
        F.coalesce("total_duration_min", F.lit(0.0)).alias("total_duration_min"),
        F.col("last_trip_at").alias("last_trip_date"),
        C.elapsed_days("last_trip_at", as_of).alias("days_since_last_trip"),
        F.when(F.col("trip_count").isNull(), F.lit(0.0))
        .otherwise(F.col("trip_count") / weeks).alias("trips_per_week"),
    )
    return ranked.orderBy(F.col("trip_count").desc(), F.col("user_id").asc()).limit(limit)


def top_users_by_mileage(profiles: DataFrame, trips: DataFrame, limit: int = 5) -> DataFrame:
    """Profiles with trips, by total miles (actual, else mileage; null when no value)."""
    t = distinct_trips(trips, "user_id", "actual_distance", "mileage")
    per_user = t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(C.trip_distance("stored")).alias("total_miles")
    )
    prof = profiles.select(F.col("id").alias("user_id"), "full_name")
    return (
        per_user.join(prof, "user_id", "inner")
        .select("user_id", "full_name", "trip_count", "total_miles")
        .orderBy(F.col("total_miles").desc_nulls_last(), F.col("user_id").asc())
        .limit(limit)
    )


FEED_INPUT = ("user_id", "created_at", "actual_distance", "mileage", "start_time", "end_time")


def feed_rows(trips: DataFrame, profiles: DataFrame) -> DataFrame:
    """Feed columns of each trip: time, user, tier, distance, signed duration.

    ``user`` and ``tier`` fall back to 'Unknown User' and 'free' only when the
    owner has no profile row (a profile with a null name keeps the null).
    """
    prof = profiles.select(F.col("id").alias("_pid"), "full_name", "subscription_tier")
    joined = trips.join(prof, trips["user_id"] == prof["_pid"], "left")
    has_profile = F.col("_pid").isNotNull()
    return joined.select(
        F.col("id").alias("trip_id"),
        F.col("created_at").alias("time"),
        F.when(has_profile, F.col("full_name")).otherwise(F.lit("Unknown User")).alias("user"),
        F.when(has_profile, F.col("subscription_tier")).otherwise(F.lit("free")).alias("tier"),
        C.trip_distance("nonzero").alias("distance"),
        C.trip_duration("signed").alias("duration_min"),
    )


def latest_trips(trips: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` newest distinct trips by created_at, ties by id.

    Copies of a trip share a rank, so every task keeps its newest ranks only and
    copies are removed from what is left. Spark does so up to a limit of 1,000;
    beyond it, copies are removed first and every task sorts its own newest rows.
    """
    if limit > 1_000:
        t = distinct_trips(trips, *FEED_INPUT)
        return t.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(limit)
    newest = Window.orderBy(F.col("created_at").desc(), F.col("id").asc())
    ranked = trips.select("id", *FEED_INPUT, *(c for c in (NORMALIZED_MARKER,) if c in trips.columns))
    ranked = ranked.withColumn("_rank", F.dense_rank().over(newest)).where(F.col("_rank") <= limit)
    t = distinct_trips(ranked, *FEED_INPUT)
    return t.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(limit)


def recent_trips(trips: DataFrame, profiles: DataFrame, limit: int = 20) -> DataFrame:
    """Live feed of the newest trips with user, tier, distance and duration."""
    latest = latest_trips(trips, limit)
    ids = _bounded_ids(latest, "user_id")
    prof = profiles.join(ids, profiles["id"] == ids["_top_id"], "left_semi")
    return feed_rows(latest, prof).orderBy(F.col("time").desc(), F.col("trip_id").asc())


def live_feed_kpis(trips: DataFrame, profiles: DataFrame, as_of=None, limit: int = 20) -> DataFrame:
    """Headline over the feed rows only: trips in the last hour, users, mean distance and duration."""
    feed = recent_trips(trips, profiles, limit)
    return feed.agg(
        F.count_if(F.col("time") >= C.hours_before(as_of, 1)).alias("trips_last_hour"),
        F.count_distinct("user").alias("unique_users"),
        F.avg("distance").alias("avg_distance"),
        F.avg("duration_min").alias("avg_duration_min"),
    )


def live_feed_timeline(trips: DataFrame, limit: int = 20) -> DataFrame:
    """Feed trips per UTC clock hour."""
    latest = latest_trips(trips, limit)
    return (
        latest.groupBy(F.date_trunc("hour", "created_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("hour_start")
    )
