"""New accounts and trip logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.accounts import auth_users_normalize, owner_contacts
from odoflow.plans.trips import distinct_trips, lookback_filter, user_rollup

NEW_USER_COLUMNS = [
    "id", "email", "provider", "created_at", "email_confirmed_at", "last_sign_in_at", "full_name",
    "subscription_tier", "total_trips", "completed_trips", "completed_any_trip", "first_trip_at",
    "last_trip_at", "first_completed_trip_at",
]


def new_accounts(auth_raw: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Normalized accounts created in the last ``days``."""
    return auth_users_normalize(auth_raw).where(C.since("created_at", as_of, days))


def new_users_detail(auth_raw: DataFrame, profiles: DataFrame, trips: DataFrame, as_of=None,
                     days: float = 30) -> DataFrame:
    """Every recent account with profile name and tier and its trip completion.

    Trips are first cut to the recent accounts' own trips with a semi-join,
    so the rollup aggregates only their rows.
    """
    accounts = new_accounts(auth_raw, as_of, days)
    ids = accounts.select(F.col("id").alias("_new_id"))
    own_trips = trips.join(ids, trips["user_id"] == ids["_new_id"], "left_semi")
    rollup = user_rollup(own_trips).withColumnRenamed("user_id", "_owner")
    prof = profiles.select(F.col("id").alias("_pid"), "full_name", "subscription_tier")
    joined = accounts.join(prof, accounts["id"] == prof["_pid"], "left").join(
        rollup, accounts["id"] == rollup["_owner"], "left"
    )
    return joined.select(
        "id", "email", "provider", "created_at", "email_confirmed_at", "last_sign_in_at",
        "full_name", "subscription_tier",
        F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce("completed_trips", F.lit(0)).cast("bigint").alias("completed_trips"),
        (F.coalesce("completed_trips", F.lit(0)) > 0).alias("completed_any_trip"),
        "first_trip_at", "last_trip_at", "first_completed_trip_at",
    )


def new_users(auth_raw: DataFrame, profiles: DataFrame, trips: DataFrame, as_of=None, days: float = 30,
              completed: str = "all", limit: int = 50) -> DataFrame:
    """Recent accounts, newest first; ``completed`` keeps all, only 'yes' or only 'no'."""
    detail = new_users_detail(auth_raw, profiles, trips, as_of, days)
    if completed == "yes":
        detail = detail.where(F.col("completed_any_trip"))
    elif completed == "no":
        detail = detail.where(~F.col("completed_any_trip"))
    elif completed != "all":
        raise ValueError("completed must be 'all', 'yes' or 'no'")
    return detail.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(limit)


def new_user_kpis(auth_raw: DataFrame, profiles: DataFrame, trips: DataFrame, as_of=None,
                  days: float = 30) -> DataFrame:
    """Count, verified, recently signed in, completed a trip and linked profiles of recent accounts."""
    detail = new_users_detail(auth_raw, profiles, trips, as_of, days)
    agg = detail.agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("email_confirmed_at").isNotNull()).alias("email_verified"),
        F.count_if(C.since("last_sign_in_at", as_of, 30)).alias("signed_in_30d"),
        F.count_if(F.col("completed_any_trip")).alias("completed_users"),
        F.count_if(F.col("full_name").isNotNull()).alias("linked_profiles"),
    )
    return agg.select(
        "new_users", "email_verified", "signed_in_30d", "completed_users",
        C.safe_pct("completed_users", "new_users").alias("completion_rate"), "linked_profiles",
    )


def new_users_daily(auth_raw: DataFrame, as_of=None, days: float = 30) -> DataFrame:
    """Signups per UTC date among recent accounts."""
    return (
        new_accounts(auth_raw, as_of, days)
        .groupBy(C.utc_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("signups"))
        .orderBy("date")
    )


_LOG_INPUT = ("user_id", "created_at", "status", "actual_distance", "mileage", "start_time", "end_time",
              "start_location", "end_location", "purpose")


def log_trips(trips: DataFrame, as_of=None, days: float = 90) -> DataFrame:
    """Distinct trips of the window with status, completion, distance and duration."""
    t = distinct_trips(lookback_filter(trips, "created_at", as_of, days), *_LOG_INPUT)
    return t.select(
        F.col("id").alias("trip_id"), "user_id", "created_at",
        F.coalesce("status", F.lit("unknown")).alias("status"),
        C.is_completed().alias("is_completed"),
        C.trip_distance().alias("distance"),
        C.trip_duration().alias("duration_mins"),
        "start_location", "end_location", "purpose",
    )


def trip_logs(trips: DataFrame, profiles: DataFrame, auth_raw: DataFrame, as_of=None,
              days: float = 90) -> DataFrame:
    """Trip log rows of the window with owner name, email, phone and tier.

    Fact rows take part in one left join, against the per-user contacts, so
    AQE can split the partitions of a very active owner.
    """
    return with_contacts(log_trips(trips, as_of, days), profiles, auth_raw)


def with_contacts(logs: DataFrame, profiles: DataFrame, auth_raw: DataFrame) -> DataFrame:
    """Trip log rows with their owner's name, email, phone and tier."""
    contacts = owner_contacts(profiles, auth_raw)
    return (
        logs.join(contacts, logs["user_id"] == contacts["_contact_id"], "left")
        .select(
            "trip_id", "user_id", "created_at", "status", "is_completed", "distance", "duration_mins",
            "start_location", "end_location", "purpose", "full_name", "email", "phone_number",
            "subscription_tier",
        )
    )


def period_columns(period: str):
    """``period_start`` and ``period_label`` of a created_at, by UTC day or Monday week."""
    if period == "day":
        start = C.utc_date("created_at")
        return start, F.date_format(start, "yyyy-MM-dd")
    if period == "week":
        start = C.week_start("created_at")
        return start, F.concat(F.lit("Week of "), F.date_format(start, "yyyy-MM-dd"))
    raise ValueError("period must be 'day' or 'week'")


def trip_period_summary(logs: DataFrame, period: str = "day") -> DataFrame:
    """Trips, users, completions, distance and completion rate per period, newest first."""
    start, label = period_columns(period)
    return (
        logs.groupBy(start.alias("period_start"), label.alias("period_label"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_if("is_completed").alias("completed_trips"),
            C.round_decimal(C.exact_sum("distance"), 1).alias("total_distance"),
        )
        .select("*", C.round_half_even(C.safe_pct("completed_trips", "trips"), 1).alias("completion_rate"))
        .orderBy(F.col("period_start").desc())
    )


def trip_log_kpis(logs: DataFrame, period: str = "day") -> DataFrame:
    """Trips, users, completions and mean trips per period with trips."""
    start, _ = period_columns(period)
    agg = logs.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if("is_completed").alias("completed_trips"),
        F.count_distinct(start).alias("_periods"),
    )
    return agg.select(
        "trips", "unique_users", "completed_trips", C.safe_ratio("trips", "_periods").alias("avg_trips_per_period")
    )


def newest_logs(logs: DataFrame, period: str = "day", period_label: str = "all", limit: int = 100) -> DataFrame:
    """The newest log rows of one period label ('all' for every period), ties by trip id."""
    _, label = period_columns(period)
    rows = logs if period_label == "all" else logs.where(label == F.lit(period_label))
    return rows.orderBy(F.col("created_at").desc(), F.col("trip_id").asc()).limit(limit)


def trip_log_details(logs: DataFrame, period: str = "day", period_label: str = "all",
                     limit: int = 100) -> DataFrame:
    """The newest formatted log rows of one period label ('all' for every period)."""
    newest = newest_logs(logs, period, period_label, limit)
    status = F.when(F.col("status").isNull(), F.lit("Unknown")).otherwise(C.title_case(C.strip_ws("status")))
    return newest.select(
        "trip_id",
        F.concat(F.date_format("created_at", "yyyy-MM-dd HH:mm"), F.lit(" UTC")).alias("created_utc"),
        status.alias("status"),
        F.when(F.col("is_completed"), F.lit("Yes")).otherwise(F.lit("No")).alias("completed"),
        F.format_string("%.1f mi", C.round_half_even("distance", 1)).alias("distance_text"),
        F.when(F.col("duration_mins").isNull(), F.lit("-"))
        .otherwise(F.format_string("%.1f min", C.round_half_even("duration_mins", 1))).alias("duration_text"),
        C.dash_if_missing("full_name").alias("full_name"),
        C.dash_if_missing("email").alias("email"),
        C.dash_if_missing("phone_number").alias("phone_number"),
        "created_at",
    ).orderBy(F.col("created_at").desc(), F.col("trip_id").asc()).drop("created_at")


def trips_clean(trips: DataFrame, as_of=None) -> DataFrame:
    """Distinct trips with positive distance and duration, not created after ``as_of``."""
    t = distinct_trips(trips, "user_id", "created_at", "actual_distance", "mileage", "start_time", "end_time")
    return t.select(
        "id", "user_id", "created_at", C.trip_distance().alias("distance"),
        C.trip_duration().alias("duration_min"),
    ).where(
        (F.col("distance") > 0) & F.col("duration_min").isNotNull() & (F.col("created_at") <= C.ts_lit(as_of))
    )
