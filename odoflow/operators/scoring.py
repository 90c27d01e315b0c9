"""Churn, segments and per-user scores.

All per-user figures come from one aggregate keyed by user over distinct
trips; partial aggregation on the map side keeps a very active account from
landing on one task. Global values (the largest user distance, week counts)
are one-row aggregates used as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.operators.activity import engagement_kpis
from odoflow.plans.trips import MONTHLY_MARKER, TOTALS_INPUT, distinct_trips, lookback_filter, user_totals


def _totals(history: DataFrame, as_of) -> DataFrame:
    return user_totals(history).withColumn("days_inactive", C.elapsed_days("last_trip_at", as_of))


def _with_signed_durations(trips: DataFrame, as_of) -> DataFrame:
    t = distinct_trips(trips, *TOTALS_INPUT)
    duration = C.trip_duration("signed")
    return t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(C.trip_distance()).alias("total_distance"),
        F.avg(C.trip_distance()).alias("avg_distance"),
        F.coalesce(F.sum(duration), F.lit(0.0)).alias("total_duration"),
        F.avg(duration).alias("avg_duration"),
        F.max("created_at").alias("last_trip_at"),
    ).withColumn("days_inactive", C.elapsed_days("last_trip_at", as_of))


def users_at_risk(profiles: DataFrame, trips: DataFrame, as_of=None, inactivity_days: int = 14) -> DataFrame:
    """Profiles whose last trip is more than ``inactivity_days`` old, most idle first."""
    t = distinct_trips(trips, "user_id", "created_at", "actual_distance", "mileage")
    per_user = t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        C.round_decimal(C.exact_sum(C.trip_distance()), 1).alias("total_distance"),
        F.max("created_at").alias("last_trip"),
    ).withColumn("days_since_last_trip", C.elapsed_days("last_trip", as_of))
    idle = per_user.where(F.col("days_since_last_trip") > inactivity_days)
    prof = profiles.select(F.col("id").alias("user_id"), "full_name", "phone_number", "subscription_tier")
    return idle.join(prof, "user_id", "inner").select(
        "user_id", "full_name", "phone_number", "subscription_tier", "trip_count", "total_distance",
        "last_trip", "days_since_last_trip",
    ).orderBy(F.col("days_since_last_trip").desc(), F.col("trip_count").desc(), F.col("user_id").asc())


def lapsed_users(trips: DataFrame, as_of=None, long: float = 30, short: float = 7) -> DataFrame:
    """Owners active in the long window but not in the short one.

    A user is lapsed when their latest trip of the long window is older than
    the short window: one aggregate instead of a set difference of two scans.
    """
    recent = lookback_filter(trips, "created_at", as_of, long)
    last = recent.groupBy("user_id").agg(F.max("created_at").alias("_last"))
    return last.where(F.col("_last") < C.days_before(as_of, short)).select("user_id")


def _weekly_growth(window_trips: DataFrame) -> DataFrame:
    """Percent change in trips between the two latest Monday-start weeks (0 with one week)."""
    weekly = window_trips.groupBy(C.week_start("created_at").alias("_week")).agg(F.count(F.lit(1)).alias("_n"))
    last_two = weekly.orderBy(F.col("_week").desc()).limit(2)
    return last_two.agg(
        F.when(
            (F.count(F.lit(1)) == 2) & (F.min_by("_n", "_week") > 0),
            (F.max_by("_n", "_week") - F.min_by("_n", "_week")) * 100.0 / F.min_by("_n", "_week"),
        ).otherwise(F.lit(0.0)).alias("weekly_growth_trend")
    )


def predictive_metrics(trips: DataFrame, as_of=None) -> DataFrame:
    """Lapsed users, churn risk rate, week-on-week growth, engagement score, next-week forecast."""
    window = distinct_trips(lookback_filter(trips, "created_at", as_of, 30), "user_id", "created_at")
    per_user = window.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_trips"), F.max("created_at").alias("_last")
    )
    recent = C.days_before(as_of, 7)
    growth = _weekly_growth(window).scalar()
    agg = per_user.agg(
        F.count_if(F.col("_last") < recent).alias("users_at_risk"),
        F.count(F.lit(1)).alias("_active_30d"),
        F.coalesce(F.sum("_trips"), F.lit(0)).alias("_window_trips"),
        F.count_if(F.col("_last") >= recent).alias("_active_7d"),
    ).select("*", growth.alias("weekly_growth_trend"))
    return agg.select(
        "users_at_risk",
        C.safe_pct("users_at_risk", "_active_30d").alias("churn_risk_rate"),
        "weekly_growth_trend",
        F.least(F.lit(100.0), C.safe_ratio(F.col("_window_trips") * 10.0, "_active_30d")).alias("engagement_score"),
        F.floor(F.col("_active_7d") * (1 + F.col("weekly_growth_trend") / 100.0)).cast("bigint")
        .alias("predicted_active_next_week"),
    )


SEGMENT_RULES = [
    ("Churned", lambda n, i: i > 30),
    ("At Risk", lambda n, i: i > 14),
    ("Power User", lambda n, i: (n >= 20) & (i <= 7)),
    ("Regular", lambda n, i: n >= 10),
    ("Casual", lambda n, i: n >= 5),
]


def user_segments(trips: DataFrame, as_of=None) -> DataFrame:
    """Every trip owner with an activity score and a segment (first matching rule, else New)."""
    per_user = _with_signed_durations(trips, as_of)
    largest = per_user.agg(F.max("total_distance")).scalar()
    n, i = F.col("trip_count"), F.col("days_inactive")
    share = F.when(largest > 0, F.col("total_distance") * 100.0 / largest).otherwise(F.lit(0.0))
    score = 0.4 * n + 0.3 * share + 0.3 * (100 - F.least(i, F.lit(100)))
    segment = F.lit("New")
    for label, rule in reversed(SEGMENT_RULES):
        segment = F.when(rule(n, i), F.lit(label)).otherwise(segment)
    return per_user.select(
        "user_id", "trip_count", "total_distance", "avg_distance", "total_duration", "avg_duration",
        "days_inactive", score.cast("double").alias("activity_score"), segment.alias("segment"),
    )


def user_lifetime_value(history: DataFrame, as_of=None) -> DataFrame:
    """Per-user lifetime figures and estimated value = 0.5 trips + 0.1 miles + 0.2 active days."""
    per_user = _totals(history, as_of)
    days_active = (C.days_between("first_trip_at", "last_trip_at") + 1).cast("bigint")
    return per_user.select(
        "user_id", "trip_count", "total_distance", "total_duration_min",
        "first_trip_at", "last_trip_at", days_active.alias("days_active"),
    ).select(
        "*",
        (F.col("trip_count") / F.col("days_active")).alias("trips_per_day"),
        (F.col("total_distance") / F.col("trip_count")).alias("avg_distance_per_trip"),
        (0.5 * F.col("trip_count") + 0.1 * F.col("total_distance") + 0.2 * F.col("days_active"))
        .alias("estimated_ltv"),
    )


# Churn probability by days since the last trip: upper bound of each step and
# its probability; beyond the last bound the probability is 0.95.
CHURN_STEPS = [(7, 0.05), (14, 0.15), (30, 0.40), (60, 0.75)]


def churn_probability(history: DataFrame, as_of=None) -> DataFrame:
    """Per owner: days inactive and the step-rule churn probability."""
    latest = "last_trip_at" if MONTHLY_MARKER in history.columns else "created_at"
    last = history.groupBy("user_id").agg(F.max(latest).alias("_last"))
    days = C.elapsed_days("_last", as_of)
    prob = F.lit(0.95)
    for bound, p in reversed(CHURN_STEPS):
        prob = F.when(days <= bound, F.lit(p)).otherwise(prob)
    return last.select("user_id", days.alias("days_inactive"), prob.alias("churn_probability"))


def user_engagement_score(history: DataFrame, as_of=None) -> DataFrame:
    """Per-owner 0-100 score from trip volume, frequency, recency and distance (rounded to 0.1)."""
    per_user = _totals(history, as_of)
    n, x = F.col("trip_count"), F.col("total_distance")
    d = (C.days_between("first_trip_at", "last_trip_at") + 1).cast("bigint")
    i = F.col("days_inactive")
    score = (
        30 * F.least(n / 50.0, F.lit(1.0))
        + 25 * F.least(n * 10.0 / F.greatest(d, F.lit(1)), F.lit(1.0))
        + 25 * F.greatest(F.lit(0.0), (30 - i) / 30.0)
        + 20 * F.least(x / 1000.0, F.lit(1.0))
    )
    return per_user.select(
        "user_id", n.alias("trips"), d.alias("days_active"), i.alias("days_inactive"), "total_distance",
        C.round_half_even(score, 1).alias("engagement_score"),
    )


def metric_alerts(profiles: DataFrame, trips: DataFrame, as_of=None) -> DataFrame:
    """One row per alert rule that fires on the headline metrics (zero to four rows)."""
    engagement = engagement_kpis(profiles, trips, as_of)
    predictive = predictive_metrics(trips, as_of)
    forecast = predictive.select(F.struct("churn_risk_rate", "weekly_growth_trend")).scalar()
    metrics = engagement.select(
        "total_users", "engagement_rate",
        forecast["churn_risk_rate"].alias("churn_risk_rate"),
        forecast["weekly_growth_trend"].alias("weekly_growth_trend"),
    )
    rules = [
        ("low_engagement", "engagement_rate", F.col("engagement_rate") < 20),
        ("high_churn_risk", "churn_risk_rate", F.col("churn_risk_rate") > 30),
        ("negative_growth", "weekly_growth_trend", F.col("weekly_growth_trend") < -10),
        ("no_users", "total_users", F.coalesce("total_users", F.lit(0)) == 0),
    ]
    fired = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(alert).alias("alert"), F.lit(metric).alias("metric"),
                              F.col(metric).cast("double").alias("value")))
        for alert, metric, cond in rules
    ]))
    return metrics.select(F.inline(fired))
