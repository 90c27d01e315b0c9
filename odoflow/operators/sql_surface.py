"""Metrics callable from Spark SQL.

``register_sql_surface`` registers the tables and the per-user statistics as
temporary views, and SQL functions over them:

* ``active_users(days)`` -- distinct trip owners of the last ``days`` days;
* ``user_lifecycle_counts(days_back)`` -- total, active, new and churned profiles;
* ``top_profiles_by_trips(lim)`` -- the profile leaderboard;
* ``cohort_retention_monthly()`` -- monthly signup cohort retention.

The clock is fixed when the functions are registered. Table-function
parameters are used in projections, never inside aggregates, so the bodies
decorrelate into plain joins. The scalar ``active_users`` keeps its argument
as a one-row relation that Spark broadcasts into a nested-loop join; with one
row on the broadcast side that join is a filter over the trips scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.operators.activity import user_trip_stats
from odoflow.session import as_micros


# Profiles are ranked within so many groups first; only the best of each meet in one task.
RANKING_GROUPS = 1024


def _functions(as_of_micros: int) -> list[str]:
    now = f"timestamp_micros({as_of_micros}L)"
    return [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION active_users(days INT) RETURNS BIGINT
        RETURN (SELECT count(DISTINCT user_id) FROM trips
                WHERE created_at >= {now} - make_dt_interval(days))""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION user_lifecycle_counts(days_back INT)
        RETURNS TABLE (total_users BIGINT, active_users BIGINT, new_users BIGINT, churned_users BIGINT)
        RETURN SELECT count(*), count_if(last_trip >= since), count_if(created_at >= since),
                      count_if(last_trip IS NULL OR last_trip < since)
               FROM (SELECT p.created_at, t.last_trip, {now} - make_dt_interval(days_back) AS since
                     FROM profiles p
                     LEFT JOIN (SELECT user_id, max(created_at) AS last_trip FROM trips GROUP BY user_id) t
                       ON p.id = t.user_id)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION top_profiles_by_trips(lim INT)
        RETURNS TABLE (user_id STRING, full_name STRING, trip_count BIGINT, total_distance DOUBLE,
                       last_trip_date TIMESTAMP, trips_per_week DOUBLE)
        RETURN SELECT user_id, full_name, trip_count, total_distance, last_trip_date, trips_per_week
               FROM (SELECT b.*, row_number() OVER (ORDER BY trip_count DESC, user_id) AS rank
                     FROM (SELECT s.*, lim AS keep, row_number() OVER (PARTITION BY pmod(xxhash64(user_id), {RANKING_GROUPS})
                                                                       ORDER BY trip_count DESC, user_id) AS group_rank
                     FROM (SELECT p.id AS user_id, p.full_name, coalesce(t.trips, 0) AS trip_count,
                                  coalesce(t.distance, 0D) AS total_distance, t.last_trip AS last_trip_date,
                                  CASE WHEN t.trips IS NULL THEN 0D ELSE t.trips / greatest(1,
                                    floor(floor((unix_micros({now}) - unix_micros(t.first_trip)) / 86400000000D) / 7))
                                  END AS trips_per_week
                           FROM profiles p
                           LEFT JOIN (SELECT user_id, count(*) AS trips,
                                             sum(coalesce(actual_distance, mileage, 0D)) AS distance,
                                             min(created_at) AS first_trip, max(created_at) AS last_trip
                                      FROM (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage
                                            FROM trips)
                                      GROUP BY user_id) t
                             ON p.id = t.user_id) s) b
                     WHERE group_rank <= keep)
               WHERE rank <= keep""",
        """CREATE OR REPLACE TEMPORARY FUNCTION cohort_retention_monthly()
        RETURNS TABLE (cohort_month DATE, month_number INT, users_count BIGINT, retention_rate DOUBLE)
        RETURN SELECT a.cohort_month, a.month_number, a.users_count, 100D * a.users_count / c.size
               FROM (SELECT cohort_month, month_number, count(*) AS users_count
                     FROM (SELECT DISTINCT p.id, trunc(to_date(p.created_at), 'MM') AS cohort_month,
                                  CAST((year(t.created_at) * 12 + month(t.created_at))
                                     - (year(p.created_at) * 12 + month(p.created_at)) AS INT) AS month_number
                           FROM trips t JOIN profiles p ON t.user_id = p.id)
                     GROUP BY cohort_month, month_number) a
               JOIN (SELECT trunc(to_date(created_at), 'MM') AS cohort_month, count(*) AS size
                     FROM profiles GROUP BY 1) c
                 ON a.cohort_month = c.cohort_month""",
    ]


def register_sql_surface(spark: SparkSession, profiles: DataFrame, trips: DataFrame, as_of=None) -> None:
    """Register the views ``profiles``, ``trips`` and ``user_trip_stats`` and the metric functions."""
    profiles.createOrReplaceTempView("profiles")
    trips.createOrReplaceTempView("trips")
    user_trip_stats(profiles, trips).createOrReplaceTempView("user_trip_stats")
    for statement in _functions(as_of_micros=as_micros(as_of)):
        spark.sql(statement)
