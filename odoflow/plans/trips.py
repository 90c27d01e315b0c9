"""Trip frames every trip metric starts from.

The trips export holds re-sent copies of some rows (same id, every column
equal). Metrics that count or sum trips first keep one row per id. The copy
removal runs on the narrow projection a metric needs, with a map-side partial
aggregate, so the shuffle carries only those columns; metrics that only count
distinct users skip it because copies cannot change their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C


# A column only normalized trips carry: frames that have it hold one row per id.
NORMALIZED_MARKER = "status_norm"
# The creation month, by which normalized trips are laid out in storage.
STORED_MONTH = "trip_month"


def distinct_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per trip id with ``id`` plus ``columns``.

    Normalized trips (written by the ingest job) are already one row per id and
    skip the copy removal and its shuffle.
    """
    keep = ["id"] + [c for c in dict.fromkeys(columns) if c != "id"]
    if NORMALIZED_MARKER in trips.columns:
        return trips.select(*keep)
    return trips.select(*keep).distinct()


def lookback_filter(df: DataFrame, ts: str, as_of=None, days: float | None = None,
                    start_days: float | None = None, end_days: float | None = None) -> DataFrame:
    """Rows of the last ``days`` (``ts >= as_of - days``, open upper end), or of the
    half-open range ``as_of - start_days <= ts < as_of - end_days``.

    The predicates compare the stored column with literals, so they reach the
    scan. Normalized trips are stored by creation month: for them the months of
    the window are chosen too, so Spark opens no folder outside of it.
    """
    if days is None and (start_days is None or end_days is None):
        raise ValueError("give days, or start_days and end_days")
    first = C.days_before(as_of, days if days is not None else start_days)
    window = F.col(ts) >= first
    by_month = ts == "created_at" and STORED_MONTH in df.columns
    if by_month:
        window &= F.col(STORED_MONTH) >= C.month_start(first)
    if days is None:
        end = C.days_before(as_of, end_days)
        window &= F.col(ts) < end
        if by_month:
            window &= F.col(STORED_MONTH) <= C.month_start(end)
    return df.where(window)


def trip_status_normalize(trips: DataFrame) -> DataFrame:
    """Trips with ``status`` (null -> 'unknown') and ``is_completed`` ('completed' or 'complated',
    whatever the case and padding)."""
    return trips.withColumn("is_completed", C.is_completed()).withColumn(
        "status", F.coalesce(F.col("status"), F.lit("unknown")))


def normalized_trips(trips: DataFrame) -> DataFrame:
    """All 21 stored columns, one row per id, plus the derived trip fields.

    ``distance`` is actual_distance, else mileage, else 0; ``duration_min`` is
    positive minutes or null; ``status_norm`` and ``is_completed`` read the
    status regardless of case and padding; ``trip_month`` partitions storage.
    """
    return trips.distinct().select(
        "*",
        C.trip_distance().alias("distance"),
        C.trip_duration().alias("duration_min"),
        C.status_norm().alias("status_norm"),
        C.is_completed().alias("is_completed"),
        C.month_start("created_at").alias(STORED_MONTH),
    )


ROLLUP_INPUT = ("user_id", "created_at", "actual_distance", "mileage", "start_time", "end_time", "status")


TOTALS_INPUT = ("user_id", "created_at", "actual_distance", "mileage", "start_time", "end_time")
# A column only per-month user totals carry.
MONTHLY_MARKER = "month_trips"


def user_months(trips: DataFrame) -> DataFrame:
    """Per owner and creation month: trips, miles, minutes, first and last trip. Months of a user add up to ``user_totals``."""
    t = distinct_trips(trips, *TOTALS_INPUT)
    return t.groupBy("user_id", C.month_start("created_at").alias(STORED_MONTH)).agg(
        F.count(F.lit(1)).alias(MONTHLY_MARKER),
        F.sum(C.trip_distance()).alias("distance"),
        F.coalesce(F.sum(C.trip_duration()), F.lit(0.0)).alias("duration_min"),
        F.min("created_at").alias("first_trip_at"),
        F.max("created_at").alias("last_trip_at"),
    )


def user_totals(history: DataFrame) -> DataFrame:
    """Per owner: all-time trips, miles, minutes, first and last trip, from trips or from stored ``user_months``."""
    if MONTHLY_MARKER in history.columns:
        months, count, distance, duration = history, F.sum(MONTHLY_MARKER), F.col("distance"), F.col("duration_min")
        first, last = "first_trip_at", "last_trip_at"
    else:
        months, count, distance, duration = (distinct_trips(history, *TOTALS_INPUT), F.count(F.lit(1)), C.trip_distance(),
                                             C.trip_duration())
        first = last = "created_at"
    return months.groupBy("user_id").agg(
        count.alias("trip_count"), F.sum(distance).alias("total_distance"),
        F.coalesce(F.sum(duration), F.lit(0.0)).alias("total_duration_min"),
        F.min(first).alias("first_trip_at"), F.max(last).alias("last_trip_at"),
    )


def user_rollup(trips: DataFrame) -> DataFrame:
    """Per trip owner: counts, totals and first, last and first completed trip times.

    One shuffle of narrow rows keyed by trip id, then a partial-plus-final
    aggregate by user, so a user owning a large share of trips is reduced on
    the map side before it reaches one task.
    """
    t = distinct_trips(trips, *ROLLUP_INPUT)
    done = C.is_completed()
    return t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(done).alias("completed_trips"),
        F.sum(C.trip_distance()).alias("total_distance"),
        F.coalesce(F.sum(C.trip_duration()), F.lit(0.0)).alias("total_duration_min"),
        F.min("created_at").alias("first_trip_at"),
        F.max("created_at").alias("last_trip_at"),
        F.min(F.when(done, F.col("created_at"))).alias("first_completed_trip_at"),
    )


def user_trip_completion(trips: DataFrame) -> DataFrame:
    """Per owner: trips, completed trips, whether any trip completed, first, last and first completed trip."""
    return user_rollup(trips).select(
        "user_id", F.col("trip_count").alias("total_trips"), "completed_trips",
        (F.col("completed_trips") > 0).alias("completed_any_trip"),
        F.col("first_trip_at"), F.col("last_trip_at"), "first_completed_trip_at",
    )
