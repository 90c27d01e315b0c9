"""Properties that hold whatever the data: partition independence, orderings, coverage and totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from odoflow.jobs import activity, expenses, scoring, signals, trips
from odoflow.operators.signals import facet_filter
from odoflow.plans.events import upgrade_events
from odoflow.sources import TableSource


def test_segments_cover_each_owner_once(spark, sf001):
    seg = scoring.user_segments(spark, sf001)
    owners = spark.read.parquet(f"{sf001}/trips.parquet").select("user_id").distinct().count()
    assert seg.count() == owners == seg.select("user_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {
        "Churned", "At Risk", "Power User", "Regular", "Casual", "New"}


def test_type_totals_add_up_to_ledger_total(spark, sf001):
    share = expenses.expense_type_share(spark, sf001).collect()
    total = expenses.expense_kpis(spark, sf001).first().total_amount
    assert abs(sum(r.total_amount for r in share) - total) < 1e-6
    assert abs(sum(r.share for r in share) - 100) < 1e-6


def test_category_totals_equal_trip_totals(spark, sf001):
    summary = trips.purpose_category_summary(spark, sf001).collect()
    stats = activity.trip_statistics(spark, sf001).first()
    assert sum(r.trips for r in summary) == stats.total_trips
    assert abs(sum(r.total_distance for r in summary) - stats.total_distance) < 1e-6


def test_weekday_and_hour_dimensions_sum_to_window(spark, sf001):
    rows = activity.trips_by_weekday_and_hour(spark, sf001).collect()
    by_dim = {}
    for r in rows:
        by_dim[r.dimension] = by_dim.get(r.dimension, 0) + r.trips
    assert by_dim["weekday"] == by_dim["hour"] == activity.trip_statistics(spark, sf001).first().trips_this_month


def test_enrichment_keeps_row_count(spark, sf001):
    src = TableSource(spark, sf001)
    logs = trips.trip_logs(spark, sf001)
    distinct = src.trips.where(F.col("created_at") >= F.lit("2025-10-03 00:00:00").cast("timestamp")).select("id").distinct()
    assert logs.count() == distinct.count()
    events = upgrade_events(src.upgrade_intent_log, src.profiles, src.auth_users, days=None)
    assert events.count() == src.upgrade_intent_log.select("id").distinct().count()


def test_facet_filter_empty_list_means_no_filter(spark, sf001):
    events = signals.events(TableSource(spark, sf001))
    assert facet_filter(events, {"platform": []}).count() == events.count()
    ios = facet_filter(events, {"platform": ["ios"]}).count()
    assert ios == events.where(F.col("platform") == "ios").count()


def test_lifecycle_counts_partition_profiles(spark, sf001):
    r = activity.user_lifecycle_counts(spark, sf001).first()
    assert r.active_users + r.churned_users == r.total_users


def test_approximate_distinct_users_within_five_percent(spark, sf001):
    approx = activity.active_users_approx(spark, sf001).collect()
    t = spark.read.parquet(f"{sf001}/trips.parquet").where(F.col("created_at") >= F.lit("2025-01-01 00:00:00").cast("timestamp"))
    exact = {r[0]: r[1] for r in t.groupBy(F.to_date("created_at")).agg(F.count_distinct("user_id")).collect()}
    exact[None] = t.select("user_id").distinct().count()
    within = sum(1 for r in approx if abs(r.approx_active_users - exact[r.date]) <= 0.05 * exact[r.date])
    assert within >= 0.95 * len(approx)
    whole = [r for r in approx if r.date is None][0]
    assert abs(whole.approx_active_users - exact[None]) <= 0.05 * exact[None]


def test_split_activity_views_agree_with_the_combined_one(spark, sf001):
    from odoflow.operators import activity as ops
    t = TableSource(spark, sf001).trips
    combined = {(r.dimension, r.sort_key): r.trips for r in ops.trips_by_weekday_and_hour(t).collect()}
    assert {("weekday", r.weekday_number): r.trips for r in ops.trips_by_weekday(t).collect()} == \
        {k: v for k, v in combined.items() if k[0] == "weekday"}
    assert {("hour", r.hour): r.trips for r in ops.trips_by_hour(t).collect()} == \
        {k: v for k, v in combined.items() if k[0] == "hour"}
    rates = ops.trip_rate_kpis(t).first()
    assert rates.trips_per_day == activity.trip_statistics(spark, sf001).first().total_trips / 30


def test_table_scan_filters_orders_and_limits(spark, sf001):
    from odoflow.sources.tables import table_scan
    from odoflow.sources import schemas
    df = table_scan(spark, f"{sf001}/trips.parquet", schema=schemas.TRIPS, columns=["id", "created_at"],
                    filters=[F.col("created_at") >= F.lit("2025-12-01 00:00:00").cast("timestamp")],
                    order=[F.col("created_at").desc(), "id"], limit=5)
    rows = df.collect()
    assert len(rows) == 5 and rows == sorted(rows, key=lambda r: (-r.created_at.timestamp(), r.id))


def test_trip_completion_matches_rollup(spark, sf001):
    from odoflow.plans.trips import user_rollup, user_trip_completion
    t = TableSource(spark, sf001).trips
    done = {r.user_id: (r.total_trips, r.completed_any_trip) for r in user_trip_completion(t).collect()}
    assert all(done[r.user_id] == (r.trip_count, r.completed_trips > 0) for r in user_rollup(t).collect())
