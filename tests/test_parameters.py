"""Parameter paths of the jobs, checked against their default outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from odoflow.jobs import accounts, signals, trips
from odoflow.operators import logs as log_ops
from odoflow.operators import signals as signal_ops
from odoflow.sources import TableSource


def test_new_users_completion_filter_splits_the_list(spark, sf001):
    every = {r.id: r.completed_any_trip for r in accounts.new_users(spark, sf001, limit=10_000).collect()}
    done = {r.id for r in accounts.new_users(spark, sf001, completed="yes", limit=10_000).collect()}
    not_done = {r.id for r in accounts.new_users(spark, sf001, completed="no", limit=10_000).collect()}
    assert done == {k for k, v in every.items() if v} and not_done == {k for k, v in every.items() if not v}


def test_weekly_periods_add_up_the_daily_ones(spark, sf001):
    daily = trips.trip_period_summary(spark, sf001, period="day").collect()
    weekly = trips.trip_period_summary(spark, sf001, period="week").collect()
    assert sum(r.trips for r in daily) == sum(r.trips for r in weekly)
    assert all(r.period_label == "Week of " + r.period_start.isoformat() for r in weekly)
    assert all(r.period_start.weekday() == 0 for r in weekly)
    kpis = trips.trip_log_kpis(spark, sf001, period="week").first()
    assert kpis.avg_trips_per_period == kpis.trips / len(weekly)


def test_trip_log_details_of_one_period(spark, sf001):
    label = trips.trip_period_summary(spark, sf001).first().period_label
    rows = trips.trip_log_details(spark, sf001, period_label=label, limit=10_000).collect()
    assert rows and all(r.created_utc.startswith(label) for r in rows)


def test_short_windows_bucket_signals_by_hour(spark, sf001):
    hourly = signals.signal_timeline(spark, sf001, days=7).collect()
    assert hourly and any(r.bucket_start.hour != 0 for r in hourly)
    events = signal_ops.facet_filter(signals.events_core(TableSource(spark, sf001), days=7), {})
    assert sum(r.events for r in hourly) == events.where(F.col("event_ts").isNotNull()).count()


def test_log_window_length_is_respected(spark, sf001):
    src = TableSource(spark, sf001)
    short = log_ops.log_trips(src.trips, days=7).count()
    long = log_ops.log_trips(src.trips, days=90).count()
    assert 0 < short < long
