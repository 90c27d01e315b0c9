"""Edge cases on hand-built input: empty tables and degenerate values."""

from __future__ import annotations

import datetime as dt

import pytest

from odoflow.operators import activity, destinations, expenses, fuel, leaderboards, quality, revenue, scoring
from odoflow.plans.ledger import expense_ledger_core
from odoflow.sources import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 12, 20, 10, tzinfo=UTC)


@pytest.fixture(scope="module")
def empty(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in schemas.DECLARED.items()}


def test_headline_figures_on_empty_tables(spark, empty):
    stats = activity.trip_statistics(empty["trips"]).collect()
    assert len(stats) == 1 and stats[0].total_trips == 0 and stats[0].avg_speed_mph == 0.0
    eng = activity.engagement_kpis(empty["profiles"], empty["trips"]).first()
    assert (eng.total_users, eng.engagement_rate, eng.activity_score) == (0, 0.0, 0)
    rev = revenue.revenue_kpis(empty["profiles"]).first()
    assert float(rev.mrr) == 0.0 and rev.arpu == 0.0 and rev.paying_share == 0.0
    assert [r.users for r in revenue.revenue_by_tier(empty["profiles"]).collect()] == [0] * 5
    pred = scoring.predictive_metrics(empty["trips"]).first()
    assert (pred.users_at_risk, pred.churn_risk_rate, pred.weekly_growth_trend) == (0, 0.0, 0.0)
    comp = quality.completeness_score(empty["trips"]).first()
    assert (comp.completeness, comp.strict_completeness) == (0.0, 0.0)
    assert [r.rule for r in quality.quality_recommendations(empty["trips"]).collect()] == ["low_completeness"]
    assert leaderboards.top_active_users(empty["trips"], empty["profiles"], empty["auth_users"]).count() == 0
    assert scoring.user_segments(empty["trips"]).count() == 0


def test_places_on_empty_and_degenerate_input(spark, empty):
    clean = destinations.destinations_clean(empty["global_destinations"])
    kpi = destinations.destination_kpis(clean).first()
    assert (kpi.places, kpi.total_usage, kpi.avg_usage, kpi.most_used) == (0, 0, 0.0, None)
    assert destinations.destination_extremes(clean).count() == 0
    assert [r.places for r in destinations.destination_usage_bins(clean).collect()] == [0] * 5


def test_expenses_on_empty_sources(spark, empty):
    core = expense_ledger_core(empty["gas_expenses"], empty["maintenance_expenses"], empty["custom_expenses"],
                               None, empty["trips"])
    kpis = expenses.expense_kpis(core).first()
    assert (kpis.records, kpis.total_amount, kpis.avg_amount, kpis.receipt_rate) == (0, 0.0, 0.0, 0.0)
    assert [(r.expense_type, r.share) for r in expenses.expense_type_share(core).collect()] == [
        ("Gas", 0.0), ("Maintenance", 0.0), ("Custom", 0.0), ("Trip", 0.0)]
    assert expenses.top_spenders(core, empty["profiles"]).count() == 0


def _fuel_frame(spark, rows):
    return spark.createDataFrame(
        [(f"t{i}", "u", T0, d, f, d / f if f > 0 else 0.0, f * 3.5, f * 3.5 / d if d else None)
         for i, (d, f) in enumerate(rows)],
        "id string, user_id string, created_at timestamp, distance double, fuel double, mpg double, "
        "fuel_cost double, cost_per_mile double",
    )


def test_fuel_with_equal_values_and_single_trip(spark):
    same = _fuel_frame(spark, [(30.0, 1.0), (60.0, 2.0), (15.0, 0.5)])
    bins = fuel.mpg_histogram(same, 4).collect()
    assert [r.trips for r in bins] == [3, 0, 0, 0] and bins[0].lower == bins[0].upper == 30.0
    trend = fuel.fuel_cost_trend(_fuel_frame(spark, [(10.0, 1.0)])).first()
    assert (trend.n, trend.slope, trend.intercept, trend.r2) == (1, None, None, None)
    flat_x = fuel.fuel_cost_trend(_fuel_frame(spark, [(10.0, 1.0), (10.0, 2.0)])).first()
    assert flat_x.slope is None
    assert fuel.mpg_histogram(_fuel_frame(spark, [(0.0, 0.0)]), 20).count() == 0


def test_zero_distance_trip_has_no_cost_per_mile(spark):
    trips = spark.createDataFrame(
        [("a", "u", T0, 0.0, None, 2.0), ("b", "u", T0, None, 12.0, 0.0), ("a", "u", T0, 0.0, None, 2.0)],
        "id string, user_id string, created_at timestamp, actual_distance double, mileage double, fuel_used double")
    rows = {r.id: r for r in fuel.fuel_efficiency(trips).collect()}
    assert len(rows) == 2
    assert rows["a"].cost_per_mile is None and rows["a"].mpg == 0.0 and rows["a"].fuel_cost == 7.0
    assert rows["b"].mpg == 0.0 and rows["b"].cost_per_mile == 0.0
