"""Hand-worked examples on small made-up rows."""

from __future__ import annotations

import datetime as dt


from odoflow.functions import columns as C
from odoflow.operators import destinations, quality, revenue, scoring
from odoflow.plans.ledger import trip_expenses_harmonize
from odoflow.sources import schemas

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)


def trips_frame(spark, rows):
    """Made-up trips: dicts of the columns that matter, the rest null."""
    full = [{**{c: None for c in schemas.TRIP_COLUMNS}, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.TRIP_COLUMNS) for r in full], schemas.TRIPS)


def test_format_examples(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.5,), (59.9,), (60.0,), (135.7,)], "m double")
    assert [r[0] for r in df.select(C.format_duration("m")).collect()] == ["N/A", "0m", "<1m", "59m", "1h 0m", "2h 15m"]
    df = spark.createDataFrame([(999.0,), (1500.0,), (999999.0,), (-5000.0,)], "x double")
    assert [r[0] for r in df.select(C.format_compact_number("x")).collect()] == ["999", "1.5K", "1000.0K", "-5000"]


def test_churn_steps(spark):
    ages = [7, 8, 30, 60, 61]
    trips = trips_frame(spark, [{"id": f"t{d}", "user_id": f"u{d}", "created_at": AS_OF - dt.timedelta(days=d, hours=1)}
                                for d in ages])
    got = {r.user_id: r.churn_probability for r in scoring.churn_probability(trips, AS_OF).collect()}
    assert [got[f"u{d}"] for d in ages] == [0.05, 0.15, 0.40, 0.75, 0.95]


def test_engagement_score_example(spark):
    last = AS_OF - dt.timedelta(days=15, hours=1)
    first = last - dt.timedelta(days=499)
    rows = [{"id": f"t{i}", "user_id": "u", "actual_distance": 20.0,
             "created_at": first + (last - first) * i / 24} for i in range(25)]
    row = scoring.user_engagement_score(trips_frame(spark, rows), AS_OF).first()
    assert (row.trips, row.days_active, row.days_inactive, row.total_distance) == (25, 500, 15, 500.0)
    assert row.engagement_score == 50.0


def test_revenue_example(spark):
    profiles = spark.createDataFrame([("a", "free"), ("b", "basic"), ("c", "basic"), ("d", "Premium"), ("e", None)],
                                     "id string, subscription_tier string")
    r = revenue.revenue_kpis(profiles).first()
    assert (float(r.mrr), float(r.arr), r.paying_users, r.paid_tiers) == (19.98, 239.76, 2, 1)
    assert abs(r.arpu - 3.996) < 1e-9


def test_completeness_example(spark):
    rows = [{"id": f"t{i}", "user_id": "u", "created_at": AS_OF, "start_location": "a", "end_location": "b",
             "purpose": "p", "mileage": 1.0, "actual_distance": 1.0, "fuel_used": fuel}
            for i, fuel in enumerate([None, 0.0, 5.0])]
    r = quality.completeness_score(trips_frame(spark, rows)).first()
    assert abs(r.completeness - 100 * 17 / 18) < 1e-9 and abs(r.strict_completeness - 100 * 16 / 18) < 1e-9


def test_usage_bins_example(spark):
    places = spark.createDataFrame([(f"p{u}", 1.0, 1.0, u) for u in (0, 1, 5, 25)],
                                   "id string, latitude double, longitude double, usage_count bigint")
    bins = {r.bin: r.places for r in destinations.destination_usage_bins(places).collect()}
    assert bins == {0: 1, 1: 1, 2: 1, 3: 0, 4: 1}


def test_trip_expense_amount_resolution(spark):
    trips = trips_frame(spark, [{"id": "trip", "user_id": "owner"}])
    with_cost = spark.createDataFrame([("e1", "trip", None, AS_OF, -5.0, 2.0, 3.0)],
                                      "id string, trip_id string, user_id string, created_at timestamp, "
                                      "cost double, quantity double, unit_price double")
    r = trip_expenses_harmonize(with_cost, trips).first()
    assert (r.amount, r.user_id, r.expense_subtype) == (6.0, "owner", "Trip Expense")
    amount_first = spark.createDataFrame([("e2", "x", "u", AS_OF, None, 7.0)],
                                         "id string, trip_id string, user_id string, created_at timestamp, "
                                         "amount double, cost double")
    assert trip_expenses_harmonize(amount_first, trips).first().amount is None
