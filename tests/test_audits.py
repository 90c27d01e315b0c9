"""Audits, purchase credits, linked accounts and personal records, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from odoflow.jobs import accounts, scoring
from odoflow.operators import audits, budget, persons
from odoflow.operators.attribution import purchases_by_feature

START = dt.datetime(2025, 3, 1, 22, tzinfo=dt.timezone.utc)


def test_overlaps_equal_a_check_of_all_pairs_also_over_several_days(spark):
    draw = random.Random(6)
    rows = []
    for i in range(150):
        begin = draw.randrange(0, 12_000, 30)
        length = draw.choice([0, -30, 30, 60, 90, 400, 3_000])
        rows.append((f"t{i:03d}", f"u{i % 3}", START + dt.timedelta(minutes=begin), START + dt.timedelta(minutes=begin + length), 1.0))
    odd = [("x1", "u0", None, START, 1.0), ("x2", None, START, START + dt.timedelta(days=90), None)]
    schema = "id string, user_id string, start_time timestamp, end_time timestamp, reimbursement double"
    found = audits.overlapping_trips(spark.createDataFrame(rows + rows[:9] + odd, schema).repartition(3)).collect()

    minutes = {r[0]: set(range(int((r[2] - START).total_seconds()) // 60, int((r[3] - START).total_seconds()) // 60)) for r in rows}
    expected = {}
    for trip, user, *_ in rows:
        others = [r[0] for r in rows if r[1] == user and r[0] != trip and minutes[trip] & minutes[r[0]]]
        if others:
            expected[trip] = (len(others), len(minutes[trip] & set().union(*(minutes[o] for o in others))))
    assert {r.id: (r.overlapping_trips, pytest.approx(r.overlap_minutes)) for r in found} == expected


def test_accounts_linked_through_a_long_chain_are_one_person(spark):
    chain = [(f"a{i:02d}", f"  Mail{i}@x.org\n", f"+1 ({i + 1})") for i in range(40)] + [(f"a{i + 1:02d}", None, f"1-{i + 1}") for i in range(40)]
    lone = [("z1", " ", "n/a"), ("z2", None, None), (None, "mail3@x.org", None)]
    found = {r.user_id: (r.person_id, r.accounts) for r in persons.linked_accounts(spark.createDataFrame(chain + lone, "id string, email string, phone string")).collect()}
    assert found == {**{f"a{i:02d}": ("a00", 41) for i in range(41)}, "z1": ("z1", 1), "z2": ("z2", 1)}


def test_purchases_are_counted_per_feature(spark):
    rows = [("p1", "export", 2.0), ("p2", "export", 4.0), ("p3", None, None)]
    found = purchases_by_feature(spark.createDataFrame(rows, "purchase_id string, feature string, hours_to_purchase double")).collect()
    assert {tuple(r) for r in found} == {("export", 2, 3.0), (None, 1, None)}


def test_personal_records_hold_every_stored_value_of_chosen_users_only(spark, odd_dir):
    stored = {name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in accounts.PERSONAL_TABLES}
    chosen = {r.id for r in stored["profiles"].where("lower(trim(subscription_tier)) = 'trial'").collect()} or {
        r.id for r in stored["profiles"].limit(3).collect()}
    found = accounts.account_data_export(spark, odd_dir, F.col("id").isin(list(chosen))).collect()
    owners = {r.id: r.user_id for r in stored["trips"].collect()}

    def owner(name, row):
        given = row["id"] if name in ("profiles", "auth_users") else row["user_id"]
        return owners.get(row["trip_id"]) if name in persons.EXPENSE_TABLES and not (given or "").strip() else given

    expected = sorted((owner(name, r), name, r.id) for name, table in stored.items() for r in table.collect() if owner(name, r) in chosen)
    assert sorted((r.user_id, r.table_name, r.record_id) for r in found) == expected and chosen <= {r.user_id for r in found}
    for name, table in stored.items():
        texts = [(r.record,) for r in found if r.table_name == name]
        if texts:
            back = spark.createDataFrame(texts, "record string").select(F.from_json("record", table.schema).alias("r")).select("r.*")
            wanted = table.where(F.col("id").isin([json.loads(t)["id"] for t, in texts]))
            assert back.exceptAll(wanted).isEmpty()


def test_forecast_reimbursements_beat_repeating_the_last_month(spark, sf001):
    as_of = "2025-12-02T00:00:00Z"
    found = scoring.reimbursement_forecast(spark, sf001, as_of)
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    truth = trips.dropDuplicates(["id"]).where("created_at >= '2025-12-02' and created_at < '2026-01-01'").groupBy("user_id").agg(
        F.sum(F.coalesce("reimbursement", F.lit(0.0))).alias("paid"))
    last = budget.described_users(budget.paid_days(trips, as_of, 0), [0]).select("user_id", "paid_30")
    sums = found.join(last, "user_id").join(truth, "user_id", "left").fillna(0.0).agg(
        F.count("*").alias("n"), F.sum("expected_reimbursement").alias("expected"), F.sum("paid").alias("paid"),
        F.avg(F.abs(F.col("expected_reimbursement") - F.col("paid"))).alias("error"), F.avg(F.abs(F.col("paid_30") - F.col("paid"))).alias("naive")).first()
    print(sums)
    assert sums.n == found.count() > 0 and sums.error < sums.naive
    assert found.where("expected_reimbursement is null or expected_reimbursement < 0 or isnan(expected_reimbursement)").isEmpty()


def test_without_trips_nothing_is_forecast(spark, sf001):
    none = spark.read.parquet(f"{sf001}/trips.parquet").where("false")
    as_of = "2025-12-02T00:00:00Z"
    assert budget.expected_reimbursements(none, budget.train_reimbursement_model(none, as_of), as_of).isEmpty()
