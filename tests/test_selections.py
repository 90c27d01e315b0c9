"""Filtered reports, experiment results and stored profile updates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.jobs import builds, selections
from odoflow.operators.signals import experiment_results
from odoflow.sources import open_source


def test_experiment_results(spark):
    # Made-up events: who saw which variant when, and who bought.
    day = lambda n: dt.datetime(2025, 5, n, tzinfo=dt.timezone.utc)
    bought = "premium_purchase_completed"
    events = spark.createDataFrame([
        ("e1", "u1", day(1), "seen", "price", "control"), ("e2", "u1", day(2), "seen", "price", "b"),
        ("e3", "u2", day(1), "seen", "price", "control"), ("e4", "u2", day(3), bought, None, None),
        ("e5", "u3", day(4), "seen", "price", "b"), ("e6", "u3", day(3), bought, None, None),
        ("e7", "u4", day(4), bought, "price", "b"),
        ("e8", "u5", day(4), "seen", "price", " "), ("e9", None, day(4), "seen", "price", "b"),
        ("f1", "u6", day(4), "seen", "alone", "x"), ("f2", "u7", None, "seen", "price", "b"),
    ], "id string, user_id string, event_ts timestamp, event_name string, experiment_name string, experiment_variant string")
    rows = {tuple(r[:2]): tuple(r[2:]) for r in experiment_results(events).collect()}
    assert rows == {("price", "control"): (2, 1, 50.0, None, None), ("price", "b"): (2, 1, 50.0, 0.0, 0.0),
                    ("alone", "x"): (1, 0, 0.0, None, None)}


def test_experiment_score(spark):
    # Made-up: 1 of 4 users converts in control, 3 of 4 in the other variant.
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{v}{i}", f"{v}{i}", at, "premium_purchase_completed" if i < n else "seen", "x", v)
            for v, n in (("control", 1), ("b", 3)) for i in range(4)]
    events = spark.createDataFrame(rows, "id string, user_id string, event_ts timestamp, event_name string,"
                                         " experiment_name string, experiment_variant string")
    other = experiment_results(events).where("experiment_variant = 'b'").first()
    assert other.control_diff == 50.0
    assert math.isclose(other.z_score, 0.5 / math.sqrt(0.25 * 0.5))


def test_profiles_update_repairs_tiers_once(spark, sf001, scratch_dir):
    before = {r.id: r for r in open_source(spark, sf001).profiles.collect()}
    after = {r.id: r for r in builds.profiles_update(spark, sf001, out_dir=f"{scratch_dir}/first").collect()}
    assert after.keys() == before.keys()
    changed = [i for i in before if before[i] != after[i]]
    assert changed and all(after[i].subscription_tier == before[i].subscription_tier.strip().lower() for i in changed)
    assert all(r.subscription_tier is None or r.subscription_tier == r.subscription_tier.strip().lower() for r in after.values())
    again = builds.profiles_update(spark, sf001, F.lit(False), {}, out_dir=f"{scratch_dir}/first")
    assert again.where(F.col("subscription_tier") != F.lower(C.strip_ws("subscription_tier"))).isEmpty()


def test_profiles_update_needs_a_condition(spark, sf0001):
    with pytest.raises(ValueError):
        builds.profiles_update(spark, sf0001, assignments={"full_name": F.lit("x")})


def _csv(spark, path):
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def test_signal_report_filters_rows_and_summaries(spark, sf001, scratch_dir):
    everything = builds.upgrade_events_build(spark, sf001, out_dir=f"{scratch_dir}/all").toPandas()
    wanted = everything[(everything.event_family == "Upgrade Intent") & everything.platform.isin(["ios", "iOS", "android"])]
    rows = selections.filtered_signal_report(spark, sf001, out_dir=f"{scratch_dir}/report").toPandas()
    assert set(rows.id) == set(wanted.id) and len(rows) == len(wanted) < len(everything)
    assert not rows.isnull().values.any()
    report = _csv(spark, f"{scratch_dir}/report/report")
    assert report.columns == list(selections.SIGNAL_HEADERS.values()) and report.count() == len(rows)
    assert int(_csv(spark, f"{scratch_dir}/report/kpis").first()["total_events"]) == len(rows)


@pytest.mark.parametrize("receipt", ["all", "yes", "no"])
def test_expense_report_filters_rows(spark, sf001, scratch_dir, receipt):
    everything = builds.expense_ledger_build(spark, sf001, out_dir=f"{scratch_dir}/all").toPandas()
    wanted = everything[everything.expense_type.isin(["Gas"])]
    if receipt != "all":
        wanted = wanted[wanted.has_receipt == (receipt == "yes")]
    rows = selections.filtered_expense_report(spark, sf001, types=["Gas"], tiers=[], receipt=receipt,
                                              out_dir=f"{scratch_dir}/report").toPandas()
    assert sorted(rows.id) == sorted(wanted.id) and len(rows)
    assert _csv(spark, f"{scratch_dir}/report/report").count() == len(rows)
