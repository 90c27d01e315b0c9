"""Queries without reference SQL, checked by round trips and brute-force versions in Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from odoflow.jobs import activity, reports, scoring, signals, trips
from odoflow.sinks.reports import csv_export
from odoflow.sources import TableSource
from tests.frames import compare, spark_rows

UTC = dt.timezone.utc


def test_csv_export_round_trip_keeps_odd_text(spark, scratch_dir):
    # Made-up rows with quotes, commas, line breaks and padding.
    rows = [("a", 'say "hi", then go', 1.5), ("b", "  padded  ", None), ("c", "two\nlines", -2.0), ("d", None, 0.0)]
    df = spark.createDataFrame(rows, "k string, text string, v double")
    path = f"{scratch_dir}/out"
    assert csv_export(df, path) == len(rows) and csv_export(df.where("k = 'none'"), f"{scratch_dir}/empty") == 0
    assert csv_export(df.limit(0), f"{scratch_dir}/nothing") == 0
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(df.schema).csv(path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_dashboard_refresh_tables_equal_direct_jobs(spark, sf0001, scratch_dir):
    """The refresh reads trips normalized once; every table equals the job run on the raw export."""
    manifest = reports.dashboard_snapshot_refresh(spark, sf0001, f"{scratch_dir}/dash")
    written = {r.name: (r.path, r.rows) for r in manifest.collect()}
    assert set(written) == set(reports.DASHBOARD_METRICS)
    for name in reports.DASHBOARD_METRICS:
        direct = reports.DASHBOARD_METRICS[name](spark, sf0001)
        stored = spark.read.parquet(written[name][0]).select(*direct.columns)
        assert not compare(spark_rows(direct)[1], spark_rows(stored)[1]), name
        assert written[name][1] == direct.count()


def test_profile_report_is_one_document_with_every_section(spark, sf0001, scratch_dir):
    doc = reports.database_profile_report(spark, sf0001, f"{scratch_dir}/report")
    files = [f for f in os.listdir(f"{scratch_dir}/report") if f.endswith(".json")]
    assert len(files) == 1 and doc.count() == 1
    row = json.loads(open(f"{scratch_dir}/report/{files[0]}").readline())
    assert {"generated_at", "inventory", "columns", "numeric", "dates", "relationships"} <= set(row)
    assert len(row["inventory"]) == 12 and sum(1 for t in row["inventory"] if t["exists"]) == 10


def test_csv_reports_and_bundle_manifests(spark, sf0001, scratch_dir):
    manifest = {r.name: r.rows for r in reports.csv_report_exports(spark, sf0001, f"{scratch_dir}/csv").collect()}
    assert len(manifest) == 9
    assert manifest["trip_logs"] == trips.trip_logs(spark, sf0001).count()
    shown = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch_dir}/csv/trip_logs")
    assert "Trip Id" in shown.columns and shown.where(~F.col("Distance").rlike(r"^-?[0-9]+\.[0-9] mi$")).isEmpty()
    assert {r[0] for r in shown.select("Is Completed").distinct().collect()} <= {"Yes", "No", "-"}
    bundle = {r.name: r.rows for r in reports.export_bundle(spark, sf0001, f"{scratch_dir}/bundle").collect()}
    assert bundle["metrics"] == 1 and bundle["users_summary"] == TableSource(spark, sf0001).profiles.count()


def test_top_actions_and_feed_match_python(spark, sf001):
    events = signals.events(TableSource(spark, sf001)).collect()
    counts = {}
    for e in events:
        label = e.event_name.replace("_", " ").strip().title() if e.event_name is not None else None
        key = label if label is not None else "Unknown"
        counts[key] = counts.get(key, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.action, r.events) for r in signals.top_actions(spark, sf001).collect()]
    assert got == expected
    feed = signals.signal_feed(spark, sf001).collect()
    newest = sorted(events, key=lambda e: (e.event_ts is None, -(e.event_ts.timestamp() if e.event_ts else 0), e.id))[:100]
    assert [r.id for r in feed] == [e.id for e in newest]


def test_trip_log_details_formatting(spark, sf001):
    logs = {r.trip_id: r for r in trips.trip_logs(spark, sf001).collect()}
    for r in trips.trip_log_details(spark, sf001).collect():
        src = logs[r.trip_id]
        assert r.created_utc == src.created_at.strftime("%Y-%m-%d %H:%M") + " UTC"
        assert r.status == (src.status.strip().title() if src.status is not None else "Unknown")
        assert r.distance_text == f"{round(src.distance, 1):.1f} mi"
        assert r.completed == ("Yes" if src.is_completed else "No")
        assert r.full_name == (src.full_name if src.full_name else "-")


def test_mpg_histogram_brute_force(spark, sf001):
    mpg = [r.mpg for r in trips.fuel_efficiency(spark, sf001).collect() if r.mpg > 0]
    lo, hi = min(mpg), max(mpg)
    width = (hi - lo) / 20
    counts = [0] * 20
    for v in mpg:
        counts[min(int(math.floor((v - lo) / width)), 19)] += 1
    got = trips.mpg_histogram(spark, sf001).orderBy("bin").collect()
    assert [r.trips for r in got] == counts
    assert got[0].lower == pytest.approx(lo) and got[-1].upper == pytest.approx(hi)


def test_metric_alerts_follow_their_metrics(spark, sf001):
    engagement = activity.engagement_kpis(spark, sf001).first()
    predictive = scoring.predictive_metrics(spark, sf001).first()
    expected = set()
    if engagement.engagement_rate < 20:
        expected.add("low_engagement")
    if predictive.churn_risk_rate > 30:
        expected.add("high_churn_risk")
    if predictive.weekly_growth_trend < -10:
        expected.add("negative_growth")
    if engagement.total_users == 0:
        expected.add("no_users")
    assert {r.alert for r in scoring.metric_alerts(spark, sf001).collect()} == expected


def test_column_profile_brute_force(spark, sf001):
    from odoflow.jobs.quality import column_profile
    prof = {(r.table_name, r.column_name): r for r in column_profile(spark, sf001).collect()}
    ql = spark.read.parquet(f"{sf001}/query_log.parquet").collect()
    functions = sorted({r.function for r in ql if r.function is not None})
    row = prof[("query_log", "function")]
    assert row.samples == functions[:3] and row.has_nulls == any(r.function is None for r in ql)
    assert row.position == 1 and row.data_type == "string"
    assert prof[("auth_users", "app_metadata")].samples is None
