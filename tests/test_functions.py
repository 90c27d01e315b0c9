"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.events import parse_events

UTC = dt.timezone.utc


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_ws_removes_tabs_and_newlines(spark):
    got = one_column(spark, ["  a b \t", "\ncompleted\t", None, ""], C.strip_ws)
    assert got == ["a b", "completed", None, ""]


def test_status_normalization_and_completion(spark):
    rows = [("completed",), ("Completed",), ("COMPLETED ",), ("completed\t",), ("complated",), (" Complated ",),
            ("active",), (None,), ("",)]
    df = spark.createDataFrame(rows, "status string")
    got = df.select(C.status_norm().alias("s"), C.is_completed().alias("c")).collect()
    assert [r.c for r in got] == [True] * 6 + [False] * 3
    assert got[7].s == "unknown" and got[8].s == ""


def test_title_case_matches_python_title(spark):
    texts = ["premium_purchase_started", "trip-export", "aBC dEF", "x1y", "  padded  ", "ÆRIN ÉLAN", "a'b"]
    got = one_column(spark, texts, C.title_case)
    assert got == [t.title() for t in texts]


def test_humanize_label(spark):
    got = one_column(spark, ["premium_purchase_started", " trip_export ", None], C.humanize_label)
    assert got == ["Premium Purchase Started", "Trip Export", None]


def test_short_place_name(spark):
    got = one_column(spark, ["Main St, Town", "Plain", None, ",lead"], lambda c: C.short_place_name(c, 3))
    assert got == ["Main St", "Pla...", None, ""]


def test_elapsed_days_floors_and_goes_negative(spark):
    as_of = dt.datetime(2026, 1, 1, tzinfo=UTC)
    values = [as_of - dt.timedelta(hours=1), as_of + dt.timedelta(hours=1), as_of - dt.timedelta(days=2, seconds=1)]
    got = one_column(spark, values, lambda c: C.elapsed_days(c, as_of), "timestamp")
    assert got == [0, -1, 2]


def test_trip_distance_modes(spark):
    df = spark.createDataFrame([(None, None), (0.0, 5.0), (None, 3.0), (2.5, 7.0)], "actual_distance double, mileage double")
    rows = df.select(C.trip_distance().alias("d"), C.trip_distance("nonzero").alias("n"),
                     C.trip_distance("stored").alias("s")).collect()
    assert [tuple(r) for r in rows] == [(0.0, None, None), (0.0, 5.0, 0.0), (3.0, 3.0, 3.0), (2.5, 2.5, 2.5)]


def test_trip_duration_modes(spark):
    t0 = dt.datetime(2025, 1, 1, 12, tzinfo=UTC)
    df = spark.createDataFrame(
        [(t0, t0 + dt.timedelta(minutes=90)), (t0, t0), (t0, t0 - dt.timedelta(minutes=5)), (None, t0)],
        "start_time timestamp, end_time timestamp",
    )
    rows = df.select(C.trip_duration().alias("p"), C.trip_duration("signed").alias("s")).collect()
    assert [tuple(r) for r in rows] == [(90.0, 90.0), (None, 0.0), (None, -5.0), (None, None)]


def test_round_half_even(spark):
    got = one_column(spark, [0.25, 0.35, 2.5, -0.15, None], lambda c: C.round_half_even(c, 1), "double")
    assert got == [0.2, 0.4, 2.5, -0.2, None]


def test_user_display(spark):
    df = spark.createDataFrame(
        [("Ann", "u1"), ("  ", "12345678-aaaa"), (None, "abcdefghij"), (None, None), (None, "")],
        "full_name string, user_id string",
    )
    strict = [r[0] for r in df.select(C.user_display("full_name", "user_id")).collect()]
    loose = [r[0] for r in df.select(C.user_display("full_name", "user_id", blank_names=False)).collect()]
    assert strict == ["Ann", "12345678...", "abcdefgh...", "Unknown User", "Unknown User"]
    assert loose == ["Ann", "  ", "abcdefgh...", "Unknown User", "Unknown User"]


def test_experiment_label(spark):
    df = spark.createDataFrame([("exp", "b"), ("exp", " "), (" ", "b"), (None, None)], "n string, v string")
    got = [r[0] for r in df.select(C.experiment_label("n", "v")).collect()]
    assert got == ["exp (b)", "exp", "-", "-"]


def test_format_duration(spark):
    got = one_column(spark, [None, 0.5, 0.0, 59.9, 61.0, 125.5], C.format_duration, "double")
    assert got == ["N/A", "<1m", "0m", "59m", "1h 1m", "2h 5m"]


def test_period_change(spark):
    df = spark.createDataFrame([(10, 5), (0, 0), (3, 0), (5, 10)], "c long, p long")
    got = [r[0] for r in df.select(C.period_change("c", "p")).collect()]
    assert got == [100.0, 0.0, 100.0, -50.0]


def test_parse_mixed_timestamp(spark):
    got = one_column(spark, ["2025-11-13T21:52:15.123+00:00", "2025-11-13 21:52:15", "10:30:00", "garbage", None],
                     C.parse_mixed_timestamp)
    assert got[0] == dt.datetime(2025, 11, 13, 21, 52, 15, 123000)
    assert got[1] == dt.datetime(2025, 11, 13, 21, 52, 15)
    assert got[2:] == [None, None, None]


def test_event_parsing_with_odd_metadata(spark):
    # Made-up log rows: malformed and non-object metadata, names with zero, one and two colons.
    rows = [
        ("e1", "u1", "upgrade_intent:trip_export", None),
        ("e2", "u1", "legacy_paywall", None),
        ("e3", "u2", "conversion_event:premium:started", "[]"),
        ("e4", "u2", "upgrade_intent:x", '{"event_kind": "conversion_event", "event_name": "premium_purchase_started"}'),
        ("e5", None, None, "{broken"),
        ("e6", "u3", "Upgrade_Intent:Tax_Report", '{"feature_name": "reports", "platform": "ios", "trip_id": 42}'),
    ]
    df = spark.createDataFrame(rows, "id string, user_id string, feature_name string, metadata string").withColumn(
        "timestamp", F.current_timestamp())
    got = {r.id: r for r in parse_events(df).collect()}
    assert (got["e1"].event_kind, got["e1"].event_name, got["e1"].event_family) == ("upgrade_intent", "trip_export", "Upgrade Intent")
    assert (got["e2"].event_kind, got["e2"].event_name, got["e2"].feature_display) == ("legacy_paywall",) * 3
    assert (got["e3"].event_kind, got["e3"].event_name) == ("conversion_event", "premium:started")
    assert (got["e4"].event_kind, got["e4"].event_family) == ("conversion_event", "Conversion Event")
    assert got["e4"].action_label == "Premium Purchase Started"
    assert (got["e5"].event_kind, got["e5"].event_name, got["e5"].event_family) == ("unknown", None, "Other")
    assert (got["e6"].event_family, got["e6"].feature_display, got["e6"].platform, got["e6"].trip_id) == \
        ("Other", "reports", "ios", "42")
    assert got["e6"].action_label == "Tax Report"


def test_coerce_numeric(spark):
    got = one_column(spark, ["12.5", "abc", None, "NaN", "-3"], lambda c: C.coerce_numeric(c, default=0.0, lower=0.0))
    assert got == [12.5, 0.0, 0.0, 0.0, 0.0]
    raw = one_column(spark, ["12.5", "abc", "NaN"], C.coerce_numeric)
    assert raw == [12.5, None, None]


def test_calendar_parts_and_period_buckets(spark):
    ts = dt.datetime(2026, 1, 1, 13, 45, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    parts = df.select(C.calendar_parts("ts").alias("p")).first().p
    assert (parts.date, parts.hour, parts.weekday, parts.month, parts.iso_week) == (
        dt.date(2026, 1, 1), 13, "Thursday", "January", 1)
    labels = df.select(*[C.period_bucket_label("ts", u).alias(u) for u in C.PERIOD_UNITS]).first()
    assert tuple(labels) == ("2026-01-01 13:00", "2026-01-01", "Week of 2025-12-29", "2026-01")


def test_period_change_record(spark):
    df = spark.createDataFrame([(15, 10), (5, 10), (0, 0)], "c long, p long")
    got = [r[0] for r in df.select(C.period_change_record("c", "p")).collect()]
    assert [(g.change_absolute, g.change_percent, g.trend) for g in got] == [
        (5, 50.0, "up"), (-5, -50.0, "down"), (0, 0.0, "stable")]


def test_between_days_is_half_open(spark):
    as_of = dt.datetime(2026, 1, 1, tzinfo=UTC)
    values = [as_of - dt.timedelta(days=14), as_of - dt.timedelta(days=7), as_of - dt.timedelta(days=10)]
    got = one_column(spark, values, lambda c: C.between_days(c, as_of, 14, 7), "timestamp")
    assert got == [True, False, True]


def test_table_update_needs_predicate_and_keeps_types(spark):
    from odoflow.sinks.tables import table_update
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0)], "id string, v double")
    out = table_update(df, {"v": F.lit(0)}, F.col("id") == "b")
    assert [tuple(r) for r in out.collect()] == [("a", 1.0), ("b", 0.0), (None, 3.0)]
    assert dict(out.dtypes)["v"] == "double"


def test_enrichment_keeps_rows_and_falls_back_to_existing_email(spark):
    from odoflow.operators.enrich import email_lookup, profile_enrich
    # Made-up accounts: one id appears twice, one fact has no account.
    auth = spark.createDataFrame(
        [("u1", "a@x", dt.datetime(2025, 1, 1), None), ("u1", "b@x", dt.datetime(2025, 2, 1), None)],
        "id string, email string, created_at timestamp, last_sign_in_at timestamp",
    ).select("*", F.lit(None).cast("string").alias("phone"),
             F.lit(None).cast("struct<provider:string,providers:array<string>>").alias("app_metadata"),
             F.lit(None).cast("timestamp").alias("email_confirmed_at"), F.lit(None).cast("timestamp").alias("confirmed_at"))
    facts = spark.createDataFrame([("f1", "u1", "old@x"), ("f2", "u2", "keep@x"), ("f3", None, None)],
                                  "fid string, user_id string, email string")
    got = {r.fid: r.email for r in email_lookup(facts, auth).collect()}
    assert got == {"f1": "a@x", "f2": "keep@x", "f3": None}
    profiles = spark.createDataFrame([("u1", "Ann", None, "pro")],
                                     "id string, full_name string, phone_number string, subscription_tier string")
    assert profile_enrich(facts, profiles).count() == 3


def test_compact_numbers_and_period_labels(spark):
    got = one_column(spark, [999.0, 1500.0, 2_500_000.0, 3_200_000_000.0, -5000.0], C.format_compact_number, "double")
    assert got == ["999", "1.5K", "2.5M", "3.2B", "-5000"]
    labels = one_column(spark, [1, 7, 30, 90, 365, 14], C.period_label, "int")
    assert labels == ["Today", "Last Week", "Last Month", "Last Quarter", "Last Year", "Last 14 Days"]


def test_report_format(spark):
    from odoflow.sinks.reports import report_format
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 1, 9, 5, tzinfo=UTC), 1234.5, 12.34, True, None, "")],
        "at timestamp, cost double, share double, done boolean, miles double, note string")
    row = report_format(df, {"at": "datetime", "cost": "money", "share": "percent", "done": "yesno",
                             "miles": "miles", "note": "text"}, {"at": "Time"}).first()
    assert tuple(row) == ("2025-03-01 09:05 UTC", "$1,234.50", "12.3%", "Yes", "-", "-")


def test_command_line_runs_a_job(spark, sf0001, capsys):
    from odoflow.__main__ import main
    assert main(["trip_statistics", sf0001, "--as-of", "2026-01-01T00:00:00Z", "--show"]) == 0
    assert "total_trips" in capsys.readouterr().out


def test_dataframe_helpers(spark):
    from odoflow.plans.events import event_metadata_flatten
    from odoflow.plans.ledger import expense_owner_backfill
    from odoflow.plans.trips import lookback_filter, trip_status_normalize
    as_of = dt.datetime(2026, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=d), s) for d, s in [(1, " Complated "), (10, None), (40, "x")]],
                               "created_at timestamp, status string")
    assert lookback_filter(df, "created_at", as_of, days=30).count() == 2
    assert lookback_filter(df, "created_at", as_of, start_days=30, end_days=5).count() == 1
    assert [(r.status, r.is_completed) for r in trip_status_normalize(df).collect()] == [
        (" Complated ", True), ("unknown", False), ("x", False)]
    # Made-up metadata texts.
    meta = spark.createDataFrame([('{"platform": "ios", "flow": "a"}',), ("[]",), (None,)], "metadata string")
    flat = event_metadata_flatten(meta, prefix="m_").collect()
    assert (flat[0].m_platform, flat[0].m_flow, flat[1].m_platform, flat[2].m_flow) == ("ios", "a", None, None)
    trips = spark.createDataFrame([("t1", "owner"), ("t1", "owner")], "id string, user_id string")
    exp = spark.createDataFrame([("e1", "t1", None), ("e2", "t1", " "), ("e3", "t9", None), ("e4", "t1", "me")],
                                "id string, trip_id string, user_id string")
    got = {r.id: r.user_id for r in expense_owner_backfill(exp, trips).collect()}
    assert got == {"e1": "owner", "e2": "owner", "e3": "", "e4": "me"}


def test_command_line_writes_the_result(spark, sf0001, scratch_dir):
    from odoflow.__main__ import main
    out = f"{scratch_dir}/stats"
    assert main(["revenue_by_tier", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
