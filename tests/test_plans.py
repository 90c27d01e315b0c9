"""Plan shape: no Python evaluation, filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from odoflow.jobs import activity, expenses, leaderboards, scoring, signals, trips


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    leaderboards.top_active_users, activity.trip_statistics, activity.usage_heatmap,
    scoring.user_segments, trips.trip_logs, signals.signal_kpis, expenses.top_spenders, trips.fuel_trip_rankings,
])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_lookback_filter_reaches_the_scan(spark, sf001):
    text = plan_text(activity.daily_active_users(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(activity.trip_statistics(spark, sf001))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "notes" not in schema and "actual_route" not in schema and "created_at" in schema


def test_leaderboard_broadcasts_only_the_top_ids(spark, sf001):
    text = plan_text(leaderboards.top_active_users(spark, sf001))
    assert "TakeOrderedAndProject" in text and "BroadcastHashJoin LeftSemi" in text


def test_column_samples_are_the_smallest_distinct_values(spark, sf001):
    from odoflow.operators.profiling import column_profile
    from odoflow.sources import TableSource
    log = TableSource(spark, sf001).query_log
    rows = {r.column_name: r for r in column_profile({"query_log": log}).collect()}
    names = sorted(r[0] for r in log.select("function").where("function is not null").distinct().collect())
    assert rows["function"].samples == names[:3]
    assert rows["function"].has_nulls == (log.where("function is null").count() > 0)
    assert rows["ok"].samples == ["false", "true"]


def test_expense_summaries_without_owners_skip_trips(spark, sf001):
    for job in (expenses.expense_type_share, expenses.expense_type_summary, expenses.expense_daily_trend):
        assert "trips.parquet" not in plan_text(job(spark, sf001))


def test_per_user_sums_use_hash_aggregation(spark, sf001):
    for job in (scoring.users_at_risk, expenses.top_spenders, trips.trip_period_summary):
        assert "SortAggregate" not in plan_text(job(spark, sf001))


def test_account_copies_are_reduced_before_the_shuffle(spark, sf001):
    from odoflow.plans.accounts import auth_users_normalize
    from odoflow.sources import TableSource
    text = plan_text(auth_users_normalize(TableSource(spark, sf001).auth_users))
    assert "Window" not in text and "partial_max" in text


def test_a_hot_owner_is_split_in_the_contact_join(spark):
    # Made-up trips: one owner holds a third of them.
    import datetime as dt

    from pyspark.sql import functions as F

    from odoflow.operators.logs import trip_logs
    from odoflow.sources import schemas

    base = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    ids = spark.range(30000)
    trips_df = ids.select(*[
        (F.col("id").cast("string") if f.name == "id"
         else F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string"))
         if f.name == "user_id"
         else F.lit(base) if f.name == "created_at" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schemas.TRIPS.fields
    ])
    profiles = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.lit("n").alias("full_name"),
                                        F.lit(None).cast("string").alias("phone_number"),
                                        F.lit("free").alias("subscription_tier")).union(
        spark.createDataFrame([("hot", "Fleet", None, "enterprise")],
                              "id string, full_name string, phone_number string, subscription_tier string"))
    auth = spark.createDataFrame([], schemas.AUTH_USERS)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        logs = trip_logs(trips_df, profiles, auth, as_of=base + dt.timedelta(days=1))
        assert len(logs.collect()) == 30000
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            logs.explain()
        assert "SortMergeJoin(skew=true)" in out.getvalue()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_normalized_trips_skip_the_copy_removal(spark, sf001, scratch_dir):
    from odoflow.jobs import builds
    from odoflow.operators import activity as ops
    from odoflow.sources import TableSource
    normalized = builds.trips_ingest(spark, sf001, f"{scratch_dir}/trips")
    raw_plan = plan_text(ops.trip_statistics(TableSource(spark, sf001).trips))
    fast_plan = plan_text(ops.trip_statistics(normalized))
    assert raw_plan.count("HashAggregate") > fast_plan.count("HashAggregate")
    from tests.frames import compare, spark_rows
    assert not compare(spark_rows(ops.trip_statistics(TableSource(spark, sf001).trips))[1],
                       spark_rows(ops.trip_statistics(normalized))[1])


def test_samples_of_times_do_not_depend_on_the_local_zone(spark, monkeypatch):
    import time

    from odoflow.operators.profiling import column_profile
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        # Three instants an hour apart, around the end of daylight-saving time there.
        hours = spark.range(3).selectExpr("timestamp_seconds(1762059600 + 3600 * id) AS at")
        assert column_profile({"t": hours}).first().samples == ["2025-11-02 05:00:00", "2025-11-02 06:00:00", "2025-11-02 07:00:00"]
    finally:
        monkeypatch.undo()
        time.tzset()
