"""Stored results stay whole: reused sinks, empty windows, malformed input."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.jobs import builds, expenses, reports, streams, trips
from odoflow.plans.accounts import registration_source
from odoflow.plans.events import EVENT_COLUMNS, event_metadata_flatten
from odoflow.plans.ledger import LEDGER_COLUMNS
from odoflow.sources import schemas


def halves(spark, source, target):
    """The trips of ``source`` dealt into two export folders that share its profiles."""
    table = spark.read.schema(schemas.TRIPS).parquet(f"{source}/trips.parquet")
    for part in (0, 1):
        folder = f"{target}/{part}"
        table.where(F.pmod(F.xxhash64("id"), F.lit(2)) == part).write.parquet(f"{folder}/trips.parquet")
        os.symlink(f"{source}/profiles.parquet", f"{folder}/profiles.parquet")
    return [f"{target}/0", f"{target}/1"], table.select("id").distinct().count()


def test_snapshot_keeps_its_rows_under_a_new_checkpoint(spark, sf0001, scratch_dir):
    folders, ids = halves(spark, sf0001, scratch_dir)
    for i, folder in enumerate([*folders, folders[0]]):
        merged = builds.trips_upsert_snapshot(spark, folder, f"{scratch_dir}/snap", f"{scratch_dir}/ck{i}")
    assert merged.count() == ids == merged.select("id").distinct().count()


def test_feed_keeps_each_trip_once_under_a_new_checkpoint(spark, sf0001, scratch_dir):
    folders, ids = halves(spark, sf0001, scratch_dir)
    for i, folder in enumerate([*folders, folders[0]]):
        feed = streams.stream_trip_feed(spark, folder, f"{scratch_dir}/feed", f"{scratch_dir}/ck{i}")
    assert feed.count() == ids == feed.select("trip_id").distinct().count()


def test_builds_of_an_empty_window_have_declared_columns(spark, sf0001, scratch_dir):
    later = dt.datetime(2040, 1, 1, tzinfo=dt.timezone.utc)
    ledger = builds.expense_ledger_build(spark, sf0001, later, out_dir=f"{scratch_dir}/ledger")
    events = builds.upgrade_events_build(spark, sf0001, later, out_dir=f"{scratch_dir}/events")
    assert ledger.columns == LEDGER_COLUMNS and ledger.count() == 0
    assert events.columns == EVENT_COLUMNS and events.count() == 0


def test_only_whole_json_objects_count_as_metadata(spark):
    texts = ['{"event_kind":"x"}', "{'event_kind':'x'}", '{"event_kind":"x"} tail', '{"event_kind":"x"},{"event_kind":"y"}', "[]", None]
    rows = event_metadata_flatten(spark.createDataFrame([(t,) for t in texts], "metadata string")).collect()
    assert [r.event_kind for r in rows] == ["x", None, None, None, None, None]


def test_means_are_rounded_once_and_nan_is_left_out(spark):
    rows = spark.createDataFrame([(3.735001,), (0.0,), (0.0,), (float("nan"),)], "v double")
    total = rows.agg(C.exact_sum("v").alias("t"))
    assert total.select(C.rounded_mean("t", F.lit(3), 2)).first()[0] == 1.25


def test_accounts_without_ids_fall_through_to_profiles(spark, sf0001):
    accounts = spark.read.parquet(f"{sf0001}/auth_users.parquet").withColumn("id", F.lit(None).cast("string"))
    profiles = spark.read.parquet(f"{sf0001}/profiles.parquet")
    assert registration_source(accounts, None, profiles).count() == profiles.where("created_at is not null").count()


def test_generated_users_are_written_with_their_trips(spark, sf0001, scratch_dir):
    made = reports.sample_data_generate(spark, sf0001, out_dir=f"{scratch_dir}/made")
    users = spark.read.parquet(f"{scratch_dir}/made/profiles.parquet")
    assert made.count() and made.join(users, made["user_id"] == users["id"], "left_anti").count() == 0


def test_per_owner_statements_add_up(spark, sf0001):
    by_purpose, classified = trips.trip_purpose_by_user(spark, sf0001), trips.purpose_classify(spark, sf0001)
    assert by_purpose.agg(F.sum("trips")).first()[0] == classified.count()
    monthly = expenses.expense_monthly_by_user(spark, sf0001)
    ledger = expenses.ledger_core(expenses.open_source(spark, sf0001), days=None)
    assert monthly.agg(F.sum("records")).first()[0] == ledger.count()
