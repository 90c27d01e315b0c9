"""Table writes: upserts, delete cascade, appends with defaults, range loads and reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from odoflow.jobs import builds
from odoflow.sinks import tables as sink
from odoflow.sinks.parted import PartedTable, id_bucket
from odoflow.sources import schemas
from odoflow.streaming import upserts
from tests.frames import compare, spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 5, 1, 8, tzinfo=UTC)


def trip_rows(spark, rows):
    """Made-up trips with only id, user, times and status filled."""
    full = [{**{c: None for c in schemas.TRIP_COLUMNS}, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.TRIP_COLUMNS) for r in full], schemas.TRIPS)


def test_merge_keeps_latest_version_and_is_idempotent(spark, scratch_dir):
    root = f"{scratch_dir}/snap"
    first = trip_rows(spark, [
        {"id": "a", "user_id": "u1", "status": "active", "created_at": T0, "updated_at": T0},
        {"id": "b", "user_id": "u2", "status": "planned", "created_at": T0, "updated_at": T0},
    ])
    second = trip_rows(spark, [
        {"id": "a", "user_id": "u1", "status": "completed", "created_at": T0, "updated_at": T0 + dt.timedelta(hours=2)},
        {"id": "b", "user_id": "u2", "status": "stale", "created_at": T0, "updated_at": T0 - dt.timedelta(hours=1)},
        {"id": "c", "user_id": "u3", "status": "active", "created_at": T0, "updated_at": T0},
        {"id": "c", "user_id": "u3", "status": "active", "created_at": T0, "updated_at": T0},
    ])
    apply = upserts.upsert_each_batch(root)
    apply(first, 0)
    apply(second, 1)
    once = spark_rows(upserts.trips_snapshot(spark, root).read().select("id", "status"))[1]
    apply(second, 1)
    twice = spark_rows(upserts.trips_snapshot(spark, root).read().select("id", "status"))[1]
    assert sorted(once) == [("a", "completed"), ("b", "planned"), ("c", "active")]
    assert sorted(twice) == sorted(once)


def test_upsert_job_equals_latest_per_id(spark, sf0001):
    got = builds.trips_upsert_snapshot(spark, sf0001)
    assert got.count() == got.select("id").distinct().count()
    assert got.count() == spark.read.parquet(f"{sf0001}/trips.parquet").select("id").distinct().count()


def test_delete_cascade(spark):
    # Made-up profiles and trips.
    profiles = spark.createDataFrame(
        [("p1", "trial"), ("p2", " Trial "), ("p3", None), ("p4", "free")], "id string, subscription_tier string")
    trips = trip_rows(spark, [{"id": f"t{i}", "user_id": u} for i, u in enumerate(["p1", "p2", "p3", "p4", "p9", "p4"])])
    kept_profiles, kept_trips = sink.delete_cascade(profiles, trips, sink.trial_tier())
    assert sorted(r.id for r in kept_profiles.collect()) == ["p3", "p4"]
    assert sorted(r.user_id for r in kept_trips.collect()) == ["p3", "p4", "p4", "p9"]


def test_table_write_creates_once_and_fills_defaults(spark, scratch_dir):
    as_of = dt.datetime(2026, 1, 1, tzinfo=UTC)
    location = f"{scratch_dir}/table"
    sink.create_trips_table(spark, "trips_written", location)
    rows = trip_rows(spark, [{"id": None, "user_id": "u1"}, {"id": "x", "user_id": "u2", "created_at": T0}])
    sink.append_trips(spark, "trips_written", rows, as_of)
    sink.create_trips_table(spark, "trips_written", location)
    sink.append_trips(spark, "trips_written", rows, as_of)
    got = spark.table("trips_written")
    assert got.count() == 4
    assert got.where(F.col("id").isNull()).count() == 0
    assert got.select("id").distinct().count() == 3
    assert got.where(F.col("user_id") == "u1").select(F.min("created_at")).first()[0] == as_of.replace(tzinfo=None)


def test_a_repeated_load_adds_nothing(spark, sf0001, scratch_dir):
    for load_id, loads in (("2025/01: first", 1), ("2025/01: first", 1), ("second", 2)):
        got = builds.trips_table_write(spark, sf0001, None, f"{scratch_dir}/loads", "trips_by_load", load_id)
        assert got.count() == loads * spark.read.parquet(f"{sf0001}/trips.parquet").count()


def test_an_update_rewrites_only_buckets_with_a_match(spark, sf0001, scratch_dir):
    store = f"{scratch_dir}/profiles"
    before = {r.id: r.full_name for r in builds.profiles_update(spark, sf0001, out_dir=store).collect()}
    one = sorted(before)[0]
    table = PartedTable(spark, store, schemas.PROFILES, id_bucket("id", builds.PROFILE_BUCKETS))
    old = table.version().parts
    builds.profiles_update(spark, sf0001, F.col("id") == one, {"full_name": F.lit("Made Up")}, out_dir=store)
    new = table.version().parts
    assert len([part for part in new if new[part] != old[part]]) == 1
    assert {r.id: r.full_name for r in table.read().collect()} == before | {one: "Made Up"}


def test_parallel_load_returns_every_row_for_any_partition_count(spark, sf0001):
    source = spark.read.schema(schemas.TRIPS).parquet(f"{sf0001}/trips.parquet")
    with_nulls = source.unionByName(trip_rows(spark, [{"id": "n1"}, {"id": "n2"}]))
    expected = spark_rows(with_nulls.select("id", "created_at", "mileage"))[1]
    for column in ("created_at", "mileage"):
        for parts in (1, 3, 8):
            got = sink.partitioned_scan(with_nulls, column, parts).select("id", "created_at", "mileage")
            assert not compare(expected, spark_rows(got)[1]), (column, parts)


def test_ingest_rerun_replaces_output(spark, sf0001, scratch_dir):
    first = builds.trips_ingest(spark, sf0001, f"{scratch_dir}/trips").count()
    second = builds.trips_ingest(spark, sf0001, f"{scratch_dir}/trips").count()
    assert first == second == spark.read.parquet(f"{sf0001}/trips.parquet").select("id").distinct().count()


def test_upsert_result_does_not_depend_on_batch_split(spark, sf0001, tmp_path):
    from tests.test_streams import split_table
    target = str(tmp_path)
    split_table(spark, sf0001, "trips", target, 3)
    in_batches = builds.trips_upsert_snapshot(spark, target, files_per_batch=1)
    at_once = builds.trips_upsert_snapshot(spark, sf0001)
    assert not compare(spark_rows(at_once)[1], spark_rows(in_batches)[1])
