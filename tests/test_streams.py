"""Streams equal their batch result over several micro-batches, late rows and a restart."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from odoflow.jobs import streams
from odoflow.sources import schemas
from tests.frames import compare, spark_rows


def split_table(spark, source_dir, table, target, parts):
    """Write ``table`` as several files named <table>.parquet.<n>, oldest rows last (arriving late)."""
    schema = schemas.DECLARED[table]
    df = spark.read.schema(schema).parquet(f"{source_dir}/{table}.parquet")
    ts = "created_at" if "created_at" in df.columns else "timestamp"
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(ts).desc_nulls_last(), "id")))
    for n in range(1, parts + 1):
        piece = ranked.where(F.col("_part") == n).drop("_part")
        if n == parts:
            # Re-send a few rows of the first piece, as devices do.
            piece = piece.unionByName(ranked.where(F.col("_part") == 1).drop("_part").limit(5))
        folder = f"{target}/_pieces/{n}"
        piece.coalesce(1).write.mode("overwrite").parquet(folder)
        data = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.link(f"{folder}/{data}", f"{target}/{table}.parquet.{n}")


@pytest.fixture(scope="module")
def arriving(spark, sf0001, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("arriving"))
    for table in ("trips", "upgrade_intent_log"):
        split_table(spark, sf0001, table, target, 3)
    for table in ("profiles", "auth_users"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{target}/{table}.parquet")
    return target


def test_hourly_trips_equal_batch_over_micro_batches(spark, sf0001, arriving, scratch_dir):
    got = streams.stream_hourly_trips(spark, arriving, f"{scratch_dir}/sink", f"{scratch_dir}/ck", files_per_batch=1)
    trips = spark.read.parquet(f"{sf0001}/trips.parquet").select("id", "created_at").distinct()
    expected = trips.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))
    assert not compare(spark_rows(expected)[1], spark_rows(got)[1])


def test_signal_timeline_equal_batch(spark, sf0001, arriving, scratch_dir):
    got = streams.stream_signal_timeline(spark, arriving, "hour", f"{scratch_dir}/sink", f"{scratch_dir}/ck",
                                         files_per_batch=1)
    batch = streams.stream_signal_timeline(spark, sf0001, "hour", f"{scratch_dir}/sink2", f"{scratch_dir}/ck2")
    assert not compare(spark_rows(batch)[1], spark_rows(got)[1])
    assert got.agg(F.sum("events")).first()[0] == spark.read.parquet(f"{sf0001}/upgrade_intent_log.parquet").where(
        F.col("timestamp").isNotNull()).select("id").distinct().count()


def test_trip_feed_restart_resumes_without_loss_or_duplicates(spark, sf0001, arriving, scratch_dir, tmp_path):
    partial = tmp_path / "partial"
    partial.mkdir()
    for n in (1, 2):
        os.link(f"{arriving}/trips.parquet.{n}", partial / f"trips.parquet.{n}")
    os.symlink(f"{arriving}/profiles.parquet", partial / "profiles.parquet")
    sink, ck = f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    first = streams.stream_trip_feed(spark, str(partial), sink, ck, files_per_batch=1).count()
    os.link(f"{arriving}/trips.parquet.3", partial / "trips.parquet.3")
    final = streams.stream_trip_feed(spark, str(partial), sink, ck, files_per_batch=1)
    distinct_ids = spark.read.parquet(f"{sf0001}/trips.parquet").select("id").distinct().count()
    assert 0 < first < distinct_ids
    assert final.count() == distinct_ids
    assert final.select("trip_id").distinct().count() == distinct_ids


def test_upgrade_events_stream_keeps_each_event_once(spark, sf0001, arriving, scratch_dir):
    got = streams.stream_upgrade_events_ingest(spark, arriving, f"{scratch_dir}/sink", f"{scratch_dir}/ck",
                                               files_per_batch=1)
    ids = spark.read.parquet(f"{sf0001}/upgrade_intent_log.parquet").select("id").distinct().count()
    assert got.count() == ids and got.select("id").distinct().count() == ids


def test_daily_timeline_and_watermark_bound(spark, sf0001, arriving, scratch_dir):
    daily = streams.stream_signal_timeline(spark, arriving, "day", f"{scratch_dir}/d", f"{scratch_dir}/dck",
                                           files_per_batch=1)
    log = spark.read.parquet(f"{sf0001}/upgrade_intent_log.parquet")
    batch_days = log.where(F.col("timestamp").isNotNull()).select("id", "timestamp").distinct().groupBy(
        F.date_trunc("day", "timestamp").alias("bucket_start")).count()
    per_day = daily.groupBy("bucket_start").agg(F.sum("events").alias("count"))
    assert not compare(spark_rows(batch_days)[1], spark_rows(per_day)[1])
    bounded = streams.stream_hourly_trips(spark, arriving, f"{scratch_dir}/w", f"{scratch_dir}/wck",
                                          watermark="2 hours", files_per_batch=1)
    full = spark.read.parquet(f"{sf0001}/trips.parquet").select("id").distinct().count()
    total = bounded.agg(F.sum("trips")).first()[0]
    assert 0 < total <= full


@pytest.mark.parametrize("job,table,time", [
    (streams.stream_trip_feed, "trips", "created_at"),
    (streams.stream_upgrade_events_ingest, "upgrade_intent_log", "timestamp"),
])
def test_row_feeds_make_one_folder_a_month(spark, arriving, scratch_dir, job, table, time):
    job(spark, arriving, f"{scratch_dir}/sink", f"{scratch_dir}/ck")
    months = spark.read.parquet(*glob.glob(f"{arriving}/{table}.parquet.*")).select(F.trunc(time, "month")).distinct().count()
    assert len(glob.glob(f"{scratch_dir}/sink/data/*/_part=*")) == months
