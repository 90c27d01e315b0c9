"""Jobs that write the shared tables and snapshots other jobs and the dashboard read.

Outputs go under ``session.output_root`` unless a folder is given; each job
returns the written table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.accounts import AUTH_COLUMNS, auth_users_normalize
from odoflow.plans.events import EVENT_COLUMNS
from odoflow.plans.ledger import LEDGER_COLUMNS
from odoflow.plans.trips import STORED_MONTH, lookback_filter, normalized_trips, user_months, user_rollup
from odoflow.session import as_utc, checkpoint_root, fresh_path, output_root, prepare_session
from odoflow.sinks import tables as sink
from odoflow.sinks.parted import PartedTable, id_bucket
from odoflow.sources import open_source, schemas
from odoflow.streaming import feeds, upserts

from odoflow.jobs.expenses import ledger
from odoflow.jobs.signals import events

NORMALIZED_TRIP_COLUMNS = schemas.TRIP_COLUMNS + ["distance", "duration_min", "status_norm", "is_completed",
                                                  "trip_month"]
ROLLUP_COLUMNS = ["user_id", "trip_count", "completed_trips", "total_distance", "total_duration_min",
                  "first_trip_at", "last_trip_at", "first_completed_trip_at"]

PROFILE_BUCKETS = 32


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or f"{output_root(spark)}/{name}"


def trips_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalized trips, one row per id, written partitioned by creation month (rerun replaces)."""
    path = _out(spark, "trips_normalized", out_dir)
    built = normalized_trips(open_source(spark, source_dir).trips)
    sink.write_table(built, path, ["trip_month"])
    return sink.read_back(built, path, NORMALIZED_TRIP_COLUMNS)


def auth_users_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalized login accounts, one row per id."""
    path = _out(spark, "auth_users_normalized", out_dir)
    built = auth_users_normalize(open_source(spark, source_dir).auth_users)
    sink.write_table(built, path)
    return sink.read_back(built, path, AUTH_COLUMNS)


def user_rollup_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-user trip rollup most user metrics read."""
    path = _out(spark, "user_rollup", out_dir)
    built = user_rollup(open_source(spark, source_dir).trips)
    sink.write_table(built, path)
    return sink.read_back(built, path, ROLLUP_COLUMNS)


def user_months_refresh(spark: SparkSession, source_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Bring the stored per-month totals of all users up to date; returns them.

    Trips are dated by when they were stored, so a month that ended before the
    last refresh can't change: only later months are read and replaced. Give the
    result to ``TableSource`` as ``user_months`` and the all-time figures of users
    come from it instead of from all trips.
    """
    table = PartedTable(spark, out_dir or fresh_path(output_root(spark), "user_months"), schemas.USER_MONTHS, F.col(STORED_MONTH))
    trips, last = open_source(spark, source_dir).trips, table.version().notes.get("as_of")
    if last:
        trips = lookback_filter(trips, "created_at", as_utc(last).replace(day=1, hour=0, minute=0, second=0, microsecond=0), days=0)
    table.merge(user_months(trips), lambda stored, rows: rows, notes={"as_of": as_utc(as_of).isoformat()})
    return table.read()


def expense_ledger_build(spark: SparkSession, source_dir: str, as_of=None, days: float = 90,
                         out_dir: str | None = None) -> DataFrame:
    """The unified expense ledger, written partitioned by expense type."""
    path = _out(spark, "expense_ledger", out_dir)
    built = ledger(open_source(spark, source_dir), as_of, days)
    sink.write_table(built, path, ["expense_type"])
    return sink.read_back(built, path, LEDGER_COLUMNS)


def upgrade_events_build(spark: SparkSession, source_dir: str, as_of=None, days: float = 30,
                         out_dir: str | None = None) -> DataFrame:
    """Parsed and enriched upgrade events, written partitioned by event date."""
    path = _out(spark, "upgrade_events", out_dir)
    built = events(open_source(spark, source_dir), as_of, days).select("*", F.to_date("event_ts").alias("event_date"))
    sink.write_table(built, path, ["event_date"])
    return sink.read_back(built, path, EVENT_COLUMNS)


def trips_upsert_snapshot(spark: SparkSession, source_dir: str, snapshot_dir: str | None = None,
                          checkpoint_dir: str | None = None, files_per_batch: int | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Merge the trips export, as a stream of change batches, into a stored snapshot; a batch rewrites only its ids' buckets."""
    prepare_session(spark)
    root = snapshot_dir or fresh_path(output_root(spark), "trips_snapshot")
    checkpoint = checkpoint_dir or fresh_path(checkpoint_root(spark), "trips_snapshot")
    changes = feeds.read_stream(spark, f"{source_dir.rstrip('/')}/trips.parquet*", schemas.TRIPS, files_per_batch)
    upserts.start_upserts(changes, root, checkpoint, trigger or {"availableNow": True}).awaitTermination()
    return upserts.trips_snapshot(spark, root).read()


def user_delete_cascade(spark: SparkSession, source_dir: str, predicate: Column | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Delete matching profiles and all their trips; write both snapshots, return the trips one."""
    src = open_source(spark, source_dir)
    kept_profiles, kept_trips = sink.delete_cascade(
        src.profiles, src.trips, predicate if predicate is not None else sink.trial_tier()
    )
    root = out_dir or fresh_path(output_root(spark), "delete_cascade")
    sink.write_table(kept_profiles, f"{root}/profiles")
    sink.write_table(kept_trips, f"{root}/trips")
    return sink.read_back(kept_trips, f"{root}/trips", schemas.TRIP_COLUMNS)


def profiles_update(spark: SparkSession, source_dir: str, predicate: Column | None = None,
                    assignments: dict[str, Column] | None = None, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Update the stored profiles: apply ``assignments`` where ``predicate`` is true.

    Without both, misspelt subscription tiers are repaired: trimmed, lower-cased
    and stamped with ``as_of``. The profiles are stored in ``out_dir`` in buckets
    of their ids. The first run stores those of the export; this and every later
    run rewrites only buckets that hold a matching profile, and readers see the
    whole update at once.
    """
    table = PartedTable(spark, out_dir or fresh_path(output_root(spark), "profiles"), schemas.PROFILES, id_bucket("id", PROFILE_BUCKETS))
    if not table.version().number:
        table.merge(open_source(spark, source_dir).profiles, lambda stored, rows: rows)
    if predicate is None and assignments is None:
        cleaned = F.lower(C.strip_ws("subscription_tier"))
        predicate = F.col("subscription_tier") != cleaned
        assignments = {"subscription_tier": cleaned, "updated_at": C.ts_lit(as_of)}
    if predicate is None:
        raise ValueError("an update needs a predicate")
    table.merge(table.read().where(predicate), lambda stored, rows: sink.table_update(stored, assignments or {}, predicate))
    return table.read()


def trips_table_write(spark: SparkSession, source_dir: str, as_of=None, location: str | None = None,
                      table_name: str | None = None, load_id: str | None = None) -> DataFrame:
    """Create the trips table if absent and append every trips row; a repeated ``load_id`` adds nothing."""
    prepare_session(spark)
    location = location or fresh_path(output_root(spark), "trips_table")
    name = table_name or f"trips_{uuid.uuid4().hex[:12]}"
    sink.create_trips_table(spark, name, location)
    sink.append_trips(spark, name, open_source(spark, source_dir).trips, as_of, load_id)
    return spark.table(name).select(*schemas.TRIP_COLUMNS)


def trips_parallel_load(spark: SparkSession, source_dir: str, column: str = "created_at",
                        partitions: int = 8) -> DataFrame:
    """Every trips row, read as parallel range scans of ``column`` (nulls in the first range)."""
    return sink.partitioned_scan(open_source(spark, source_dir).trips, column, partitions)
