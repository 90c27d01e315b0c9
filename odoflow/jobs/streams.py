"""Jobs: the streaming live views, run over the exported tables as file streams.

Each job reads ``<table>.parquet*`` under the source folder as a file stream,
processes everything available (``availableNow``) and returns the sink table.
Passing the same ``sink_dir`` and ``checkpoint_dir`` again resumes the query;
``trigger`` can turn any of them into a continuously running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.plans.events import EVENT_COLUMNS
from odoflow.session import checkpoint_root, fresh_path, output_root, prepare_session
from odoflow.sources import TableSource
from odoflow.sinks.parted import PartedTable, day_of, month_of
from odoflow.streaming import feeds

AVAILABLE_NOW = {"availableNow": True}


def _paths(spark: SparkSession, name: str, sink_dir: str | None, checkpoint_dir: str | None):
    return (sink_dir or fresh_path(output_root(spark), name),
            checkpoint_dir or fresh_path(checkpoint_root(spark), name))


def _table_glob(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet*"


def stream_trip_feed(spark: SparkSession, source_dir: str, sink_dir: str | None = None,
                     checkpoint_dir: str | None = None, watermark: str | None = None,
                     trigger: dict | None = None, files_per_batch: int | None = None) -> DataFrame:
    prepare_session(spark)
    sink, checkpoint = _paths(spark, "trip_feed", sink_dir, checkpoint_dir)
    stream = feeds.read_stream(spark, _table_glob(source_dir, "trips"), feeds.TRIP_SCHEMA, files_per_batch)
    profiles = TableSource(spark, source_dir).profiles
    rows = feeds.feed_rows(spark.createDataFrame([], feeds.TRIP_SCHEMA), profiles)
    table = PartedTable(spark, sink, rows.schema, month_of("time"))
    feeds.start_rows(
        feeds.distinct_trips_stream(stream, watermark), lambda batch: feeds.feed_rows(batch, profiles),
        table, "trip_id", checkpoint, trigger or AVAILABLE_NOW,
    ).awaitTermination()
    return table.read()


def stream_hourly_trips(spark: SparkSession, source_dir: str, sink_dir: str | None = None,
                        checkpoint_dir: str | None = None, watermark: str | None = None,
                        trigger: dict | None = None, files_per_batch: int | None = None) -> DataFrame:
    prepare_session(spark)
    sink, checkpoint = _paths(spark, "hourly_trips", sink_dir, checkpoint_dir)
    stream = feeds.read_stream(spark, _table_glob(source_dir, "trips"), feeds.TRIP_SCHEMA, files_per_batch)
    view = feeds.hourly_trips(stream, watermark)
    table = PartedTable(spark, sink, view.schema, day_of("hour_start"))
    feeds.start_counts(view, table, ["hour_start"], checkpoint, trigger or AVAILABLE_NOW).awaitTermination()
    return table.read()


def stream_signal_timeline(spark: SparkSession, source_dir: str, granularity: str = "hour",
                           sink_dir: str | None = None, checkpoint_dir: str | None = None,
                           watermark: str | None = None, trigger: dict | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    prepare_session(spark)
    sink, checkpoint = _paths(spark, "signal_timeline", sink_dir, checkpoint_dir)
    stream = feeds.read_stream(spark, _table_glob(source_dir, "upgrade_intent_log"), feeds.LOG_SCHEMA, files_per_batch)
    view = feeds.signal_timeline(stream, granularity, watermark)
    table = PartedTable(spark, sink, view.schema, day_of("bucket_start"))
    feeds.start_counts(view, table, ["bucket_start", "event_family"], checkpoint, trigger or AVAILABLE_NOW).awaitTermination()
    return table.read()


def stream_upgrade_events_ingest(spark: SparkSession, source_dir: str, sink_dir: str | None = None,
                                 checkpoint_dir: str | None = None, watermark: str | None = None,
                                 trigger: dict | None = None, files_per_batch: int | None = None) -> DataFrame:
    prepare_session(spark)
    sink, checkpoint = _paths(spark, "upgrade_events", sink_dir, checkpoint_dir)
    src = TableSource(spark, source_dir)
    stream = feeds.read_stream(spark, _table_glob(source_dir, "upgrade_intent_log"), feeds.LOG_SCHEMA,
                               files_per_batch)
    no_events = feeds.enriched_events(spark.createDataFrame([], feeds.LOG_SCHEMA), src.profiles, src.auth_users)
    table = PartedTable(spark, sink, no_events.schema, month_of("event_date"))
    feeds.start_rows(
        feeds.distinct_log_stream(stream, watermark),
        lambda batch: feeds.enriched_events(batch, src.profiles, src.auth_users),
        table, "id", checkpoint, trigger or AVAILABLE_NOW,
    ).awaitTermination()
    return table.read().select(*EVENT_COLUMNS)
