"""Structured Streaming versions of the live views.

Each stream counts every distinct id once, however often a row is re-sent.
Without a watermark (the default) late and out-of-order rows are never
dropped, at the cost of keeping every seen id in state; with a watermark, the
de-duplication state is bounded and rows later than the watermark may be
dropped. Progress and state live in the checkpoint, so a stopped query
resumes without loss or duplicates.

All sinks are tables laid out by time. Aggregated views lie in days and run in
update mode: a micro-batch brings the new counts of the buckets it changed, and
only their days are rewritten. Row feeds are de-duplicated in the stream and joined to
their static lookups inside ``foreachBatch``, where each micro-batch is a batch
DataFrame, so AQE picks broadcast or shuffle joins and splits a hot owner's
partitions; rows are added to the months they belong to, after a look at the ids
already stored there. Years of history thus make some dozens of files, not one a day. Each batch becomes visible in one step and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow.operators.leaderboards import FEED_INPUT, feed_rows
from odoflow.operators.signals import timeline_bucket
from odoflow.plans.events import EVENT_COLUMNS, enrich_events, event_family, event_kind, parse_events, parse_metadata
from odoflow.sinks.parted import PartedTable, replace_rows
from odoflow.sources import schemas


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    ``path`` may be a folder new files land in, or a glob of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _distinct_ids(stream: DataFrame, ts: str, watermark: str | None) -> DataFrame:
    if watermark is None:
        return stream.dropDuplicates(["id"])
    return stream.withWatermark(ts, watermark).dropDuplicatesWithinWatermark(["id"])


def distinct_trips_stream(trip_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """The feed's columns of each distinct arriving trip once, however often it is re-sent."""
    return _distinct_ids(trip_stream.select("id", *FEED_INPUT), "created_at", watermark)


def trip_feed(trip_stream: DataFrame, profiles: DataFrame, watermark: str | None = None) -> DataFrame:
    """Feed rows of each distinct arriving trip, with owner name and tier from a static lookup."""
    return feed_rows(distinct_trips_stream(trip_stream, watermark), profiles)


def hourly_trips(trip_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Distinct trips per UTC clock hour of ``created_at``."""
    trips = _distinct_ids(trip_stream, "created_at", watermark)
    return trips.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def signal_timeline(log_stream: DataFrame, granularity: str = "hour", watermark: str | None = None) -> DataFrame:
    """Distinct upgrade events per time bucket and family; rows without a time are left out."""
    if granularity not in ("hour", "day"):
        raise ValueError("granularity must be 'hour' or 'day'")
    events = _distinct_ids(log_stream, "timestamp", watermark).where(F.col("timestamp").isNotNull())
    kind = event_kind(parse_metadata(F.col("metadata")), F.col("feature_name"))
    return events.groupBy(
        timeline_bucket("timestamp", granularity=granularity).alias("bucket_start"),
        event_family(kind).alias("event_family"),
    ).agg(F.count(F.lit(1)).alias("events"))


def distinct_log_stream(log_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each distinct arriving upgrade-log row once, however often it is re-sent."""
    return _distinct_ids(log_stream, "timestamp", watermark)


def enriched_events(events: DataFrame, profiles: DataFrame, raw_auth: DataFrame) -> DataFrame:
    """Parsed, enriched events with their UTC event date."""
    return enrich_events(parse_events(events), profiles, raw_auth).select(
        *EVENT_COLUMNS, F.to_date("event_ts").alias("event_date")
    )


def upgrade_events(log_stream: DataFrame, profiles: DataFrame, raw_auth: DataFrame,
                   watermark: str | None = None) -> DataFrame:
    """Parsed, enriched events of each distinct arriving log row (static contact lookups)."""
    return enriched_events(distinct_log_stream(log_stream, watermark), profiles, raw_auth)


def start_counts(view: DataFrame, sink: PartedTable, keys: list[str], checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the counts of ``view`` in ``sink``: changed rows take the place of those with the same ``keys``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sink.merge(batch, replace_rows(*keys), (checkpoint, batch_id))

    return (
        view.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def start_rows(rows: DataFrame, transform, sink: PartedTable, key: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch of ``rows`` as a batch job and store each ``key`` once.

    A stream that starts anew with another checkpoint adds only rows that the
    sink doesn't hold yet; copies of a row must lie in one part of it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sink.add_new(transform(batch), key, (checkpoint, batch_id))

    return (
        rows.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


TRIP_SCHEMA = schemas.TRIPS
LOG_SCHEMA = schemas.UPGRADE_INTENT_LOG
