"""Upserting a stream of trip changes into one stored snapshot.

The snapshot lies in hash buckets of the trip id. Each micro-batch is merged by
id into the buckets that its ids fall into, and published as the next version.
A batch that is replayed after a failure, or read again under a new checkpoint,
merges into the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odoflow.sinks.parted import PartedTable, id_bucket
from odoflow.sinks.tables import merge_batch
from odoflow.sources import schemas

# Choose as many as give a bucket some hundred megabytes; the number stays for the life of a snapshot.
BUCKETS = 32


def trips_snapshot(spark: SparkSession, root: str, buckets: int = BUCKETS) -> PartedTable:
    return PartedTable(spark, root, schemas.TRIPS, id_bucket("id", buckets))


def upsert_each_batch(root: str, buckets: int = BUCKETS):
    def apply(batch: DataFrame, batch_id: int) -> None:
        trips_snapshot(batch.sparkSession, root, buckets).merge(batch, merge_batch)

    return apply


def start_upserts(changes: DataFrame, root: str, checkpoint: str, trigger: dict, buckets: int = BUCKETS) -> StreamingQuery:
    return (
        changes.writeStream.foreachBatch(upsert_each_batch(root, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
