"""Writing tables: normalized tables, snapshots, appends and deletes.

Parquet files are immutable, so every change produces a new snapshot folder
(or a replaced one); readers always see a complete version.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odoflow.functions import columns as C
from odoflow.sources import schemas


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet; ``overwrite`` replaces the folder, so a rerun replaces the output.

    Rows of one partition value meet in few tasks first, so the number of
    files follows the size of the data.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(written: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """The table ``written`` was stored as; declared columns, also when it has no rows."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(*columns)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per id: the greatest ``updated_at``, then the greatest ``created_at``.

    Remaining ties are identical copies. The pick is a ``max`` over a struct led
    by the two times (nulls compare lowest), so it runs as an aggregate with
    map-side partial aggregation: many versions or copies of one id are
    reduced on each task before the shuffle.
    """
    others = [c for c in rows.columns if c != "id"]
    latest = F.max(F.struct(
        F.col("updated_at").alias("_updated"), F.col("created_at").alias("_created"),
        *[F.col(c).alias(c) for c in others],
    ))
    return rows.groupBy("id").agg(latest.alias("_v")).select("id", *[F.col(f"_v.{c}").alias(c) for c in others])


def merge_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot with a batch of inserts and updates applied by id.

    Applying the same batch twice gives the same snapshot: the merge keeps the
    latest version per id, and a repeated row ties with itself.
    """
    return latest_versions(snapshot.select(*schemas.TRIP_COLUMNS).unionByName(batch.select(*schemas.TRIP_COLUMNS)))


def table_update(df: DataFrame, assignments: dict[str, Column], predicate: Column) -> DataFrame:
    """A new snapshot of ``df`` with ``assignments`` applied to the rows matching ``predicate``.

    A predicate is required (an update without one is refused); rows where it
    is null are left unchanged. Columns keep their types.
    """
    if predicate is None:
        raise ValueError("an update needs a predicate")
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    hit = F.coalesce(predicate, F.lit(False))
    types = dict(df.dtypes)
    return df.select(*[
        F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete_cascade(profiles: DataFrame, trips: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Profiles without those matching ``predicate``, and trips without their trips.

    A null predicate result deletes nothing. Trips of owners without a profile
    are kept. Re-sent trip copies stay as stored.
    """
    matches = F.coalesce(predicate, F.lit(False))
    deleted = profiles.where(matches).select(F.col("id").alias("_deleted_id"))
    kept_profiles = profiles.where(~matches)
    kept_trips = trips.join(deleted, trips["user_id"] == deleted["_deleted_id"], "left_anti")
    return kept_profiles, kept_trips


def trial_tier() -> Column:
    """Default delete predicate: the tier, trimmed and lower-cased, is 'trial'."""
    return F.lower(C.strip_ws("subscription_tier")) == "trial"


def fill_defaults(trips: DataFrame, as_of) -> DataFrame:
    """A missing id gets a new unique id; missing creation and update times get ``as_of``."""
    now = C.ts_lit(as_of)
    return trips.select(*[
        F.coalesce(F.col("id"), F.expr("uuid()")).alias("id") if c == "id"
        else F.coalesce(F.col(c), now).alias(c) if c in ("created_at", "updated_at")
        else F.col(c)
        for c in schemas.TRIP_COLUMNS
    ])


def table_create(spark: SparkSession, name: str, schema, location: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    """Create a table with ``schema`` at ``location`` unless it exists (then it is left as is).

    Partition columns (for example a month of the creation time) give the
    file layout that time-range reads prune on.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{parts} LOCATION '{location}'")


TRIPS_TABLE_SCHEMA = T.StructType(schemas.TRIPS.fields + [T.StructField("load_id", T.StringType(), True),
                                                          T.StructField("created_month", T.DateType(), True)])


def create_trips_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the trips table at ``location``, laid out by load and creation month, unless it exists."""
    table_create(spark, name, TRIPS_TABLE_SCHEMA, location, ["load_id", "created_month"])


def committed_loads(spark: SparkSession, name: str) -> set[str]:
    """The loads that the table holds, read from its list of partitions."""
    return {unquote(row[0].split("/")[0].removeprefix("load_id=")) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def append_trips(spark: SparkSession, name: str, trips: DataFrame, as_of, load_id: str | None = None) -> bool:
    """Append rows to the trips table, filling default ids and times; tells whether it did.

    The partitions of a load enter the table's list when all its rows are
    written. A load that is in the list adds nothing when it is repeated, and
    one that broke off is written anew. Without a ``load_id`` every call is a
    load of its own.
    """
    load_id = load_id or uuid.uuid4().hex
    if load_id in committed_loads(spark, name):
        return False
    rows = fill_defaults(trips, as_of).select("*", C.month_start("created_at").alias("created_month")).hint("rebalance", "created_month")
    quoted = load_id.replace("\\", "\\\\").replace("'", "\\'")
    # Overwrites what a broken run of this load may have left, and no other load.
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (load_id = '{quoted}', created_month) SELECT * FROM {{rows}}", rows=rows)
    return True


def range_filters(column: str, cuts: list[Column]) -> list[Column]:
    """Filters splitting ``column`` at ascending cut points into len(cuts) + 1 ranges.

    The first range is open below and also takes nulls; the last is open
    above; together they hold every row exactly once, as Spark's partitioned
    JDBC reads do. Cuts are literal columns, so each filter reaches the scan.
    """
    c = F.col(column)
    if not cuts:
        return [F.lit(True)]
    filters = [(c < cuts[0]) | c.isNull()]
    filters += [(c >= a) & (c < b) for a, b in zip(cuts, cuts[1:])]
    filters.append(c >= cuts[-1])
    return filters


def partitioned_scan(df: DataFrame, column: str, partitions: int) -> DataFrame:
    """Read ``df`` as ``partitions`` range scans of a numeric or time column, nulls included.

    Bounds come from one min/max aggregate. Timestamps are split on their
    epoch microseconds and compared as timestamp literals.
    """
    dtype = df.schema[column].dataType.simpleString()
    is_time = dtype.startswith("timestamp")
    value = F.unix_micros(F.col(column)) if is_time else F.col(column).cast("double")
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None or hi is None or hi <= lo:
        return df
    step = (hi - lo) / partitions
    cuts = [lo + step * i for i in range(1, partitions)]
    if is_time:
        cuts = [F.timestamp_micros(F.lit(int(x))) for x in cuts]
    else:
        cuts = [F.lit(float(x)) for x in cuts]
    parts = [df.where(f) for f in range_filters(column, cuts)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def partitioned_jdbc_scan(spark: SparkSession, url: str, table: str, column: str, lower, upper,
                          partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of a numeric, date or time column.

    Spark's JDBC source puts rows below the first bound and nulls in the first
    range and rows above the last bound in the last, so no row is lost and
    there is no row cap or paging.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
