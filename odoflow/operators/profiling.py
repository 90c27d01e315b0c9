"""Whole-table profiles: inventory, column samples, numeric and date ranges, keys.

Every profile reads all stored rows. Results for several tables are unions of
per-table aggregates, so one job scans each table once per profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odoflow.functions import columns as C

# Candidate table names probed by the inventory: the app's tables plus two
# names earlier schema versions used.
DEFAULT_CANDIDATES = [
    "profiles", "auth_users", "trips", "gas_expenses", "maintenance_expenses", "custom_expenses",
    "trip_expenses", "global_destinations", "upgrade_intent_log", "query_log", "users", "destinations",
]

# Column-name stems that do not name their table directly.
REFERENCE_ALIASES = {"user": "profiles"}

NUMERIC_PROFILE_COLUMNS = ["mileage", "actual_distance", "planned_distance", "fuel_used", "reimbursement"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def table_inventory(spark, tables: dict[str, DataFrame | None], candidates=None) -> DataFrame:
    """Per candidate name: exists, stored row count (copies included), top-level column count."""
    candidates = candidates or DEFAULT_CANDIDATES
    parts = []
    for name in candidates:
        df = tables.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name,)], "table_name string").select(
                "table_name", F.lit(False).alias("exists"), F.lit(None).cast("bigint").alias("row_count"),
                F.lit(None).cast("int").alias("column_count"),
            ))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            ))
    return _union_all(parts)


_COMPLEX = (T.StructType, T.ArrayType, T.MapType)


def _typed_value(c, dtype: T.DataType):
    """A column's value in a struct with one slot per type family, so values of one
    column sort in their natural order while all columns share one schema."""
    slots = {"s": None, "l": None, "d": None, "t": None, "b": None, "dt": None}
    if isinstance(dtype, T.StringType):
        slots["s"] = c
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        slots["l"] = c.cast("long")
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        slots["d"] = c.cast("double")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        slots["t"] = c.cast("timestamp")
    elif isinstance(dtype, T.BooleanType):
        slots["b"] = c
    elif isinstance(dtype, T.DateType):
        slots["dt"] = c
    else:
        slots["s"] = c.cast("string")
    kinds = {"s": "string", "l": "long", "d": "double", "t": "timestamp", "b": "boolean", "dt": "date"}
    return F.struct(*[
        (slots[k] if slots[k] is not None else F.lit(None)).cast(kinds[k]).alias(k) for k in kinds
    ])


def _sample_text(v):
    """Text of a typed value; timestamps as UTC 'yyyy-MM-dd HH:mm:ss' plus the fraction when non-zero."""
    whole = F.date_format(v["t"], "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(v["t"], "SSSSSS"), "0+$", "")
    ts_text = F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))
    return F.coalesce(v["s"], v["l"].cast("string"), v["d"].cast("string"), ts_text, v["b"].cast("string"),
                      v["dt"].cast("string"))


def column_profile(tables: dict[str, DataFrame], n_samples: int = 3) -> DataFrame:
    """Per table column: position, SQL type name, whether nulls occur, the smallest distinct values.

    A table takes one scan per sample: the first finds nulls and the minimum of
    every column, each next one the minimum of the values above the last. All are
    plain aggregates of one row, so no values are shuffled or sorted. Struct,
    array and map columns have no samples.
    """
    parts = []
    for table, df in tables.items():
        spark, fields = df.sparkSession, df.schema.fields
        # Times stay numbers on their way through Python, whose local zone must not matter.
        is_time = {i: isinstance(f.dataType, T.TimestampType) for i, f in enumerate(fields)}
        value = {i: F.unix_micros(f"`{f.name}`") if is_time[i] else F.col(f"`{f.name}`") for i, f in enumerate(fields)}
        simple = [i for i, f in enumerate(fields) if not isinstance(f.dataType, _COMPLEX)]
        nulls = [F.coalesce(F.bool_or(value[i].isNull()), F.lit(False)).alias(f"n{i}") for i in value]

        def figures(aggregates):
            """A one-row aggregate, computed once, as a struct to use in expressions."""
            found = df.agg(*aggregates)
            return spark.createDataFrame([found.first()], found.schema).select(F.struct("*")).scalar()

        smallest = []
        for k in range(n_samples if simple else 1):
            above = {i: value[i] if not k else F.when(value[i] > smallest[-1][f"v{i}"], value[i]) for i in simple}
            smallest.append(figures([F.min(above[i]).alias(f"v{i}") for i in simple] + (nulls if not k else [])))
        figures_row = spark.range(1).select(*[step.alias(f"s{k}") for k, step in enumerate(smallest)])

        def sample(k, i):
            stored = F.col(f"s{k}.v{i}")
            return _sample_text(_typed_value(F.timestamp_micros(stored) if is_time[i] else stored, fields[i].dataType))

        parts.append(figures_row.select(F.inline(F.array(*[F.struct(
            F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"s0.n{i}").alias("has_nulls"),
            (F.filter(F.array(*[sample(k, i) for k in range(n_samples)]),
                      lambda text: text.isNotNull()) if i in simple else F.lit(None)).cast("array<string>").alias("samples"),
        ) for i, f in enumerate(fields)]))))
    return _union_all(parts).orderBy("table_name", "position")


def numeric_profile(df: DataFrame, columns=None) -> DataFrame:
    """Per numeric column: min, max, mean and sum of non-null values, and the null count."""
    columns = [c for c in (columns or NUMERIC_PROFILE_COLUMNS) if c in df.columns]
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__mean"),
                 F.sum(v).alias(f"{c}__sum"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sum").alias("sum"),
            F.col(f"{c}__nulls").alias("null_count"),
        )
        for c in columns
    ])
    return df.agg(*aggs).select(F.inline(rows))


def date_range_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and timestamp column: earliest, latest and whole days between (0 when all null)."""
    parts = []
    for table, df in tables.items():
        ts_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
        if not ts_cols:
            continue
        aggs = []
        for c in ts_cols:
            aggs += [F.min(c).cast("timestamp").alias(f"{c}__lo"), F.max(c).cast("timestamp").alias(f"{c}__hi")]
        rows = F.array(*[
            F.struct(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(f"{c}__lo").alias("earliest"), F.col(f"{c}__hi").alias("latest"),
                F.coalesce(C.days_between(f"{c}__lo", f"{c}__hi"), F.lit(0)).cast("bigint").alias("span_days"),
            )
            for c in ts_cols
        ])
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    return _union_all(parts)


def signup_profile(profiles: DataFrame, as_of=None) -> DataFrame:
    """Profiles per stored tier text, with whole-table first and latest signup and recent signups."""
    whole = profiles.agg(
        F.min("created_at").alias("first_signup"), F.max("created_at").alias("latest_signup"),
        F.count_if(C.since("created_at", as_of, 30)).alias("signups_30d"),
    )
    per_tier = profiles.where(F.col("subscription_tier").isNotNull()).groupBy("subscription_tier").agg(
        F.count(F.lit(1)).alias("profiles")
    )
    figures = whole.select(F.struct("first_signup", "latest_signup", "signups_30d")).scalar()
    return per_tier.select(
        "subscription_tier", "profiles",
        figures["first_signup"].alias("first_signup"),
        figures["latest_signup"].alias("latest_signup"),
        figures["signups_30d"].alias("signups_30d"),
    ).orderBy("subscription_tier")


def reference_candidates(tables: dict[str, DataFrame], aliases: dict | None = None) -> list[tuple[str, str, str]]:
    """(table, column, referenced table) for each ``X_id`` column whose X or Xs table exists."""
    aliases = {**REFERENCE_ALIASES, **(aliases or {})}
    out = []
    for table, df in tables.items():
        for c in df.columns:
            if c == "id" or not c.endswith("_id"):
                continue
            stem = c[: -len("_id")]
            for ref in (aliases.get(stem), stem, stem + "s"):
                if ref is not None and ref in tables:
                    out.append((table, c, ref))
                    break
    return out


def relationship_inference(tables: dict[str, DataFrame], aliases: dict | None = None) -> DataFrame:
    """Per inferred foreign key: rows with a value, rows whose value matches the referenced id, the rest."""
    parts = []
    for table, column, ref in reference_candidates(tables, aliases):
        # Rows are counted per value first, so a value held by a large share of
        # rows reaches the join as one row.
        values = tables[table].where(F.col(column).isNotNull() & (F.col(column) != "")).groupBy(
            F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = tables[ref].select(F.col("id").alias("_k")).distinct()
        joined = values.join(keys, values["_v"] == keys["_k"], "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("with_value"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n"))), F.lit(0)).alias("matched"),
        ).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(ref).alias("ref_table"),
            "with_value", "matched", (F.col("with_value") - F.col("matched")).alias("unmatched"),
        ))
    return _union_all(parts)
