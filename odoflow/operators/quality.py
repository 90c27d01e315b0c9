"""Trip data quality, schema constraint checks and the data-call log summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.trips import distinct_trips

# The key trip fields the quality figures score: text fields, then numeric.
TEXT_FIELDS = ["start_location", "end_location", "purpose"]
NUMERIC_FIELDS = ["fuel_used", "mileage", "actual_distance"]
KEY_FIELDS = TEXT_FIELDS + NUMERIC_FIELDS


def _field_counts(trips: DataFrame) -> DataFrame:
    """One row: trips, and per key field its non-null, zero and strict counts (absent fields 0)."""
    present = [f for f in KEY_FIELDS if f in trips.columns]
    t = distinct_trips(trips, *present)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in KEY_FIELDS:
        if f not in present:
            aggs += [F.lit(0).alias(f"{f}_nonnull"), F.lit(0).alias(f"{f}_zero"), F.lit(0).alias(f"{f}_strict")]
            continue
        aggs.append(F.count(f).alias(f"{f}_nonnull"))
        if f in NUMERIC_FIELDS:
            aggs.append(F.count_if(F.col(f) == 0).alias(f"{f}_zero"))
            aggs.append(F.count_if(F.col(f).isNotNull() & (F.col(f) != 0)).alias(f"{f}_strict"))
    return t.agg(*aggs)


def _completeness_columns():
    n = F.col("n")
    lenient = [F.col(f"{f}_nonnull") for f in TEXT_FIELDS]
    strict = [F.col(f"{f}_nonnull") for f in TEXT_FIELDS]
    for f in NUMERIC_FIELDS:
        lenient.append(F.least(F.col(f"{f}_nonnull"), n - F.col(f"{f}_zero")))
        strict.append(F.col(f"{f}_strict"))

    def pct(parts):
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return C.safe_pct(total, n * len(KEY_FIELDS))

    return pct(lenient), pct(strict)


def completeness_score(trips: DataFrame) -> DataFrame:
    """Lenient completeness (a numeric field loses max(nulls, zeros)) and a strict variant."""
    lenient, strict = _completeness_columns()
    return _field_counts(trips).select(lenient.alias("completeness"), strict.alias("strict_completeness"))


def field_completeness(trips: DataFrame) -> DataFrame:
    """Per key field: humanized name, non-null count, total and percent filled."""
    counts = _field_counts(trips)
    rows = F.array(*[
        F.struct(
            C.humanize_label(F.lit(f)).alias("field"), F.col(f"{f}_nonnull").cast("bigint").alias("non_null"),
            F.col("n").alias("total"), C.safe_pct(f"{f}_nonnull", "n").alias("percent"),
        )
        for f in KEY_FIELDS
    ])
    return counts.select(F.inline(rows))


def _quality_counts(trips: DataFrame) -> DataFrame:
    t = distinct_trips(trips, *KEY_FIELDS)
    lenient, _ = _completeness_columns()
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in KEY_FIELDS:
        aggs.append(F.count(f).alias(f"{f}_nonnull"))
        if f in NUMERIC_FIELDS:
            aggs.append(F.count_if(F.col(f) == 0).alias(f"{f}_zero"))
    aggs += [
        F.count_if(F.col("start_location").isNull()).alias("null_start_locations"),
        F.count_if(F.col("fuel_used").isNull() | (F.col("fuel_used") == 0)).alias("missing_fuel"),
        F.count_if(F.col("purpose").isNull() | (F.col("purpose") == "")).alias("missing_purpose"),
    ]
    return t.agg(*aggs).select("*", lenient.alias("completeness"))


def quality_report(trips: DataFrame) -> DataFrame:
    """``metric, value`` rows: completeness and missing locations, fuel and purposes."""
    q = _quality_counts(trips)
    names = ["completeness", "null_start_locations", "missing_fuel", "missing_purpose"]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])
    return q.select(F.inline(rows))


def quality_recommendations(trips: DataFrame) -> DataFrame:
    """The rules that fire, with the tested figure, or one all-clear row."""
    q = _quality_counts(trips)
    fuel_share = C.safe_pct("missing_fuel", "n")
    purpose_share = C.safe_pct("missing_purpose", "n")
    rules = [
        ("low_completeness", F.col("completeness"), F.col("completeness") < 80),
        ("missing_fuel", fuel_share, fuel_share > 50),
        ("missing_purpose", purpose_share, purpose_share > 30),
    ]
    fired = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), value.cast("double").alias("value")))
        for rule, value, cond in rules
    ]))
    clear = F.array(F.struct(F.lit("all_clear").alias("rule"), F.lit(None).cast("double").alias("value")))
    return q.select(F.inline(F.when(F.size(fired) > 0, fired).otherwise(clear)))


def _key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is null or shared with another row, as one count."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_rows") > 1), F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("violations")
    )


def _rows(table: str, checks: list) -> list:
    return [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(col).cast("bigint").alias("violations")) for rule, col in checks]


def constraint_check(profiles: DataFrame, trips: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Violation counts of keys and checks the storage does not enforce, rows as stored.

    Each table is checked in one aggregate (plus one grouping for its key),
    and the trip-to-profile key with one anti-join of per-owner row counts.
    """
    by_email = auth_users.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("id").alias("_ids"),
        F.count_if(F.col("id").isNull()).alias("_null_ids"),
    )
    email_dupes = by_email.agg(F.coalesce(F.sum(
        F.when((F.col("_ids") > 1) | (F.col("_null_ids") > 0), F.col("_n") - F.col("_null_ids")).otherwise(0)
        + F.when(F.col("_n") > 1, F.col("_null_ids")).otherwise(0)
    ), F.lit(0)))
    profile_ids = profiles.select(F.col("id").alias("_pid"))
    per_owner = trips.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_owner.join(profile_ids, per_owner["user_id"] == profile_ids["_pid"], "left_anti")
    trip_checks = trips.agg(
        F.count_if(F.col("user_id").isNull()).alias("user_id_not_null"),
        F.count_if(F.col("created_at").isNull()).alias("created_at_not_null"),
        F.count_if(F.coalesce("actual_distance", "mileage") < 0).alias("non_negative_distance"),
        F.count_if(F.col("end_time") < F.col("start_time")).alias("non_negative_duration"),
    ).select(
        "*",
        _key_violations(profiles).scalar().alias("profiles_pk"),
        _key_violations(trips).scalar().alias("trips_pk"),
        _key_violations(auth_users).scalar().alias("auth_pk"),
        email_dupes.scalar().alias("unique_email"),
        orphans.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar().alias("user_foreign_key"),
    )
    rows = (
        _rows("profiles", [("primary_key", "profiles_pk")])
        + _rows("trips", [("primary_key", "trips_pk")])
        + _rows("auth_users", [("primary_key", "auth_pk"), ("unique_email", "unique_email")])
        + _rows("trips", [(r, r) for r in ("user_id_not_null", "created_at_not_null", "non_negative_distance",
                                          "non_negative_duration", "user_foreign_key")])
    )
    return trip_checks.select(F.inline(F.array(*rows)))


SLOW_CALL_SECONDS = 1.0


def query_log_summary(query_log: DataFrame) -> DataFrame:
    """Per data-call function: calls, mean/max/min seconds (0.001), slow calls, errors, success rate."""
    secs = F.col("execution_time")
    agg = query_log.groupBy("function").agg(
        F.count(F.lit(1)).alias("calls"),
        C.round_half_even(F.avg(secs), 3).alias("avg_seconds"),
        C.round_half_even(F.max(secs), 3).alias("max_seconds"),
        C.round_half_even(F.min(secs), 3).alias("min_seconds"),
        F.count_if(secs > SLOW_CALL_SECONDS).alias("slow_calls"),
        F.count_if(~F.col("ok")).alias("errors"),
        F.count_if(F.col("ok")).alias("_ok"),
    )
    return agg.select(
        "function", "calls", "avg_seconds", "max_seconds", "min_seconds", "slow_calls", "errors",
        C.safe_pct("_ok", "calls").alias("success_rate"),
    ).orderBy(F.col("function").asc_nulls_first())
