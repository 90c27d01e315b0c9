"""Declared schemas of the app's exported tables.

Jobs read with these schemas instead of inferring them, so a missing column
becomes a typed null and a type change fails at read time rather than deep in a
metric.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B, L, TS = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROFILES = _schema(
    ("id", S), ("full_name", S), ("photo_url", S), ("phone_number", S),
    ("subscription_tier", S), ("created_at", TS), ("updated_at", TS),
)

APP_METADATA = T.StructType([
    T.StructField("provider", S, True),
    T.StructField("providers", T.ArrayType(S, True), True),
])

AUTH_USERS = _schema(
    ("id", S), ("email", S), ("phone", S), ("app_metadata", APP_METADATA),
    ("created_at", TS), ("email_confirmed_at", TS), ("confirmed_at", TS),
    ("last_sign_in_at", TS),
)

# The 21 stored trip columns, in storage order.
TRIPS = _schema(
    ("id", S), ("user_id", S), ("date", TS), ("start_time", TS), ("end_time", TS),
    ("start_location", S), ("end_location", S), ("mileage", D), ("actual_distance", D),
    ("planned_distance", D), ("purpose", S), ("is_round_trip", B), ("notes", S),
    ("status", S), ("waypoints", S), ("actual_route", S), ("planned_route", S),
    ("fuel_used", D), ("reimbursement", D), ("created_at", TS), ("updated_at", TS),
)
TRIP_COLUMNS = [f.name for f in TRIPS.fields]

_EXPENSE_COMMON = [
    ("id", S), ("trip_id", S), ("user_id", S), ("created_at", TS), ("date", TS),
]
_EXPENSE_TAIL = [("vendor", S), ("place_name", S), ("notes", S), ("receipt_image_url", S)]

GAS_EXPENSES = _schema(*_EXPENSE_COMMON, ("quantity", D), ("unit_price", D), ("unit", S), *_EXPENSE_TAIL)
MAINTENANCE_EXPENSES = _schema(*_EXPENSE_COMMON, ("type", S), ("amount", D), *_EXPENSE_TAIL)
CUSTOM_EXPENSES = _schema(*_EXPENSE_COMMON, ("name", S), ("amount", D), *_EXPENSE_TAIL)

GLOBAL_DESTINATIONS = _schema(
    ("id", S), ("description", S), ("latitude", D), ("longitude", D), ("usage_count", L),
    ("created_at", TS), ("updated_at", TS), ("last_used_at", TS),
)

UPGRADE_INTENT_LOG = _schema(
    ("id", S), ("user_id", S), ("feature_name", S), ("timestamp", TS), ("metadata", S),
)

# Keys an upgrade event's JSON metadata may carry.
EVENT_METADATA = _schema(
    ("event_kind", S), ("event_name", S), ("feature_name", S), ("platform", S), ("source", S),
    ("flow", S), ("trip_id", S), ("gate_strategy", S), ("subscription_tier", S),
    ("experiment_name", S), ("experiment_variant", S),
)

QUERY_LOG = _schema(("function", S), ("execution_time", D), ("timestamp", TS), ("ok", B))

# Legacy users table of the first schema version.
LEGACY_USERS = _schema(("id", S), ("email", S), ("name", S), ("created_at", TS), ("updated_at", TS))

# Stored totals of each user's trips per creation month.
USER_MONTHS = _schema(("user_id", S), ("trip_month", T.DateType()), ("month_trips", L), ("distance", D),
                      ("duration_min", D), ("first_trip_at", TS), ("last_trip_at", TS))

# Tables read with a declared schema. trip_expenses has an open schema: its
# columns vary between exports and are resolved by alias after reading.
DECLARED = {
    "profiles": PROFILES,
    "auth_users": AUTH_USERS,
    "trips": TRIPS,
    "gas_expenses": GAS_EXPENSES,
    "maintenance_expenses": MAINTENANCE_EXPENSES,
    "custom_expenses": CUSTOM_EXPENSES,
    "global_destinations": GLOBAL_DESTINATIONS,
    "upgrade_intent_log": UPGRADE_INTENT_LOG,
    "query_log": QUERY_LOG,
    "users": LEGACY_USERS,
}

# The app's tables, in the order reports list them.
APP_TABLES = [
    "profiles", "auth_users", "trips", "gas_expenses", "maintenance_expenses",
    "custom_expenses", "trip_expenses", "global_destinations", "upgrade_intent_log",
    "query_log",
]
