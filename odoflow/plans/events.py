"""Upgrade events: the in-app upgrade-intent and conversion log, parsed and enriched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odoflow.functions import columns as C
from odoflow.plans.accounts import owner_contacts
from odoflow.sources.schemas import EVENT_METADATA

EVENT_COLUMNS = [
    "id", "event_ts", "user_id", "full_name", "email", "phone_number", "event_family", "event_kind",
    "event_name", "action_label", "feature_display", "source", "platform", "flow", "trip_id",
    "subscription_tier", "gate_strategy", "experiment_name", "experiment_variant",
]

# Event kinds with their display family; every other kind is 'Other'.
EVENT_FAMILIES = {"upgrade_intent": "Upgrade Intent", "conversion_event": "Conversion Event"}


def parse_metadata(text: Column) -> Column:
    """The metadata JSON object as a struct; text that is not an object gives nulls.

    The text is parsed as the only element of an array, which rejects text after
    the object; malformed text never fails a task.
    """
    is_object = F.regexp_like(text, F.lit(r"^\s*\{"))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(EVENT_METADATA),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(is_object & (F.size(parsed) == 1), F.get(parsed, 0))


METADATA_KEYS = [f.name for f in EVENT_METADATA.fields]


def event_metadata_flatten(events: DataFrame, column: str = "metadata", prefix: str = "") -> DataFrame:
    """The metadata keys as columns (``prefix`` + key); metadata that is not an object gives nulls."""
    meta = parse_metadata(F.col(column))
    return events.select("*", *[meta.getField(k).alias(prefix + k) for k in METADATA_KEYS])


def event_kind(meta: Column, feature_name: Column) -> Column:
    prefix = F.substring_index(feature_name, ":", 1)
    return F.coalesce(meta.getField("event_kind"), prefix, F.lit("unknown"))


def event_family(kind: Column) -> Column:
    expr = F.lit("Other")
    for k, label in reversed(list(EVENT_FAMILIES.items())):
        expr = F.when(kind == k, F.lit(label)).otherwise(expr)
    return expr


def parse_events(log: DataFrame) -> DataFrame:
    """Kind, name, family, labels and metadata fields of each log row.

    ``feature_name`` splits at its first colon into prefix and suffix. Kind is
    the metadata's, else the prefix, else 'unknown'; name is the metadata's,
    else the suffix, else the whole feature name; the displayed feature is the
    metadata's feature, else the suffix, else the whole name.
    """
    meta = parse_metadata(F.col("metadata"))
    fname = F.col("feature_name")
    suffix = F.when(F.instr(fname, ":") > 0, F.substring(fname, F.instr(fname, ":") + 1, 1 << 30))
    kind = event_kind(meta, fname)
    name = F.coalesce(meta.getField("event_name"), suffix, fname)
    return log.select(
        "id",
        F.col("timestamp").alias("event_ts"),
        "user_id",
        kind.alias("event_kind"),
        name.alias("event_name"),
        F.coalesce(meta.getField("feature_name"), suffix, fname).alias("feature_display"),
        *[meta.getField(k).alias(k) for k in (
            "source", "platform", "flow", "trip_id", "gate_strategy", "experiment_name", "experiment_variant",
        )],
        meta.getField("subscription_tier").alias("_event_tier"),
    ).select(
        "*",
        event_family(F.col("event_kind")).alias("event_family"),
        C.humanize_label("event_name").alias("action_label"),
    )


def enrich_events(events: DataFrame, profiles: DataFrame, raw_auth: DataFrame) -> DataFrame:
    """Add name, phone and tier from profiles and email from login accounts.

    The event's own tier wins over the profile's. Events take part in one left
    join, against the per-user contacts (one row per id), so the event count
    never changes and AQE can split the partitions of a very active user.
    """
    contacts = owner_contacts(profiles, raw_auth).withColumnRenamed("subscription_tier", "_profile_tier")
    joined = events.join(contacts, events["user_id"] == contacts["_contact_id"], "left")
    return joined.select(
        *[
            F.coalesce("_event_tier", "_profile_tier").alias("subscription_tier")
            if c == "subscription_tier" else F.col(c)
            for c in EVENT_COLUMNS
        ]
    )


def upgrade_events_core(log: DataFrame, as_of=None, days: float | None = 30) -> DataFrame:
    """Parsed upgrade events of the last ``days`` (None: all, null times kept), without contact details.

    Re-sent copies of a log row (same id) count once. Metrics that show no
    contact details read this frame and skip the profile and account joins.
    """
    if days is not None:
        log = log.where(C.since("timestamp", as_of, days))
    distinct_log = log.select("id", "user_id", "feature_name", "timestamp", "metadata").distinct()
    return parse_events(distinct_log)


def upgrade_events(log: DataFrame, profiles: DataFrame, raw_auth: DataFrame, as_of=None,
                   days: float | None = 30) -> DataFrame:
    """Analysis-ready upgrade events of the last ``days`` with contact details."""
    return enrich_events(upgrade_events_core(log, as_of, days), profiles, raw_auth)
