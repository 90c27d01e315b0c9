"""Upgrade signals: headline, funnel, timeline, per-user summary and feeds.

Operators take the parsed events of ``plans.events.upgrade_events_core``
(after any facet filter). Contact details are attached late: per user after
aggregating, or to the newest rows of a feed only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.accounts import owner_contacts
from odoflow.plans.events import enrich_events
from odoflow.plans.numbering import numbered

UPGRADE_INTENT, CONVERSION_EVENT = "upgrade_intent", "conversion_event"


def facet_filter(df: DataFrame, facets: dict | None = None, flags: dict | None = None) -> DataFrame:
    """AND of IN-lists per facet column; an empty or missing list means no filter.

    ``flags`` maps a boolean column to 'all', 'yes' or 'no'.
    """
    for column, values in (facets or {}).items():
        if values:
            df = df.where(F.col(column).isin(list(values)))
    for column, choice in (flags or {}).items():
        if choice == "yes":
            df = df.where(F.col(column))
        elif choice == "no":
            df = df.where(~F.col(column))
    return df


def signal_kpis(events: DataFrame) -> DataFrame:
    """Events, distinct users, intents, conversions and purchase starts."""
    kind, name = F.col("event_kind"), F.col("event_name")
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(kind == UPGRADE_INTENT).alias("upgrade_intents"),
        F.count_if(kind == CONVERSION_EVENT).alias("conversion_events"),
        F.count_if(name == "premium_purchase_started").alias("purchase_starts"),
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Purchase starters and completers (distinct users), export attempts and completions (events).

    The steps are counted independently, so a rate can exceed 100.
    """
    name = F.col("event_name")

    def users_named(n):
        return F.count_distinct(F.when(name == n, F.col("user_id")))

    agg = events.agg(
        users_named("premium_purchase_started").alias("purchase_started_users"),
        users_named("premium_purchase_completed").alias("purchase_completed_users"),
        F.count_if(name == "trip_export_attempted").alias("export_attempts"),
        F.count_if(name == "trip_export_completed").alias("export_completions"),
    )
    return agg.select(
        "purchase_started_users", "purchase_completed_users",
        C.safe_pct("purchase_completed_users", "purchase_started_users").alias("purchase_rate"),
        "export_attempts", "export_completions",
        C.safe_pct("export_completions", "export_attempts").alias("export_rate"),
    )


def timeline_bucket(ts: str, days: float | None = None, granularity: str | None = None):
    """Hourly buckets for windows of up to 7 days (or granularity 'hour'), else daily."""
    unit = granularity or ("hour" if days is not None and days <= 7 else "day")
    return F.date_trunc(unit, F.col(ts))


def signal_timeline(events: DataFrame, days: float = 30) -> DataFrame:
    """Events per time bucket and family; events without a time are left out."""
    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(timeline_bucket("event_ts", days).alias("bucket_start"), "event_family")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("bucket_start", "event_family")
    )


def signal_user_summary(events: DataFrame, profiles: DataFrame, raw_auth: DataFrame) -> DataFrame:
    """Per user: display name, email, events, intents, conversions, first and last signal.

    Events are aggregated per user first; name and email are then looked up
    once per user (events without a user form one group and match nothing).
    """
    kind = F.col("event_kind")
    agg = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(kind == UPGRADE_INTENT).alias("intents"),
        F.count_if(kind == CONVERSION_EVENT).alias("conversions"),
        F.min("event_ts").alias("first_signal"),
        F.max("event_ts").alias("last_signal"),
    )
    contacts = owner_contacts(profiles, raw_auth)
    joined = agg.join(contacts, agg["user_id"] == contacts["_contact_id"], "left")
    return joined.select(
        "user_id",
        C.user_display("full_name", "user_id", blank_names=False).alias("display"),
        F.coalesce("email", F.lit("-")).alias("email"),
        "events", "intents", "conversions", "first_signal", "last_signal",
    ).orderBy(F.col("events").desc(), F.col("user_id").asc_nulls_first())


def _top_counts(df: DataFrame, column, name: str, k: int) -> DataFrame:
    return (
        df.groupBy(F.coalesce(column, F.lit("Unknown")).alias(name))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col(name).asc())
        .limit(k)
    )


def top_intent_features(events: DataFrame, k: int = 10) -> DataFrame:
    """The features that most often trigger upgrade intent."""
    intents = events.where(F.col("event_kind") == UPGRADE_INTENT)
    return _top_counts(intents, F.col("feature_display"), "feature", k)


def top_actions(events: DataFrame, k: int = 10) -> DataFrame:
    """The most frequent signal actions."""
    return _top_counts(events, F.col("action_label"), "action", k)


def signal_feed(events: DataFrame, profiles: DataFrame, raw_auth: DataFrame, limit: int = 100) -> DataFrame:
    """The newest events formatted for review and export; missing text is '-'.

    Contact details are attached to the ``limit`` newest events only, from
    profiles and accounts cut down to their users (at most ``limit`` ids).
    """
    order = [F.col("event_ts").desc_nulls_last(), F.col("id").asc()]
    newest = events.orderBy(*order).limit(limit)
    ids = newest.select(F.col("user_id").alias("_top_id"))
    prof = profiles.join(ids, profiles["id"] == ids["_top_id"], "left_semi")
    auth = raw_auth.join(ids, raw_auth["id"] == ids["_top_id"], "left_semi")
    enriched = enrich_events(newest, prof, auth)

    def text(c):
        return F.coalesce(F.col(c), F.lit("-")).alias(c)

    return enriched.select(
        "id", F.col("event_ts").alias("time"),
        C.user_display("full_name", "user_id", blank_names=False).alias("user"),
        text("email"), text("event_family"), text("action_label"), text("feature_display"),
        text("source"), text("platform"), text("subscription_tier"), text("gate_strategy"),
        C.experiment_label("experiment_name", "experiment_variant").alias("experiment"),
        text("trip_id"),
    ).orderBy(F.col("time").desc_nulls_last(), F.col("id").asc())


def experiment_results(events: DataFrame) -> DataFrame:
    """Users, purchases and difference from ``control`` for each variant of each experiment.

    A user belongs to the variant they saw first in an experiment, and has
    converted if they completed a premium purchase then or later. ``z_score`` is
    that of two proportions with pooled variance. Events are cut down to one row
    per user and experiment before anything is joined.
    """
    known = events.where("user_id is not null and event_ts is not null")
    seen = known.where(~C.is_blank("experiment_name") & ~C.is_blank("experiment_variant"))
    first = seen.groupBy("experiment_name", "user_id").agg(
        F.min(F.struct("event_ts", "id", "experiment_variant")).alias("first"))
    purchases = (known.where(F.col("event_name") == "premium_purchase_completed")
                 .groupBy("user_id").agg(F.max("event_ts").alias("last_purchase")))
    counts = (first.join(purchases, "user_id", "left")
              .groupBy("experiment_name", F.col("first.experiment_variant").alias("experiment_variant"))
              .agg(F.count(F.lit(1)).alias("users"),
                   F.count_if(F.col("last_purchase") >= F.col("first.event_ts")).alias("converted_users")))
    control = counts.where("experiment_variant = 'control'").select(
        "experiment_name", F.col("users").alias("m"), F.col("converted_users").alias("control_converted"))
    rate, control_rate = F.col("converted_users") / F.col("users"), F.col("control_converted") / F.col("m")
    pooled = (F.col("converted_users") + F.col("control_converted")) / (F.col("users") + F.col("m"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("users") + 1 / F.col("m")))
    is_other = F.col("experiment_variant") != "control"
    return counts.join(control, "experiment_name", "left").select(
        "experiment_name", "experiment_variant", "users", "converted_users", (100 * rate).alias("conversion_rate"),
        F.when(is_other, 100 * rate - 100 * control_rate).alias("control_diff"),
        F.when(is_other & (pooled > 0) & (pooled < 1), (rate - control_rate) / error).alias("z_score"))


def facet_options(events: DataFrame, ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """The distinct non-null values each signal and expense filter offers, ranked per facet.

    Tier facets need owner tiers; they are resolved on distinct (user, tier)
    pairs rather than on every event or expense row.
    """
    tiers = profiles.select(F.col("id").alias("_pid"), F.col("subscription_tier").alias("_profile_tier"))
    event_users = events.select("user_id", "_event_tier").distinct()
    signal_tiers = event_users.join(tiers, event_users["user_id"] == tiers["_pid"], "left").select(
        F.lit("signal_tier").alias("facet"), F.coalesce("_event_tier", "_profile_tier").alias("value"))
    ledger_users = ledger.select("user_id").distinct()
    expense_tiers = ledger_users.join(tiers, ledger_users["user_id"] == tiers["_pid"], "left").select(
        F.lit("expense_tier").alias("facet"), F.coalesce("_profile_tier", F.lit("-")).alias("value"))
    plain = events.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("facet"), F.col(column).alias("value"))
        for name, column in {"family": "event_family", "platform": "platform", "feature": "feature_display"}.items()
    ]))).unionByName(ledger.select(F.lit("expense_type").alias("facet"), F.col("expense_type").alias("value")))
    values = plain.unionByName(signal_tiers).unionByName(expense_tiers)
    distinct = values.where(F.col("value").isNotNull()).distinct()
    # Features are free text, so a facet can have any number of values.
    return numbered(distinct, "facet", "value", within="facet").select("facet", "value", F.col("row_number").cast("int").alias("position"))
