"""Jobs: reports over the signals or expenses that match chosen filters.

Each stores the matching rows once, derives its summaries from them, and writes
all of it as CSV into a new folder (or ``out_dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.jobs.expenses import ledger
from odoflow.jobs.signals import events
from odoflow.operators import expenses as expense_ops
from odoflow.operators import signals as signal_ops
from odoflow.session import fresh_path, output_root
from odoflow.sinks import reports, tables
from odoflow.sources import open_source

SIGNAL_HEADERS = {
    "time_utc": "Time (UTC)", "user": "User", "email": "Email", "event_family": "Event Family", "action_label": "Action",
    "feature_display": "Feature", "source": "Source", "platform": "Platform", "subscription_tier": "Subscription",
    "gate_strategy": "Gate Strategy", "experiment": "Experiment", "trip_id": "Trip ID",
}
EXPENSE_HEADERS = {
    "created_utc": "Created At (UTC)", "expense_date": "Expense Date (UTC)", "user_display": "User",
    "subscription_tier": "Tier", "expense_type": "Type", "expense_subtype": "Category", "amount": "Amount ($)",
    "vendor": "Vendor", "place_name": "Location", "trip_id": "Trip ID", "receipt": "Receipt", "notes": "Notes",
}


def _stored(df: DataFrame, path: str) -> DataFrame:
    tables.write_table(df, path)
    return tables.read_back(df, path, df.columns)


def _with_headers(rows: DataFrame, headers: dict[str, str]) -> DataFrame:
    return rows.select(*[F.col(c).alias(header) for c, header in headers.items()])


def filtered_signal_report(spark: SparkSession, source_dir: str, as_of=None, days: float = 30,
                           families=("Upgrade Intent",), platforms=("ios", "iOS", "android"), features=(),
                           out_dir: str | None = None) -> DataFrame:
    """The upgrade signals of the chosen families, platforms and features, formatted for review.

    An empty list filters nothing; a filled one leaves out signals without a
    value. Headline counts, funnel, timeline, top features and actions and the
    per-user summary of the same signals are written beside the report.
    """
    src = open_source(spark, source_dir)
    root = out_dir or fresh_path(output_root(spark), "signal_report")
    chosen = {"event_family": families, "platform": platforms, "feature_display": features}
    kept = _stored(signal_ops.facet_filter(events(src, as_of, days), chosen), f"{root}/events")

    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("-")).alias(c)

    formatted = [
        "id", F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss").alias("time_utc"),
        C.user_display("full_name", "user_id", blank_names=False).alias("user"),
        *[text(c) for c in ("email", "event_family", "action_label", "feature_display", "source", "platform",
                            "subscription_tier", "gate_strategy")],
        C.experiment_label("experiment_name", "experiment_variant").alias("experiment"), text("trip_id"),
    ]
    newest_first = kept.orderBy(F.col("event_ts").desc_nulls_last(), "id").select(*formatted)
    for name, frame in {
        "report": _with_headers(newest_first, SIGNAL_HEADERS),
        "kpis": signal_ops.signal_kpis(kept),
        "funnel": signal_ops.conversion_funnel(kept),
        "timeline": signal_ops.signal_timeline(kept, days),
        "top_features": signal_ops.top_intent_features(kept),
        "top_actions": signal_ops.top_actions(kept),
        "users": signal_ops.signal_user_summary(kept, src.profiles, src.auth_users),
    }.items():
        reports.csv_export(frame, f"{root}/{name}")
    return kept.select(*formatted)


def filtered_expense_report(spark: SparkSession, source_dir: str, as_of=None, days: float = 90,
                            types=("Gas", "Trip"), tiers=("free", "-"), receipt: str = "yes",
                            out_dir: str | None = None) -> DataFrame:
    """The expenses of the chosen types and owner tiers, with or without a receipt, formatted for review.

    An empty list filters nothing; ``receipt`` is 'all', 'yes' or 'no'. Headline
    figures, type shares, daily trend, type summary and top spenders of the same
    expenses are written beside the report.
    """
    src = open_source(spark, source_dir)
    root = out_dir or fresh_path(output_root(spark), "expense_report")
    chosen = {"expense_type": types, "subscription_tier": tiers}
    kept = _stored(signal_ops.facet_filter(ledger(src, as_of, days), chosen, {"has_receipt": receipt}), f"{root}/expenses")

    def text(c: str) -> Column:
        return F.when(F.col(c) == "", F.lit("-")).otherwise(F.col(c)).alias(c)

    formatted = [
        "id", F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("created_utc"),
        F.date_format("expense_date", "yyyy-MM-dd").alias("expense_date"), "user_display", "subscription_tier",
        "expense_type", "expense_subtype", C.round_half_even("amount", 2).alias("amount"), text("vendor"),
        text("place_name"), text("trip_id"), F.when(F.col("has_receipt"), "Yes").otherwise("No").alias("receipt"),
        text("notes"),
    ]
    newest_first = kept.orderBy(F.col("created_at").desc(), "expense_type", "id").select(*formatted)
    for name, frame in {
        "report": _with_headers(newest_first, EXPENSE_HEADERS),
        "kpis": expense_ops.expense_kpis(kept),
        "type_share": expense_ops.expense_type_share(kept),
        "daily_trend": expense_ops.expense_daily_trend(kept),
        "type_summary": expense_ops.expense_type_summary(kept),
        "top_spenders": expense_ops.top_spenders(kept, src.profiles),
    }.items():
        reports.csv_export(frame, f"{root}/{name}")
    return kept.select(*formatted)
