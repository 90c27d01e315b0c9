"""Expense summaries over the ledger built by ``plans.ledger``.

The summaries take the core ledger (no owner details); the rankings attach
owner name and tier only to their top rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.ledger import EXPENSE_TYPES, attach_owner_details


def expense_kpis(ledger: DataFrame) -> DataFrame:
    """Records, total spend, distinct owners, mean per record, receipts and receipt rate."""
    agg = ledger.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count_distinct(F.nullif(F.col("user_id"), F.lit(""))).alias("unique_users"),
        F.count_if("has_receipt").alias("receipts"),
    )
    return agg.select(
        "records", "total_amount", "unique_users",
        C.safe_ratio("total_amount", "records").alias("avg_amount"),
        "receipts", C.safe_pct("receipts", "records").alias("receipt_rate"),
    )


def expense_type_share(ledger: DataFrame) -> DataFrame:
    """Spend and share of spend of all four types, absent types 0, in one aggregate."""
    agg = ledger.agg(
        *[F.coalesce(F.sum(F.when(F.col("expense_type") == t, F.col("amount"))), F.lit(0.0)).alias(t)
          for t in EXPENSE_TYPES],
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("_total"),
    )
    rows = F.array(*[
        F.struct(F.lit(t).alias("expense_type"), F.col(t).alias("total_amount"),
                 C.safe_pct(t, "_total").alias("share"))
        for t in EXPENSE_TYPES
    ])
    return agg.select(F.inline(rows))


def expense_daily_trend(ledger: DataFrame) -> DataFrame:
    """Spend and records per type and UTC day of the expense date, else of its creation."""
    day = F.to_date(F.coalesce("expense_date", "created_at"))
    return (
        ledger.groupBy("expense_type", day.alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"), F.count(F.lit(1)).alias("records"))
        .orderBy("day", "expense_type")
    )


def expense_type_summary(ledger: DataFrame) -> DataFrame:
    """Per type present: records, total and mean (rounded to the cent), receipts; largest first."""
    agg = ledger.groupBy("expense_type").agg(
        F.count(F.lit(1)).alias("records"),
        C.exact_sum("amount").alias("_total"),
        F.count_if("has_receipt").alias("receipts"),
    )
    return agg.select(
        "expense_type", "records",
        C.round_decimal("_total", 2).alias("total_amount"),
        C.rounded_mean("_total", "records", 2).alias("avg_amount"),
        "receipts",
    ).orderBy(F.col("total_amount").desc(), F.col("expense_type").asc())


def top_spenders(ledger: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` owners with the largest spend and their share of all spend.

    Ownerless rows form one group. Owners are ranked on numeric aggregates
    alone; display name and tier are attached to the ``k`` winners only, by
    a join against profiles cut down to those ids. The ledger total is a
    sum of the per-owner totals, a one-row aggregate used as a scalar.
    """
    agg = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        C.exact_sum("amount").alias("_total"),
        F.count_if("has_receipt").alias("receipts"),
    )
    total = agg.agg(F.sum("_total")).scalar()
    top = agg.orderBy(F.col("_total").desc(), F.col("user_id").asc()).limit(k)
    ids = top.select(F.col("user_id").alias("_top_id"))
    owners = profiles.join(ids, profiles["id"] == ids["_top_id"], "left_semi")
    return attach_owner_details(top, owners).select(
        "user_id", "user_display", "subscription_tier", "records",
        C.round_decimal("_total", 2).alias("total_amount"),
        C.rounded_mean("_total", "records", 2).alias("avg_amount"),
        "receipts",
        F.coalesce(C.round_decimal(F.try_divide(F.col("_total") * 100, total), 1), F.lit(0.0)).alias("share_pct"),
        "_total",
    ).orderBy(F.col("_total").desc(), F.col("user_id").asc()).drop("_total")


def expense_records(ledger: DataFrame, profiles: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ledger rows for review and export (amount rounded to the cent)."""
    order = [F.col("created_at").desc(), F.col("expense_type").asc(), F.col("id").asc()]
    newest = ledger.orderBy(*order).limit(limit)
    ids = newest.select(F.col("user_id").alias("_top_id"))
    owners = profiles.join(ids, profiles["id"] == ids["_top_id"], "left_semi")
    return attach_owner_details(newest, owners).select(
        "id", "created_at", "expense_date", "user_display", "subscription_tier", "expense_type",
        "expense_subtype", C.round_half_even("amount", 2).alias("amount"), "vendor", "place_name",
        "trip_id", "has_receipt", "notes",
    ).orderBy(*order)


def expense_monthly_by_user(ledger: DataFrame) -> DataFrame:
    """Per owner and UTC month (of the expense date, else of creation): spend of each type, their total and the records.

    Expenses whose owner is unknown form the rows of user ''.
    """
    month = C.month_start(F.coalesce("expense_date", "created_at"))

    def spent(kind):
        return F.coalesce(F.sum(F.when(F.col("expense_type") == kind, F.col("amount"))), F.lit(0.0))

    return ledger.groupBy("user_id", month.alias("month")).agg(
        *[spent(kind).alias(f"{kind.lower()}_amount") for kind in ("Gas", "Maintenance", "Custom", "Trip")],
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("records"))
