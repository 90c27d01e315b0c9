"""Jobs: the expense ledger and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.operators import audits, expenses as ops
from odoflow.plans.ledger import expense_ledger, expense_ledger_core
from odoflow.sources import TableSource, open_source


def ledger(src: TableSource, as_of=None, days: float | None = 90) -> DataFrame:
    """The ledger over the expense tables that exist in the export."""
    return expense_ledger(
        src.read_optional("gas_expenses"), src.read_optional("maintenance_expenses"),
        src.read_optional("custom_expenses"), src.read_optional("trip_expenses"),
        src.trips, src.profiles, as_of, days,
    )


def ledger_core(src: TableSource, as_of=None, days: float | None = 90, owners: bool = True) -> DataFrame:
    """The ledger rows without owner details; without ``owners``, missing owners aren't looked up in trips."""
    return expense_ledger_core(
        src.read_optional("gas_expenses"), src.read_optional("maintenance_expenses"),
        src.read_optional("custom_expenses"), src.read_optional("trip_expenses"), src.trips if owners else None,
        as_of, days,
    )


def expense_kpis(spark: SparkSession, source_dir: str, as_of=None, days: float = 90) -> DataFrame:
    return ops.expense_kpis(ledger_core(open_source(spark, source_dir), as_of, days))


def expense_type_share(spark: SparkSession, source_dir: str, as_of=None, days: float = 90) -> DataFrame:
    return ops.expense_type_share(ledger_core(open_source(spark, source_dir), as_of, days, owners=False))


def expense_daily_trend(spark: SparkSession, source_dir: str, as_of=None, days: float = 90) -> DataFrame:
    return ops.expense_daily_trend(ledger_core(open_source(spark, source_dir), as_of, days, owners=False))


def expense_type_summary(spark: SparkSession, source_dir: str, as_of=None, days: float = 90) -> DataFrame:
    return ops.expense_type_summary(ledger_core(open_source(spark, source_dir), as_of, days, owners=False))


def top_spenders(spark: SparkSession, source_dir: str, as_of=None, days: float = 90, k: int = 10) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.top_spenders(ledger_core(src, as_of, days), src.profiles, k)


def expense_records(spark: SparkSession, source_dir: str, as_of=None, days: float = 90,
                    limit: int = 100) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.expense_records(ledger_core(src, as_of, days), src.profiles, limit)


def expense_monthly_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per owner, month and expense type over all time, for monthly expense reports."""
    return ops.expense_monthly_by_user(ledger_core(open_source(spark, source_dir), days=None))


def expense_audit(spark: SparkSession, source_dir: str, factor: float = 10) -> DataFrame:
    """Expenses to check before paying: amounts far above the usual, and purchases that seem entered twice."""
    return audits.expense_audit(ledger_core(open_source(spark, source_dir), days=None), factor)
