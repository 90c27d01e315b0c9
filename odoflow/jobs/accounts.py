"""Jobs: login accounts and new users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.operators import logs, persons
from odoflow.plans import accounts
from odoflow.session import fresh_path, output_root
from odoflow.sources import open_source
from odoflow.sources.tables import table_scan

PERSONAL_TABLES = ["profiles", "auth_users", "trips", *persons.EXPENSE_TABLES, "upgrade_intent_log"]


def users_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy users list is the login accounts cut to id, email and creation time."""
    return accounts.users_clean(open_source(spark, source_dir).auth_users)


def new_users(spark: SparkSession, source_dir: str, as_of=None, days: float = 30, completed: str = "all",
              limit: int = 50) -> DataFrame:
    src = open_source(spark, source_dir)
    return logs.new_users(src.auth_users, src.profiles, src.trips, as_of, days, completed, limit)


def new_user_kpis(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    src = open_source(spark, source_dir)
    return logs.new_user_kpis(src.auth_users, src.profiles, src.trips, as_of, days)


def new_users_daily(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    return logs.new_users_daily(open_source(spark, source_dir).auth_users, as_of, days)


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each login account, so that nobody is counted, or given a trial, twice."""
    return persons.linked_accounts(open_source(spark, source_dir).auth_users)


def account_data_export(spark: SparkSession, source_dir: str, chosen: Column | None = None) -> DataFrame:
    """Everything stored about the users whose profile meets ``chosen`` (by default those on trial), for privacy requests.

    The records are written as JSON lines under the output folder, in one
    folder per user, and read back from there.
    """
    src = open_source(spark, source_dir)
    tables = {name: table_scan(spark, src.path(name), src.fmt) for name in PERSONAL_TABLES}
    records = persons.stored_records(tables, F.lower(C.strip_ws("subscription_tier")) == "trial" if chosen is None else chosen)
    path = fresh_path(output_root(spark), "account_data")
    records.hint("rebalance", "user_id").write.partitionBy("user_id").json(path)
    return spark.read.schema(records.schema).json(path).select(*records.columns)
