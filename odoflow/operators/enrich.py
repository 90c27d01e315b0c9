"""Contact lookups that never change the number of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.plans.accounts import account_emails


def profile_enrich(facts: DataFrame, profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """Add ``full_name``, ``phone_number`` and ``subscription_tier`` of the owner; unmatched facts stay.

    Profile ids are unique, so the left join keeps one row per fact.
    """
    prof = profiles.select(F.col("id").alias("_pid"), "full_name", "phone_number", "subscription_tier")
    return facts.join(prof, facts[key] == prof["_pid"], "left").drop("_pid")


def email_lookup(df: DataFrame, raw_auth: DataFrame, key: str = "user_id") -> DataFrame:
    """Add the owner's login email, falling back to an existing ``email`` column.

    Accounts are first reduced to one row per id, so rows are never multiplied.
    """
    emails = account_emails(raw_auth).withColumnRenamed("email", "_auth_email")
    joined = df.join(emails, df[key] == emails["_auth_id"], "left").drop("_auth_id")
    if "email" in df.columns:
        return joined.withColumn("email", F.coalesce("_auth_email", "email")).drop("_auth_email")
    return joined.withColumnRenamed("_auth_email", "email")

