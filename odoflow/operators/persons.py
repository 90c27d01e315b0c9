"""The people behind login accounts, and everything stored about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.components import connected_components

EXPENSE_TABLES = ("gas_expenses", "maintenance_expenses", "custom_expenses", "trip_expenses")


def linked_accounts(raw_auth: DataFrame) -> DataFrame:
    """Each account with the person it belongs to: accounts that share an email or phone, also through others, are one person's.

    Accounts are linked to the smallest one with the same email or phone rather
    than to each other, so a number that very many accounts share adds one link
    per account. Emails are compared without case and outer white space, phones
    by their digits.
    """
    accounts = raw_auth.where("id is not null")
    contacts = accounts.select("id", F.explode(F.array(
        F.concat(F.lit("email "), F.nullif(F.lower(C.strip_ws("email")), F.lit(""))),
        F.concat(F.lit("phone "), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))))).alias("contact")).where("contact is not null").distinct()
    first = contacts.groupBy("contact").agg(F.min("id").alias("first"))
    groups = connected_components(contacts.join(first, "contact").select(F.col("id").alias("a"), F.col("first").alias("b")))
    persons = accounts.select("id").distinct().join(groups, F.col("id") == groups["node"], "left").select(
        F.col("id").alias("user_id"), F.coalesce("component", "id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select("user_id", "person_id", "accounts")


def stored_records(tables: dict[str, DataFrame], chosen: Column) -> DataFrame:
    """Every stored row that belongs to the users whose profile meets ``chosen``, as JSON with one field per filled column.

    ``tables`` holds the tables by name, as stored. Profiles and login accounts
    belong to their ``id``, other rows to their ``user_id``; an expense without
    one belongs to the owner of its trip.
    """
    users = tables["profiles"].where(chosen).select(F.col("id").alias("user_id")).distinct()
    trips = tables["trips"].select(F.col("id").alias("_trip"), "user_id").join(users, "user_id", "left_semi").distinct()
    found = None
    for name, table in tables.items():
        rows = table.select(F.col("id" if name in ("profiles", "auth_users") else "user_id").alias("user_id"), F.struct("*").alias("row"))
        own = rows.join(users, "user_id", "left_semi")
        if name in EXPENSE_TABLES:
            lost = rows.where(C.is_blank("user_id") & F.col("row.trip_id").isNotNull()).drop("user_id")
            own = own.where(~C.is_blank("user_id")).unionByName(lost.join(trips, F.col("row.trip_id") == trips["_trip"]).select("user_id", "row"))
        records = own.select("user_id", F.lit(name).alias("table_name"), F.col("row.id").alias("record_id"),
                             F.to_json("row", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("record"))
        found = records if found is None else found.unionByName(records)
    return found
