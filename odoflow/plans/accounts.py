"""Login accounts, legacy users and registration records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C

AUTH_COLUMNS = ["id", "email", "phone", "provider", "created_at", "email_confirmed_at", "last_sign_in_at"]


_MAX_MICROS = 2 ** 62


def auth_users_normalize(raw: DataFrame) -> DataFrame:
    """One row per account id with provider and confirmation time resolved.

    Null ids are dropped. Among rows sharing an id the earliest ``created_at``
    wins, then the latest ``last_sign_in_at`` (null lowest); remaining ties are
    identical rows. The choice is a ``max`` over a struct whose leading fields
    encode that order, so it runs as an aggregate with map-side partial
    aggregation: any number of copies of one account is reduced before the
    shuffle instead of meeting in one task. Provider is a non-empty
    ``app_metadata.provider``, else the first of its ``providers``.
    """
    meta = F.col("app_metadata")
    provider = F.when(
        meta.getField("provider").isNotNull() & (meta.getField("provider") != ""),
        meta.getField("provider"),
    ).otherwise(F.get(meta.getField("providers"), 0))
    rank = F.struct(
        (-F.coalesce(F.unix_micros("created_at"), F.lit(_MAX_MICROS))).alias("_created"),
        F.coalesce(F.unix_micros("last_sign_in_at"), F.lit(-_MAX_MICROS)).alias("_signed_in"),
        *[F.col(c).alias(c) for c in ("email", "phone")],
        provider.alias("provider"),
        "created_at",
        F.coalesce("email_confirmed_at", "confirmed_at").alias("email_confirmed_at"),
        "last_sign_in_at",
    )
    best = raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(rank).alias("_best"))
    return best.select("id", *[F.col(f"_best.{c}").alias(c) for c in AUTH_COLUMNS if c != "id"])


def account_emails(raw_auth: DataFrame) -> DataFrame:
    """``id, email`` of normalized accounts, for contact lookups."""
    return auth_users_normalize(raw_auth).select(F.col("id").alias("_auth_id"), "email")


def owner_contacts(profiles: DataFrame, raw_auth: DataFrame) -> DataFrame:
    """One row per user id known to profiles or login accounts: name, phone and tier from the
    profile, email from the account.

    Built from two one-row-per-user tables, so fact rows meet their owner's
    contact details in a single join; with a single join of fact rows AQE can
    split the partitions of a very active owner.
    """
    prof = profiles.select(F.col("id").alias("_pid"), "full_name", "phone_number",
                           F.col("subscription_tier").alias("subscription_tier"))
    emails = account_emails(raw_auth)
    both = prof.join(emails, prof["_pid"] == emails["_auth_id"], "full_outer")
    return both.select(
        F.coalesce("_pid", "_auth_id").alias("_contact_id"), "full_name", "phone_number", "subscription_tier",
        "email",
    )


def users_clean(raw_auth: DataFrame) -> DataFrame:
    """The legacy users list (id, email, created_at) with a name and a clean email.

    Name is the raw email's text before the first '@', or 'Unknown' for a null
    or empty email, taken before cleaning; the email is then stripped and
    lower-cased. One output row per input row.
    """
    email = F.col("email")
    return raw_auth.select(
        "id",
        F.lower(C.strip_ws(email)).alias("email"),
        F.when(email.isNull() | (email == ""), F.lit("Unknown"))
        .otherwise(F.substring_index(email, "@", 1)).alias("name"),
        "created_at",
    )


def registration_source(auth_raw: DataFrame | None, legacy_users: DataFrame | None,
                        profiles: DataFrame | None) -> DataFrame:
    """``id, registration_date`` from the first source that exists and has rows.

    Auth accounts and legacy users register on their email confirmation date
    (``confirmed_at`` as fallback); profiles on ``created_at``. Rows without a
    date are dropped. Picking the source costs one row probe per candidate.
    """
    candidates = []
    if auth_raw is not None:
        candidates.append(("auth", auth_raw))
    if legacy_users is not None:
        candidates.append(("legacy", legacy_users))
    if profiles is not None:
        candidates.append(("profiles", profiles))
    for kind, df in candidates:
        if (df if kind == "profiles" else df.where(F.col("id").isNotNull())).isEmpty():
            continue
        if kind == "auth":
            users = auth_users_normalize(df).select("id", F.to_date("email_confirmed_at").alias("registration_date"))
        elif kind == "legacy":
            confirmed = [c for c in ("email_confirmed_at", "confirmed_at") if c in df.columns]
            date = F.coalesce(*[F.col(c) for c in confirmed]) if confirmed else F.lit(None).cast("timestamp")
            earliest = F.struct(
                F.coalesce(F.unix_micros("created_at"), F.lit(_MAX_MICROS)).alias("_created"),
                F.to_date(date).alias("registration_date"),
            )
            users = (
                df.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(earliest).alias("_first"))
                .select("id", "_first.registration_date")
            )
        else:
            users = df.select("id", F.to_date("created_at").alias("registration_date"))
        return users.where(F.col("registration_date").isNotNull())
    spark = next(df for _, df in candidates).sparkSession if candidates else None
    if spark is None:
        raise ValueError("no registration source was given")
    return spark.createDataFrame([], "id string, registration_date date")
