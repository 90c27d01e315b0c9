"""The expense ledger: gas, maintenance, custom and trip expenses in one frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C

LEDGER_COLUMNS = [
    "id", "expense_type", "expense_subtype", "amount", "user_id", "trip_id", "created_at",
    "expense_date", "vendor", "place_name", "notes", "receipt_image_url", "has_receipt",
    "full_name", "subscription_tier", "user_display",
]

# The four expense types, in display order.
EXPENSE_TYPES = ["Gas", "Maintenance", "Custom", "Trip"]

# Column aliases of the open-schema trip expenses export: each ledger field
# takes the first alias column that exists.
TRIP_EXPENSE_ALIASES = {
    "amount": ["amount", "expense_amount", "total_amount", "cost", "price"],
    "expense_subtype": ["type", "name", "category", "expense_type", "description"],
    "vendor": ["vendor", "merchant", "vendor_name"],
    "place_name": ["place_name", "location", "location_name", "address"],
    "notes": ["notes", "note", "description"],
    "receipt_image_url": ["receipt_image_url", "receipt_url", "image_url"],
}


def schema_conform(df: DataFrame, aliases: dict[str, list[str]], defaults: dict | None = None,
                   types: dict | None = None) -> dict[str, Column]:
    """Resolve target columns from aliases while planning.

    Each target takes the first alias column that exists in ``df``, else its
    default, else a typed null. This is a choice of column, not a per-row
    coalesce.
    """
    defaults, types = defaults or {}, types or {}
    present = set(df.columns)
    out = {}
    for target, names in aliases.items():
        found = next((n for n in names if n in present), None)
        if found is not None:
            expr = F.col(found)
        elif target in defaults:
            expr = F.lit(defaults[target])
        else:
            expr = F.lit(None)
        out[target] = expr.cast(types.get(target, "string"))
    return out


def _typed(df: DataFrame, kind: str, amount: Column, subtype: str) -> DataFrame:
    return df.select(
        "id", F.lit(kind).alias("expense_type"), F.col(subtype).alias("expense_subtype"),
        amount.alias("amount"), "user_id", "trip_id", "created_at", F.col("date").alias("expense_date"),
        "vendor", "place_name", "notes", "receipt_image_url",
    )


def typed_expenses_normalize(gas: DataFrame | None, maintenance: DataFrame | None,
                             custom: DataFrame | None) -> list[DataFrame]:
    """Gas (quantity x unit price, subtype unit), maintenance (subtype type), custom (subtype name)."""
    parts = []
    if gas is not None:
        amount = F.coalesce("quantity", F.lit(0.0)) * F.coalesce("unit_price", F.lit(0.0))
        parts.append(_typed(gas, "Gas", amount, "unit"))
    if maintenance is not None:
        parts.append(_typed(maintenance, "Maintenance", F.col("amount"), "type"))
    if custom is not None:
        parts.append(_typed(custom, "Custom", F.col("amount"), "name"))
    return parts


def trip_expenses_harmonize(trip_expenses: DataFrame, trips: DataFrame | None) -> DataFrame:
    """Trip expenses in ledger columns, with owners backfilled from their trip.

    Amount is the first amount alias, and when that is null or not above 0,
    quantity x unit price (nulls as 0) if both columns exist. A null or blank
    owner takes the owner of ``trip_id`` (see ``expense_owner_backfill``), unless
    ``trips`` is None.
    """
    cols = schema_conform(
        trip_expenses, TRIP_EXPENSE_ALIASES, defaults={"expense_subtype": "Trip Expense"},
        types={"amount": "double"},
    )
    amount = cols["amount"]
    if "quantity" in trip_expenses.columns and "unit_price" in trip_expenses.columns:
        product = F.coalesce("quantity", F.lit(0.0)) * F.coalesce("unit_price", F.lit(0.0))
        amount = F.when(amount.isNull() | ~(amount > 0), product).otherwise(amount)
    subtype = F.coalesce(cols["expense_subtype"], F.lit("Trip Expense"))
    base = trip_expenses.select(
        F.col("id").cast("string").alias("id"), F.lit("Trip").alias("expense_type"),
        subtype.alias("expense_subtype"), amount.alias("amount"),
        (F.col("user_id") if "user_id" in trip_expenses.columns else F.lit(None).cast("string")).alias("user_id"),
        (F.col("trip_id") if "trip_id" in trip_expenses.columns else F.lit(None).cast("string")).alias("trip_id"),
        "created_at", F.lit(None).cast("timestamp").alias("expense_date"),
        cols["vendor"].alias("vendor"), cols["place_name"].alias("place_name"),
        cols["notes"].alias("notes"), cols["receipt_image_url"].alias("receipt_image_url"),
    )
    return base if trips is None else expense_owner_backfill(base, trips)


def expense_owner_backfill(expenses: DataFrame, trips: DataFrame) -> DataFrame:
    """Expenses whose ``user_id`` is null or blank take the owner of their ``trip_id``; unresolved ones get ''.

    Only the rows that need an owner take part in the lookup, and only the
    trips they point at are read (copies of a trip share one owner, so they are
    reduced to one row per trip id).
    """
    needs_owner = C.is_blank("user_id")
    owned = expenses.where(~needs_owner)
    orphans = expenses.where(needs_owner & F.col("trip_id").isNotNull()).drop("user_id")
    # Without a trip there is nothing to look up, and all such rows would meet in one task.
    tripless = expenses.where(needs_owner & F.col("trip_id").isNull()).withColumn("user_id", F.lit(""))
    wanted = orphans.select(F.col("trip_id").alias("_wanted")).distinct()
    owners = (
        trips.select(F.col("id").alias("_trip_id"), F.col("user_id").alias("_owner"))
        .join(wanted, F.col("_trip_id") == wanted["_wanted"], "left_semi")
        .distinct()
    )
    resolved = orphans.join(owners, orphans["trip_id"] == owners["_trip_id"], "left").select(
        *[F.coalesce(F.col("_owner"), F.lit("")).alias("user_id") if c == "user_id" else F.col(c)
          for c in expenses.columns]
    )
    return owned.unionByName(resolved).unionByName(tripless)


def expense_ledger_core(gas: DataFrame | None, maintenance: DataFrame | None, custom: DataFrame | None,
                        trip_expenses: DataFrame | None, trips: DataFrame | None, as_of=None,
                        days: float | None = 90) -> DataFrame:
    """Union of the expense sources that exist, from the last ``days`` by ``created_at``, without owner details.

    Amounts are clipped at 0; null ids, notes and receipts become ''; null
    vendor, place and subtype become '-'. Metrics that need no owner name or
    tier read this frame and skip the profile join altogether. Metrics that need
    no owners at all give no ``trips``.
    """

    def window(df):
        return df if days is None else df.where(C.since("created_at", as_of, days))

    parts = typed_expenses_normalize(
        *(window(df) if df is not None else None for df in (gas, maintenance, custom))
    )
    if trip_expenses is not None:
        parts.append(trip_expenses_harmonize(window(trip_expenses), trips))
    if not parts:
        raise ValueError("no expense source was given")
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)

    def dash(c):
        return F.coalesce(F.col(c), F.lit("-"))

    def blank(c):
        return F.coalesce(F.col(c), F.lit(""))

    return union.select(
        "id", "expense_type", dash("expense_subtype").alias("expense_subtype"),
        F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0)).alias("amount"),
        blank("user_id").alias("user_id"), blank("trip_id").alias("trip_id"), "created_at",
        "expense_date", dash("vendor").alias("vendor"), dash("place_name").alias("place_name"),
        blank("notes").alias("notes"), blank("receipt_image_url").alias("receipt_image_url"),
        (C.strip_ws(F.coalesce("receipt_image_url", F.lit(""))) != "").alias("has_receipt"),
    )


def attach_owner_details(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``full_name``, ``subscription_tier`` ('-' without a profile) and ``user_display`` by ``user_id``.

    Ownerless rows (user id '') can never match a profile, so they skip the
    join instead of forming one hot join key.
    """
    prof = profiles.select(F.col("id").alias("_pid"), "full_name", F.col("subscription_tier").alias("_tier"))
    owned = rows.where(F.col("user_id") != "")
    with_owner = owned.join(prof, owned["user_id"] == prof["_pid"], "left").drop("_pid")
    ownerless = rows.where(F.col("user_id") == "").select(
        "*", F.lit(None).cast("string").alias("full_name"), F.lit(None).cast("string").alias("_tier")
    )
    return with_owner.unionByName(ownerless).select(
        *rows.columns, "full_name",
        F.coalesce("_tier", F.lit("-")).alias("subscription_tier"),
        C.user_display("full_name", "user_id").alias("user_display"),
    )


def expense_ledger(gas: DataFrame | None, maintenance: DataFrame | None, custom: DataFrame | None,
                   trip_expenses: DataFrame | None, trips: DataFrame, profiles: DataFrame,
                   as_of=None, days: float | None = 90) -> DataFrame:
    """The full ledger: the core rows with owner name, tier and display name."""
    core = expense_ledger_core(gas, maintenance, custom, trip_expenses, trips, as_of, days)
    return attach_owner_details(core, profiles).select(*LEDGER_COLUMNS)
