"""Trip purpose: keyword classification and its summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.trips import distinct_trips

# Purpose categories with their keywords, in matching order: the first category
# with a keyword contained in the purpose text (case-insensitive) wins; text
# matching none, and a missing purpose, is 'Other'.
PURPOSE_RULES = {
    "Business": ["business", "meeting", "client", "work", "office", "conference"],
    "Personal": ["personal", "home", "shopping", "doctor", "family", "vacation"],
    "Service/Delivery": ["delivery", "pickup", "service"],
}
OTHER = "Other"


def purpose_category(purpose: Column, rules: dict | None = None) -> Column:
    text = F.lower(purpose)
    expr = F.lit(OTHER)
    for category, words in reversed(list((rules or PURPOSE_RULES).items())):
        hit = F.lit(False)
        for w in words:
            hit = hit | text.contains(w.lower())
        expr = F.when(purpose.isNotNull() & hit, F.lit(category)).otherwise(expr)
    return expr


def purpose_classify(trips: DataFrame, rules: dict | None = None) -> DataFrame:
    """Each distinct trip with its purpose text, category, distance, fuel and reimbursement."""
    t = distinct_trips(trips, "user_id", "created_at", "purpose", "actual_distance", "mileage",
                       "fuel_used", "reimbursement")
    return t.select(
        "id", "user_id", "created_at",
        F.coalesce("purpose", F.lit("Not Specified")).alias("purpose"),
        purpose_category(F.col("purpose"), rules).alias("purpose_category"),
        C.trip_distance().alias("distance"),
        F.coalesce("fuel_used", F.lit(0.0)).alias("fuel_used"),
        F.coalesce("reimbursement", F.lit(0.0)).alias("reimbursement"),
    )


def purpose_kpis(classified: DataFrame) -> DataFrame:
    """Business and personal trip counts and shares, and total reimbursement."""
    cat = F.col("purpose_category")
    agg = classified.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(cat == "Business").alias("business_trips"),
        F.count_if(cat == "Personal").alias("personal_trips"),
        F.coalesce(F.sum("reimbursement"), F.lit(0.0)).alias("total_reimbursement"),
    )
    return agg.select(
        "total_trips", "business_trips", C.safe_pct("business_trips", "total_trips").alias("business_share"),
        "personal_trips", C.safe_pct("personal_trips", "total_trips").alias("personal_share"),
        "total_reimbursement",
    )


def purpose_category_summary(classified: DataFrame) -> DataFrame:
    """Trips, distance, fuel and reimbursement per purpose category that occurs."""
    return (
        classified.groupBy("purpose_category")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("distance").alias("total_distance"),
            F.sum("fuel_used").alias("total_fuel"),
            F.sum("reimbursement").alias("total_reimbursement"),
        )
        .orderBy(F.col("trips").desc(), "purpose_category")
    )


def top_purposes(classified: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent purpose texts as typed (case and spacing distinguish them)."""
    return (
        classified.groupBy("purpose")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("purpose").asc())
        .limit(k)
    )


def trip_purpose_by_user(classified: DataFrame) -> DataFrame:
    """Trips, miles and reimbursement per owner and purpose category; the sums over owners are those of all trips."""
    return classified.groupBy("user_id", "purpose_category").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("distance").alias("total_miles"),
        F.sum("reimbursement").alias("total_reimbursement"))
