"""Which upgrade prompts lead to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions import columns as C

PURCHASE = "premium_purchase_completed"
INTENT = "upgrade_intent"


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Every purchase with the number of its user's earlier upgrade intents and the latest of them, which gets the credit.

    What a user did on earlier days is summed up per day and carried forward;
    only the events of one day are put in order, so no task has to sort all
    events of a very active user.
    """
    is_intent = F.col("event_kind") == INTENT
    # The smallest of these is the latest intent, and the smallest id among equals.
    intent = F.when(is_intent, F.struct((-F.unix_micros("event_ts")).alias("ago"), "id", F.coalesce("feature_display", F.lit("Unknown")).alias("feature")))
    told = events.where("user_id is not null and event_ts is not null").where(is_intent | (F.col("event_name") == PURCHASE)).select(
        "id", "user_id", "event_ts", "event_name", C.utc_date("event_ts").alias("day"), F.unix_micros("event_ts").alias("at"), intent.alias("intent"))

    days = told.groupBy("user_id", "day").agg(F.count("intent").alias("n"), F.min("intent").alias("latest"))
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_id", "day", F.sum("n").over(days_before).alias("n_before"), F.min("latest").over(days_before).alias("latest_before"))

    same_day = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    purchases = told.withColumns({"n": F.count("intent").over(same_day), "latest": F.min("intent").over(same_day)}).where(F.col("event_name") == PURCHASE)
    credited = purchases.join(carried, ["user_id", "day"]).withColumn("credit", F.least("latest", "latest_before"))
    return credited.select(
        F.col("id").alias("purchase_id"), "user_id", F.col("event_ts").alias("purchased_at"),
        (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("intents_before"), F.col("credit.id").alias("intent_id"), F.col("credit.feature").alias("feature"),
        ((F.col("at") + F.col("credit.ago")) / 3_600_000_000).alias("hours_to_purchase"))


def purchases_by_feature(attribution: DataFrame) -> DataFrame:
    """Purchases credited to each feature and their mean hours from prompt to purchase; no feature where no prompt came before."""
    return attribution.groupBy("feature").agg(F.count(F.lit(1)).alias("purchases"), F.avg("hours_to_purchase").alias("mean_hours_to_purchase"))
