"""Saved places shared by all users: cleaning and usage summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions import columns as C

DESTINATION_COLUMNS = ["id", "description", "latitude", "longitude", "usage_count", "created_at",
                       "updated_at", "last_used_at"]

# Usage-count bands, closed on the left: (label, lower, upper); None means no upper bound.
USAGE_BINS = [("0", 0, 1), ("1-4", 1, 5), ("5-9", 5, 10), ("10-24", 10, 25), ("25+", 25, None)]


def destinations_clean(destinations: DataFrame) -> DataFrame:
    """Places with both coordinates; a missing usage count is 0. No range check."""
    return destinations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        *[F.coalesce("usage_count", F.lit(0)).cast("bigint").alias(c) if c == "usage_count" else F.col(c)
          for c in DESTINATION_COLUMNS]
    )


def _by_usage(clean: DataFrame) -> list:
    return [F.col("usage_count").desc(), F.col("description").asc_nulls_last(), F.col("id").asc()]


def destination_kpis(clean: DataFrame) -> DataFrame:
    """Number of places, total and mean usage, and the most used place's short name."""
    top = clean.orderBy(*_by_usage(clean)).limit(1).select(C.short_place_name("description", 20))
    return clean.agg(
        F.count(F.lit(1)).alias("places"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage"),
        F.coalesce(F.avg("usage_count"), F.lit(0.0)).alias("avg_usage"),
    ).select("*", top.scalar().alias("most_used"))


def destination_usage_bins(clean: DataFrame) -> DataFrame:
    """Places per usage band, all five bands present, in one aggregate."""
    u = F.col("usage_count")
    aggs = []
    for i, (_, lower, upper) in enumerate(USAGE_BINS):
        cond = u >= lower if upper is None else (u >= lower) & (u < upper)
        aggs.append(F.count_if(cond).alias(f"b{i}"))
    rows = F.array(*[
        F.struct(
            F.lit(i).cast("int").alias("bin"), F.lit(label).alias("label"),
            F.lit(lower).cast("bigint").alias("lower"), F.lit(upper).cast("bigint").alias("upper"),
            F.col(f"b{i}").alias("places"),
        )
        for i, (label, lower, upper) in enumerate(USAGE_BINS)
    ])
    return clean.agg(*aggs).select(F.inline(rows))


def destination_hemispheres(clean: DataFrame) -> DataFrame:
    """Places with latitude above and below 0 (the equator is in neither)."""
    agg = clean.agg(
        F.count_if(F.col("latitude") > 0).alias("north"), F.count_if(F.col("latitude") < 0).alias("south")
    )
    rows = F.array(
        F.struct(F.lit("Northern").alias("hemisphere"), F.col("north").alias("places")),
        F.struct(F.lit("Southern").alias("hemisphere"), F.col("south").alias("places")),
    )
    return agg.select(F.inline(rows))


def destination_extremes(clean: DataFrame) -> DataFrame:
    """The northernmost and southernmost place, named by the text before the first comma."""
    def pick(label, order):
        return clean.orderBy(order, F.col("description").asc_nulls_last(), F.col("id").asc()).limit(1).select(
            F.lit(label).alias("extreme"), C.text_before_comma("description").alias("name"),
            "latitude", "longitude",
        )

    return pick("northernmost", F.col("latitude").desc()).unionByName(
        pick("southernmost", F.col("latitude").asc())
    )


def top_destinations(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used places with short name (30 characters) and last use date."""
    top = clean.orderBy(*_by_usage(clean)).limit(k)
    # At most k rows reach this window.
    order = Window.orderBy(*_by_usage(top))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "id",
        C.short_place_name("description", 30).alias("name"), "usage_count",
        F.to_date("last_used_at").alias("last_used_date"),
    ).orderBy("position")
