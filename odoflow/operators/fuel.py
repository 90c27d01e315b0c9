"""Fuel economy and cost per trip, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.trips import distinct_trips

DEFAULT_FUEL_PRICE = 3.50  # USD per gallon


def fuel_efficiency(trips: DataFrame, price: float = DEFAULT_FUEL_PRICE) -> DataFrame:
    """Per distinct trip: distance, fuel, mpg, fuel cost and cost per mile.

    mpg is 0 without positive fuel; cost per mile is null for zero distance.
    """
    t = distinct_trips(trips, "user_id", "created_at", "actual_distance", "mileage", "fuel_used")
    base = t.select(
        "id", "user_id", "created_at", C.trip_distance().alias("distance"),
        F.coalesce("fuel_used", F.lit(0.0)).alias("fuel"),
    )
    dist, fuel = F.col("distance"), F.col("fuel")
    cost = fuel * F.lit(float(price))
    return base.select(
        "*",
        F.when(fuel > 0, dist / fuel).otherwise(F.lit(0.0)).alias("mpg"),
        cost.alias("fuel_cost"),
        F.when(dist != 0, cost / dist).alias("cost_per_mile"),
    )


def fuel_kpis(fuel: DataFrame) -> DataFrame:
    """Mean positive mpg, total fuel and cost, mean positive cost per mile (means of ratios)."""
    return fuel.agg(
        F.coalesce(F.avg(F.when(F.col("mpg") > 0, F.col("mpg"))), F.lit(0.0)).alias("avg_mpg"),
        F.coalesce(F.sum("fuel"), F.lit(0.0)).alias("total_fuel"),
        F.coalesce(F.sum("fuel_cost"), F.lit(0.0)).alias("total_fuel_cost"),
        F.coalesce(F.avg(F.when(F.col("cost_per_mile") > 0, F.col("cost_per_mile"))), F.lit(0.0))
        .alias("avg_cost_per_mile"),
    )


def mpg_histogram(fuel: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of positive mpg in ``bins`` equal-width bins from the least to the greatest.

    The bounds are a one-row aggregate used as scalar values; the greatest
    value falls in the last bin, and equal bounds put every trip in bin 1.
    Empty bins are 0; no rows when no trip has positive mpg.
    """
    positive = fuel.where(F.col("mpg") > 0).select("mpg")
    stats = positive.agg(F.min("mpg").alias("lo"), F.max("mpg").alias("hi"), F.count(F.lit(1)).alias("n"))
    bounds = stats.select(F.struct("lo", "hi")).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / bins
    bucket = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("mpg") - lo) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = positive.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("_trips"))
    grid = stats.where(F.col("n") > 0).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    w = (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("_trips", F.lit(0)).cast("bigint").alias("trips"),
    ).orderBy("bin")


def fuel_cost_trend(fuel: DataFrame) -> DataFrame:
    """Least-squares line of fuel cost on distance over trips where both are positive."""
    used = fuel.where((F.col("distance") > 0) & (F.col("fuel_cost") > 0))
    y, x = F.col("fuel_cost"), F.col("distance")
    return used.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    ).select(
        "n",
        *[F.when((F.col("n") >= 2) & F.col("slope").isNotNull(), F.col(c)).alias(c)
          for c in ("slope", "intercept", "r2")],
    )


def fuel_trip_rankings(fuel: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` trips by highest mpg, highest fuel cost and lowest cost per mile (ties by id)."""
    lists = [
        ("highest_mpg", fuel.where(F.col("mpg") > 0), F.col("mpg").desc()),
        ("highest_fuel_cost", fuel, F.col("fuel_cost").desc()),
        ("lowest_cost_per_mile", fuel.where(F.col("cost_per_mile") > 0), F.col("cost_per_mile").asc()),
    ]
    cols = ["id", "user_id", "distance", "fuel", "mpg", "fuel_cost", "cost_per_mile"]
    parts = [
        df.orderBy(order, F.col("id").asc()).limit(k).select(F.lit(name).alias("ranking"), *cols)
        for name, df, order in lists
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # At most 3k rows reach this window.
    order = Window.partitionBy("ranking").orderBy(
        F.when(F.col("ranking") == "highest_mpg", -F.col("mpg"))
        .when(F.col("ranking") == "highest_fuel_cost", -F.col("fuel_cost"))
        .otherwise(F.col("cost_per_mile")),
        F.col("id"),
    )
    return union.select("ranking", F.row_number().over(order).cast("int").alias("position"), *cols).orderBy(
        "ranking", "position"
    )
