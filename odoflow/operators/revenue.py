"""Recurring revenue from subscription tiers, and period-over-period growth."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.trips import distinct_trips, lookback_filter

# Monthly price in USD of each subscription tier, in display order. Tier text
# must match exactly; any other tier, or none, pays nothing.
DEFAULT_PRICES = {"free": "0", "basic": "9.99", "premium": "19.99", "pro": "39.99", "enterprise": "99.99"}


def tier_price(tier: Column, prices: dict | None = None) -> Column:
    """Monthly price of a stored tier text as decimal(10,2); exact match, else 0."""
    expr = F.lit(Decimal("0.00")).cast("decimal(10,2)")
    for name, price in reversed(list((prices or DEFAULT_PRICES).items())):
        expr = F.when(tier == F.lit(name), F.lit(Decimal(str(price))).cast("decimal(10,2)")).otherwise(expr)
    return expr


def revenue_kpis(profiles: DataFrame, prices: dict | None = None) -> DataFrame:
    """MRR, ARR, ARPU, total and paying users, paid tiers and paying share, in one pass.

    Money is summed as decimals, exact to the cent. ``paid_tiers`` counts the
    priced tiers that occur, from one per-tier count each.
    """
    prices = prices or DEFAULT_PRICES
    tier = F.col("subscription_tier")
    price = tier_price(tier, prices)
    paid = [name for name, p in prices.items() if Decimal(str(p)) > 0]
    agg = profiles.agg(
        F.coalesce(F.sum(price), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("mrr"),
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(price > 0).alias("paying_users"),
        *[F.count_if(tier == F.lit(name)).alias(f"_n_{i}") for i, name in enumerate(paid)],
    )
    paid_tiers = sum((F.when(F.col(f"_n_{i}") > 0, 1).otherwise(0) for i in range(len(paid))), F.lit(0))
    return agg.select(
        "mrr",
        (F.col("mrr") * 12).cast("decimal(20,2)").alias("arr"),
        C.safe_ratio(F.col("mrr").cast("double"), "total_users").alias("arpu"),
        "total_users", "paying_users", paid_tiers.cast("bigint").alias("paid_tiers"),
        C.safe_pct("paying_users", "total_users").alias("paying_share"),
    )


def revenue_by_tier(profiles: DataFrame, prices: dict | None = None) -> DataFrame:
    """Users, price, revenue and user share of every priced tier, empty tiers included, in one pass."""
    prices = prices or DEFAULT_PRICES
    tier = F.col("subscription_tier")
    items = list(prices.items())
    agg = profiles.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(tier == F.lit(name)).alias(f"_n_{i}") for i, (name, _) in enumerate(items)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("tier"), F.lit(Decimal(str(p))).cast("decimal(10,2)").alias("price"),
            F.col(f"_n_{i}").alias("users"),
            (F.col(f"_n_{i}") * F.lit(Decimal(str(p)))).cast("decimal(20,2)").alias("revenue"),
            C.safe_pct(f"_n_{i}", "_all").alias("percent_of_users"),
        )
        for i, (name, p) in enumerate(items)
    ])
    return agg.select(F.inline(rows))


def _period_counts(df: DataFrame, ts: str, metric: str, as_of, periods) -> DataFrame:
    def between(lo_days, hi_days):
        cond = F.col(ts) >= C.days_before(as_of, lo_days)
        if hi_days is not None:
            cond = cond & (F.col(ts) < C.days_before(as_of, hi_days))
        return F.count_if(cond)

    aggs = []
    for n in periods:
        aggs += [between(n, None).alias(f"cur_{n}"), between(2 * n, n).alias(f"prev_{n}")]
    rows = F.array(*[
        F.struct(
            F.lit(metric).alias("metric"), F.lit(n).cast("int").alias("period_days"),
            F.col(f"cur_{n}").alias("current"), F.col(f"prev_{n}").alias("previous"),
        )
        for n in periods
    ])
    return df.agg(*aggs).select(F.inline(rows))


def period_growth(profiles: DataFrame, trips: DataFrame, as_of=None, periods=(7, 30, 90)) -> DataFrame:
    """Growth of new profiles and trips: last N days against the N days before."""
    horizon = 2 * max(periods)
    t = distinct_trips(lookback_filter(trips, "created_at", as_of, horizon), "created_at")
    p = profiles.where(C.since("created_at", as_of, horizon)).select("created_at")
    out = _period_counts(p, "created_at", "users", as_of, periods).unionByName(
        _period_counts(t, "created_at", "trips", as_of, periods)
    )
    return out.select(
        "metric", "period_days", "current", "previous",
        C.period_change("current", "previous").alias("growth_rate"),
    )
