"""A learned forecast of which users will stop logging trips.

Past months serve as examples: at several dates before ``as_of`` the trips up
to then describe each user, and the 30 days after tell whether the user
stopped. Nothing dated ``as_of`` or later is read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.trips import distinct_trips, lookback_filter
from odoflow.session import as_micros

HORIZON_DAYS = 30
ACTIVE_DAYS = 90
HISTORY_DAYS = 365
# Examples are taken at so many dates, a horizon apart.
EXAMPLE_DATES = 8
FEATURES = ["recency", "tenure", "overdue", "days_7", "days_14", "days_30", "days_60", "days_90", "trips_30", "trips_90"]


def user_days(trips: DataFrame, as_of, dates: int) -> DataFrame:
    """Trips per owner and day before ``as_of``, as far back as examples reach; ``days_ago`` starts at 1."""
    recent = lookback_filter(trips, "created_at", as_of, start_days=HISTORY_DAYS + dates * HORIZON_DAYS, end_days=0)
    ago = F.ceil((F.lit(as_micros(as_of)) - F.unix_micros("created_at")) / C.MICROS_PER_DAY)
    return distinct_trips(recent, "user_id", "created_at").groupBy("user_id", ago.alias("days_ago")).agg(F.count(F.lit(1)).alias("n"))


def described_users(days: DataFrame, offsets: list[int]) -> DataFrame:
    """Owners active in the 90 days before each date, ``offsets`` days ago, with their features and whether they ``stopped`` after it."""
    age = F.col("days_ago") - F.col("offset")
    dated = days.withColumn("offset", F.explode(F.array(*map(F.lit, offsets)))).withColumn("age", age).where(
        (F.col("age") > -HORIZON_DAYS) & (F.col("age") <= HISTORY_DAYS))
    past = F.col("age") > 0

    def within(limit: int):
        return past & (F.col("age") <= limit)

    figures = dated.groupBy("user_id", "offset").agg(
        F.min(F.when(past, F.col("age"))).alias("last"), F.max(F.when(past, F.col("age"))).alias("first"), F.count_if(past).alias("days"),
        *[F.count_if(within(limit)).alias(f"days_{limit}") for limit in (7, 14, 30, 60, 90)],
        *[F.coalesce(F.sum(F.when(within(limit), F.col("n"))), F.lit(0)).alias(f"trips_{limit}") for limit in (30, 90)],
        (F.count_if(~past) == 0).cast("double").alias("stopped"))
    usual_gap = (F.col("first") - F.col("last") + 1) / F.col("days")
    return figures.where(F.col("last") <= ACTIVE_DAYS).select(
        "user_id", "stopped", F.log1p("last").alias("recency"), F.log1p("first").alias("tenure"),
        (F.log1p("last") - F.log1p(usual_gap)).alias("overdue"), *[F.log1p(c).alias(c) for c in FEATURES[3:]])


def train_churn_model(trips: DataFrame, as_of) -> PipelineModel | None:
    """A logistic regression on past dates; None if the trips hold no example of both outcomes."""
    offsets = [HORIZON_DAYS * i for i in range(1, EXAMPLE_DATES + 1)]
    examples = described_users(user_days(trips, as_of, EXAMPLE_DATES), offsets).persist()
    try:
        if examples.select("stopped").distinct().count() < 2:
            return None
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
                 LogisticRegression(labelCol="stopped", regParam=0.001, maxIter=100)]
        return Pipeline(stages=steps).fit(examples)
    finally:
        examples.unpersist()


def churn_scores(trips: DataFrame, model: PipelineModel | None, as_of) -> DataFrame:
    """``user_id`` and ``churn_probability`` of everyone active in the 90 days before ``as_of``; 0.5 without a model."""
    users = described_users(user_days(trips, as_of, 0), [0])
    if model is None:
        return users.select("user_id", F.lit(0.5).alias("churn_probability"))
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
