"""A learned forecast of what users will be reimbursed.

Past months serve as examples, as for churn: at several dates before ``as_of``
the reimbursements up to then describe each user, and the 30 days after give
the amount to learn. Nothing dated ``as_of`` or later is read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.functions import columns as C
from odoflow.plans.trips import distinct_trips, lookback_filter
from odoflow.session import as_micros

HORIZON_DAYS = 30
ACTIVE_DAYS = 90
# Mean amounts per 30 days over these spans describe a user.
SPANS = (7, 30, 90, 180, 360)
EXAMPLE_DATES = 8
FEATURES = [*[f"paid_{days}" for days in SPANS], "days_30", "days_90", "days_360", "fading", "growing"]


def paid_days(trips: DataFrame, as_of, dates: int) -> DataFrame:
    """Reimbursements per user and day before ``as_of``, as far back as examples reach; ``days_ago`` starts at 1."""
    recent = lookback_filter(trips, "created_at", as_of, start_days=max(SPANS) + dates * HORIZON_DAYS, end_days=0)
    ago = F.ceil((F.lit(as_micros(as_of)) - F.unix_micros("created_at")) / C.MICROS_PER_DAY)
    return distinct_trips(recent, "user_id", "created_at", "reimbursement").groupBy("user_id", ago.alias("days_ago")).agg(
        F.sum(C.coerce_numeric("reimbursement", default=0)).alias("paid"))


def described_users(days: DataFrame, offsets: list[int]) -> DataFrame:
    """Users active in the 90 days before each date, ``offsets`` days ago, with their features and what was ``paid_next``."""
    dated = days.withColumn("offset", F.explode(F.array(*map(F.lit, offsets)))).withColumn("age", F.col("days_ago") - F.col("offset")).where(
        (F.col("age") > -HORIZON_DAYS) & (F.col("age") <= max(SPANS)))

    def paid(first: int, last: int):
        return F.coalesce(F.sum(F.when(F.col("age").between(first, last), F.col("paid"))), F.lit(0.0))

    def active(last: int):
        return F.count_if(F.col("age").between(1, last)).cast("double")

    past = F.when(F.col("age") > 0, F.col("age"))
    users = dated.groupBy("user_id", "offset").agg(
        F.min(past).alias("last"), F.greatest(F.max(past), F.lit(HORIZON_DAYS)).alias("known"), paid(1 - HORIZON_DAYS, 0).alias("paid_next"),
        *[paid(1, span).alias(f"paid_{span}") for span in SPANS], *[active(span).alias(f"days_{span}") for span in (30, 90, 360)],
    ).where(F.col("last") <= ACTIVE_DAYS)
    # A new user's amounts are spread over the days since the first trip.
    users = users.withColumns({name: F.col(name) * HORIZON_DAYS / F.least(F.lit(int(name.split("_")[1])), "known")
                               for name in (*[f"paid_{span}" for span in SPANS], "days_360")})
    # Errors on large amounts count less, or a few large accounts would decide alone.
    return users.withColumns({"fading": F.col("paid_360") * F.log1p("last"), "growing": F.col("paid_360") * F.log1p("known"),
                              "weight": 1 / F.sqrt(1 + F.greatest(F.lit(0.0), "paid_360"))})


def train_reimbursement_model(trips: DataFrame, as_of) -> PipelineModel | None:
    """A linear regression on past dates; None without examples."""
    examples = described_users(paid_days(trips, as_of, EXAMPLE_DATES), [HORIZON_DAYS * i for i in range(1, EXAMPLE_DATES + 1)]).persist()
    try:
        if examples.isEmpty():
            return None
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
                 LinearRegression(labelCol="paid_next", weightCol="weight", predictionCol="expected", regParam=0.001)]
        return Pipeline(stages=steps).fit(examples)
    finally:
        examples.unpersist()


def expected_reimbursements(trips: DataFrame, model: PipelineModel | None, as_of) -> DataFrame:
    """``user_id`` and ``expected_reimbursement`` for everyone active in the 90 days before ``as_of``; without a model, the last 30 days' amount."""
    users = described_users(paid_days(trips, as_of, 0), [0])
    scored = users.withColumn("expected", F.col("paid_30")) if model is None else model.transform(users)
    return scored.select("user_id", F.greatest(C.coerce_numeric("expected", default=0), F.lit(0.0)).alias("expected_reimbursement"))
