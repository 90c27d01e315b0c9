"""Jobs: churn, segments and per-user scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from odoflow.operators import budget, forecast
from odoflow.operators import scoring as ops
from odoflow.session import fresh_path, output_root
from odoflow.sources import open_source


def users_at_risk(spark: SparkSession, source_dir: str, as_of=None, inactivity_days: int = 14) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.users_at_risk(src.profiles, src.trips, as_of, inactivity_days)


def lapsed_users(spark: SparkSession, source_dir: str, as_of=None, long: float = 30, short: float = 7) -> DataFrame:
    return ops.lapsed_users(open_source(spark, source_dir).trips, as_of, long, short)


def predictive_metrics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return ops.predictive_metrics(open_source(spark, source_dir).trips, as_of)


def user_segments(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return ops.user_segments(open_source(spark, source_dir).trips, as_of)


def user_lifetime_value(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return ops.user_lifetime_value(open_source(spark, source_dir).user_history, as_of)


def churn_probability(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return ops.churn_probability(open_source(spark, source_dir).user_history, as_of)


def user_engagement_score(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return ops.user_engagement_score(open_source(spark, source_dir).user_history, as_of)


def metric_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.metric_alerts(src.profiles, src.trips, as_of)


def churn_forecast(spark: SparkSession, source_dir: str, as_of="2025-12-02T00:00:00Z", model_dir: str | None = None,
                   train: bool = True) -> DataFrame:
    """The chance of each active user to log no trip in the 30 days from ``as_of``, learned from earlier trips.

    The trained model is stored in ``model_dir``, a new folder. Without ``train``,
    the model stored there is applied.
    """
    trips = open_source(spark, source_dir).trips
    if train:
        model = forecast.train_churn_model(trips, as_of)
        if model is None:
            return forecast.churn_scores(trips, None, as_of)
        model_dir = model_dir or fresh_path(output_root(spark), "churn_model")
        model.write().save(model_dir)
    # A freshly trained model keeps its training summary and thereby the session, which tasks can't always be sent.
    return forecast.churn_scores(trips, PipelineModel.load(model_dir), as_of)


def reimbursement_forecast(spark: SparkSession, source_dir: str, as_of="2025-12-02T00:00:00Z", model_dir: str | None = None) -> DataFrame:
    """What each active user will be reimbursed in the 30 days from ``as_of``, learned from earlier trips, for budgeting.

    The trained model is stored in ``model_dir``, a new folder.
    """
    trips = open_source(spark, source_dir).trips
    model = budget.train_reimbursement_model(trips, as_of)
    if model is not None:
        model.write().save(model_dir or fresh_path(output_root(spark), "reimbursement_model"))
    return budget.expected_reimbursements(trips, model, as_of)
