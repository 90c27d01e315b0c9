"""Jobs: upgrade signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odoflow.jobs.expenses import ledger_core
from odoflow.operators import attribution, signals as ops
from odoflow.plans.events import upgrade_events, upgrade_events_core
from odoflow.plans.staging import staged
from odoflow.session import fresh_path, output_root
from odoflow.sources import TableSource, open_source


def events(src: TableSource, as_of=None, days: float | None = 30) -> DataFrame:
    """Events with contact details."""
    return upgrade_events(src.upgrade_intent_log, src.profiles, src.auth_users, as_of, days)


def events_core(src: TableSource, as_of=None, days: float | None = 30) -> DataFrame:
    """Parsed events without contact details."""
    return upgrade_events_core(src.upgrade_intent_log, as_of, days)


def signal_kpis(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    return ops.signal_kpis(events_core(open_source(spark, source_dir), as_of, days))


def conversion_funnel(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    return ops.conversion_funnel(events_core(open_source(spark, source_dir), as_of, days))


def signal_timeline(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    return ops.signal_timeline(events_core(open_source(spark, source_dir), as_of, days), days)


def signal_user_summary(spark: SparkSession, source_dir: str, as_of=None, days: float = 30) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.signal_user_summary(events_core(src, as_of, days), src.profiles, src.auth_users)


def top_intent_features(spark: SparkSession, source_dir: str, as_of=None, days: float = 30, k: int = 10) -> DataFrame:
    return ops.top_intent_features(events_core(open_source(spark, source_dir), as_of, days), k)


def top_actions(spark: SparkSession, source_dir: str, as_of=None, days: float = 30, k: int = 10) -> DataFrame:
    return ops.top_actions(events_core(open_source(spark, source_dir), as_of, days), k)


def signal_feed(spark: SparkSession, source_dir: str, as_of=None, days: float = 30, limit: int = 100) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.signal_feed(events_core(src, as_of, days), src.profiles, src.auth_users, limit)


def experiment_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each variant of each experiment converts users, over all time."""
    return ops.experiment_results(events_core(open_source(spark, source_dir), days=None))


def facet_options(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    src = open_source(spark, source_dir)
    return ops.facet_options(events_core(src, as_of, 30), ledger_core(src, as_of, 90), src.profiles)


def purchase_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each premium purchase with the upgrade prompt that preceded it.

    The purchases that each feature is credited with are written to a new
    ``purchases_by_feature`` folder under the output folder.
    """
    purchases = staged(attribution.purchase_attribution(events_core(open_source(spark, source_dir), days=None)), "purchases")
    attribution.purchases_by_feature(purchases).write.parquet(fresh_path(output_root(spark), "purchases_by_feature"))
    return purchases
