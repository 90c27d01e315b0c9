"""Jobs: SQL access, file reports, the dashboard snapshot refresh and synthetic data.

Every writer returns a small manifest DataFrame (what was written where, with
row counts read back from the written files), so callers can check a run
without collecting report rows to the driver.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.jobs import activity, expenses, leaderboards, quality, retention, revenue, scoring, signals, trips
from odoflow.jobs.quality import existing_tables
from odoflow.operators import logs, profiling, sql_surface as surface
from odoflow.operators.generate import generate_sample
from odoflow.plans.trips import normalized_trips
from odoflow.session import checkpoint_root, fresh_path, output_root, prepare_session
from odoflow.sinks.tables import write_table
from odoflow.sinks import reports as files
from odoflow.sources import TableSource, open_source


def sql_surface(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Register the SQL views and functions, then query them: lifecycle counts with 30-day actives."""
    src = open_source(spark, source_dir)
    surface.register_sql_surface(spark, src.profiles, src.trips, as_of)
    return spark.sql(
        "SELECT l.*, active_users(30) AS active_users_30d, "
        "(SELECT count(*) FROM top_profiles_by_trips(10)) AS leaderboard_rows, "
        "(SELECT count(*) FROM cohort_retention_monthly()) AS cohort_cells, "
        "(SELECT count(*) FROM user_trip_stats) AS profiles_with_stats "
        "FROM user_lifecycle_counts(30) l"
    )


def _report_frames(spark: SparkSession, source_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The nine exported reports, as the dashboard offers them for download."""
    src = open_source(spark, source_dir)
    return {
        "at_risk_users": scoring.users_at_risk(spark, source_dir, as_of),
        "retention": retention.retention_report(spark, source_dir),
        "purposes": trips.purpose_category_summary(spark, source_dir),
        "fuel": trips.fuel_efficiency(spark, source_dir),
        "quality": quality.quality_report(spark, source_dir),
        "new_users": logs.new_users_detail(src.auth_users, src.profiles, src.trips, as_of),
        "trip_logs": trips.trip_logs(spark, source_dir, as_of),
        "signals": signals.events(src, as_of, 30),
        "expenses": expenses.ledger(src, as_of, 90),
    }


# How the columns of the reports are shown, where not as plain text or number.
REPORT_FORMATS = {
    "datetime": ["created_at", "last_trip", "event_ts", "last_sign_in_at", "email_confirmed_at", "last_trip_at", "first_trip_at",
                 "first_completed_trip_at", "expense_date"],
    "money": ["amount", "fuel_cost", "cost_per_mile", "total_reimbursement"],
    "miles": ["distance", "total_distance"],
    "minutes": ["duration_mins"],
    "yesno": ["is_completed", "completed_any_trip", "has_receipt"],
}


def readable(report: DataFrame) -> DataFrame:
    """The report with formatted values, dashes for missing text and capitalised headers."""
    formats = {column: kind for kind, columns in REPORT_FORMATS.items() for column in columns if column in report.columns}
    formats |= {column: "text" for column, kind in report.dtypes if kind == "string"}
    return files.report_format(report, formats, {c: c.replace("_", " ").title() for c in report.columns})


def _write_all(tasks: dict, write, parallelism: int) -> dict[str, int]:
    """Run independent writes as concurrent Spark jobs (each is small next to a cluster)."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(write, name, task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def csv_report_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=None,
                       parallelism: int = 4) -> DataFrame:
    """Write the nine CSV reports (header, UTF-8, whole tables, values as people read them) and return their manifest."""
    prepare_session(spark)
    root = out_dir or fresh_path(output_root(spark), "csv_reports")
    frames = _report_frames(spark, source_dir, as_of)
    written = _write_all(frames, lambda name, df: files.csv_export(readable(df), f"{root}/{name}"), parallelism)
    return files.manifest(spark, root, written)


def export_bundle(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write a users summary, a trips summary, a one-row metrics table and a manifest."""
    prepare_session(spark)
    root = out_dir or fresh_path(output_root(spark), "export_bundle")
    stats = activity.trip_statistics(spark, source_dir, as_of)
    engagement = activity.engagement_kpis(spark, source_dir, as_of)
    names = ("total_users", "active_users", "engagement_rate")
    figures = engagement.select(F.struct(*names)).scalar()
    metrics = stats.select("*", *[figures[c].alias(c) for c in names])
    frames = {
        "users_summary": activity.user_trip_stats(spark, source_dir),
        "trips_summary": trips.trip_period_summary(spark, source_dir, as_of),
        "metrics": metrics,
    }
    return files.write_bundle(spark, frames, root, as_of)


def database_profile_report(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write one JSON document with generation time and every table profile, and read it back."""
    prepare_session(spark)
    src = open_source(spark, source_dir)
    tables = existing_tables(src)
    sections = {
        "inventory": profiling.table_inventory(spark, existing_tables(src, profiling.DEFAULT_CANDIDATES)),
        "columns": profiling.column_profile(tables),
        "numeric": profiling.numeric_profile(src.trips),
        "dates": profiling.date_range_profile(tables),
        "relationships": profiling.relationship_inference(tables),
    }
    path = out_dir or fresh_path(output_root(spark), "profile_report")
    return files.write_json_document(spark, sections, path)


# The metric sets the dashboard reads, by table name.
DASHBOARD_METRICS = {
    "user_summary_stats": activity.user_summary_stats,
    "trip_statistics": activity.trip_statistics,
    "engagement_kpis": activity.engagement_kpis,
    "daily_active_users": activity.daily_active_users,
    "usage_heatmap": activity.usage_heatmap,
    "trips_by_weekday_and_hour": activity.trips_by_weekday_and_hour,
    "cumulative_signups": activity.cumulative_signups,
    "revenue_kpis": revenue.revenue_kpis,
    "revenue_by_tier": revenue.revenue_by_tier,
    "period_growth": revenue.period_growth,
    "top_active_users": leaderboards.top_active_users,
    "recent_trips": leaderboards.recent_trips,
    "live_feed_kpis": leaderboards.live_feed_kpis,
    "activation_metrics": retention.activation_metrics,
    "activation_funnel": retention.activation_funnel,
    "activation_cohorts": retention.activation_cohorts,
    "users_at_risk": scoring.users_at_risk,
    "purpose_kpis": trips.purpose_kpis,
    "purpose_category_summary": trips.purpose_category_summary,
    "fuel_kpis": trips.fuel_kpis,
    "mpg_histogram": trips.mpg_histogram,
    "quality_report": quality.quality_report,
    "trip_period_summary": trips.trip_period_summary,
    "signal_kpis": signals.signal_kpis,
    "conversion_funnel": signals.conversion_funnel,
    "signal_timeline": signals.signal_timeline,
    "expense_kpis": expenses.expense_kpis,
    "expense_type_summary": expenses.expense_type_summary,
    "top_spenders": expenses.top_spenders,
}


def dashboard_snapshot_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               as_of=None, parallelism: int = 4) -> DataFrame:
    """Compute every dashboard metric set at one ``as_of`` and write each as a table.

    Trips are normalized once (written to the checkpoint folder) and shared.
    Jobs whose signature takes a clock get ``as_of``. The metric sets are
    independent, so up to ``parallelism`` of them run as concurrent Spark jobs.
    The manifest lists each table with its row count.
    """
    prepare_session(spark)
    root = out_dir or fresh_path(output_root(spark), "dashboard")
    src = open_source(spark, source_dir)
    # Trips are normalized once into the shared checkpoint folder: every metric
    # then reads one row per trip id without its own copy removal, and the
    # metric plans start from a written table instead of the raw export.
    staged = fresh_path(checkpoint_root(spark), "refresh-trips")
    write_table(normalized_trips(src.trips), staged, ["trip_month"])
    source = TableSource(spark, src.base_dir, src.fmt, {**src.overrides, "trips": staged})

    def write(name, job):
        clock = {"as_of": as_of} if "as_of" in inspect.signature(job).parameters else {}
        return files.write_parquet(job(spark, source, **clock), f"{root}/{name}")

    written = _write_all(DASHBOARD_METRICS, write, parallelism)
    return files.manifest(spark, root, written)


def sample_data_generate(spark: SparkSession, source_dir: str, scale: float = 1.0, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """Synthetic users and trips at ``scale`` times the source's users, drawn from the source's distributions.

    Both are written as tables of an export folder; the trips are returned.
    """
    src = open_source(spark, source_dir)
    root = out_dir or fresh_path(output_root(spark), "sample_data")
    users, made = generate_sample(src.profiles, src.trips, scale, seed)
    write_table(users, f"{root}/profiles.parquet")
    write_table(made, f"{root}/trips.parquet")
    return spark.read.schema(made.schema).parquet(f"{root}/trips.parquet")
