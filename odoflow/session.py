"""Session settings and the shared clock.

Every metric is computed against one explicit UTC instant, ``as_of``, instead
of reading the wall clock, so reruns and backfills give the same answer.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

UTC = _dt.timezone.utc

# The default clock: the end of the exported history.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=UTC)

# The one session setting results depend on: dates, hours and weeks are
# taken in UTC.
_SESSION_SETTINGS = {"spark.sql.session.timeZone": "UTC"}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs' results depend on (idempotent).

    Execution settings are left to the cluster: the jobs are written for
    Spark's defaults, under which AQE re-plans joins and partition counts from
    runtime sizes and splits skewed join partitions (one fleet account can own
    a large share of trips and expenses).
    """
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def as_utc(as_of) -> _dt.datetime:
    """Normalize a clock value (datetime, ISO text or epoch seconds) to aware UTC."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, (int, float)):
        return _dt.datetime.fromtimestamp(as_of, tz=UTC)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=UTC)
    return as_of.astimezone(UTC)


def as_micros(as_of) -> int:
    """Epoch microseconds of a clock value."""
    ts = as_utc(as_of)
    delta = ts - _dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``odoflow.output.dir`` when set, else an ``odoflow`` folder in the
    session's warehouse directory (shared storage on a cluster).
    """
    root = spark.conf.get("odoflow.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/odoflow"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Then the folder set with ``SparkContext.setCheckpointDir``; a folder in the
    warehouse directory only where neither is set (local runs and tests).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def fresh_path(root: str, name: str) -> str:
    """A new, unused path under ``root`` for one run of one job."""
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"

