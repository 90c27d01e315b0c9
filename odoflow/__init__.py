"""odoflow: Spark jobs for the analytics of a mileage-logging app.

The package turns the app's storage exports (profiles, login accounts, trips,
expenses, saved places, upgrade events and call logs) into the metric tables an
admin dashboard reads: usage, revenue, growth, activation and cohorts, churn and
engagement scores, trip purpose and fuel economy, destinations, an expense
ledger, upgrade funnels and data-quality profiles.

Layout:

* ``sources``   -- declared table schemas and readers.
* ``functions`` -- column expressions shared by every job (distance, duration,
  status, elapsed days, rounding, labels).
* ``plans``     -- the shared frames most metrics start from: distinct trips,
  the per-user rollup, normalized accounts, upgrade events, the expense ledger.
* ``operators`` -- metric operators, each a pure ``DataFrame -> DataFrame``
  function.
* ``sinks``     -- table writes, snapshots, CSV and JSON reports.
* ``streaming`` -- Structured Streaming versions of the live views.
* ``jobs``      -- entry points of the form ``job(spark, source_dir)`` that read
  the exports and run one metric; ``python -m odoflow <job> <source_dir>``
  runs any of them from the command line.
"""

from odoflow.session import DEFAULT_AS_OF, prepare_session

__all__ = ["DEFAULT_AS_OF", "prepare_session"]
